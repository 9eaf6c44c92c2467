"""Lineage and audit columns that record each row's source and load time."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, struct

from pitlake.errors import BatchIdError

LINEAGE = {"ingestion_timestamp": "timestamp", "source_file": "string"}
AUDIT = ("created_timestamp", "updated_timestamp")


def resolve_run_timestamp(run_at: datetime | None = None) -> datetime:
    """Return the timestamp for all of a run's writes: ``run_at`` if given, otherwise the current UTC time."""
    return run_at or datetime.now(timezone.utc)


def require_batch_ids(batch_ids: str | Iterable[str]) -> list[str]:
    """Return the batch IDs as a deduplicated list. Rejects empty IDs, which usually indicate a missing parameter."""
    id_list = (
        [batch_ids]
        if batch_ids is None or isinstance(batch_ids, str)
        else list(batch_ids)
    )
    if not all(isinstance(batch_id, str) and batch_id for batch_id in id_list):
        raise BatchIdError(f"a batch id must be non-empty text, got {batch_ids!r}")
    return list(dict.fromkeys(id_list))


def filter_batches(df: DataFrame, batch_ids: str | Iterable[str]) -> DataFrame:
    """Filter to the given batches. On a table partitioned by batch, all other partitions are pruned."""
    return df.filter(col("batch_id").isin(require_batch_ids(batch_ids)))


def with_batch_id(df: DataFrame, batch_id: str) -> DataFrame:
    """Validate ``batch_id`` and add it as a column."""
    require_batch_ids(batch_id)
    return df.withColumn("batch_id", lit(batch_id))


def with_lineage(scan: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Add the ingestion timestamp and source file path to a file scan. Streams use the micro-batch timestamp."""
    loaded_at = (
        current_timestamp() if scan.isStreaming else lit(resolve_run_timestamp(run_at))
    )
    return scan.withColumns(
        {"ingestion_timestamp": loaded_at, "source_file": col("_metadata.file_path")}
    )


def row_origin() -> Column:
    """Return the file path and row index in a Parquet scan, which distinguish duplicates even across task retries."""
    return struct("_metadata.file_path", "_metadata.row_index")


def with_audit_timestamps(df: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Add created and updated timestamps, both set to the run timestamp."""
    return df.withColumns(dict.fromkeys(AUDIT, lit(resolve_run_timestamp(run_at))))
