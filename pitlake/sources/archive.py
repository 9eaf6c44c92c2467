"""An archive of past deliveries: a folder with one Parquet table per source."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_micros

from pitlake.operators.columns import quoted, union_by_name
from pitlake.operators.conform import TableSpec, current_rows
from pitlake.operators.lineage import filter_batches, with_lineage
from pitlake.racing import REGION_LOOKUP_TABLE
from pitlake.sources.spec import Source, ddl
from pitlake.storage import files
from pitlake.storage.warehouse import Warehouse

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Run:
    """A requested run of a batch job: its sequence number, batch ID and run timestamp."""

    run_id: int
    batch_id: str
    run_at: datetime


@dataclass(frozen=True)
class Archive:
    """Reads ``<root>/<table>.parquet``. Schemas are declared, so opening a table triggers no Spark job.

    The bronze layer also retains every delivery, so a warehouse root can be used as an archive of its sources.
    """

    spark: SparkSession
    root: str

    def raw(self, source: Source) -> DataFrame:
        """Return all raw records for a source, with their batch IDs."""
        if self._warehouse:
            return self._warehouse.read("bronze", source.name).selectExpr(
                *map(quoted, source.columns)
            )
        table_name = source.archive_table or f"raw_{source.name}"
        if source.batch_from is None:
            return self._table(table_name, ddl(source.columns))
        df = self._table(table_name, ddl(source.fields))
        return df.withColumn("batch_id", expr(source.batch_from)).filter(
            "batch_id IS NOT NULL"
        )

    def read(
        self,
        source: Source,
        batch_ids: Sequence[str] | None = None,
        run_at: datetime | None = None,
    ) -> DataFrame:
        """Read the given batches (all by default), adding load time and source file lineage columns."""
        df = with_lineage(self.raw(source), run_at)
        return df if batch_ids is None else filter_batches(df, batch_ids)

    def delivered(self, source: Source, batch_ids: Sequence[str]) -> list[str]:
        """Return all ``batch_ids``. The archive is complete, so a batch with no rows counts as an empty delivery."""
        return list(batch_ids)

    def current(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Return the key and given silver columns of the latest row per key, as in a merged silver table."""
        return current_rows(self.raw(spec.source), spec, *columns)

    def batch_ids(self, sources: Iterable[Source]) -> list[str]:
        """Return the IDs of batches with rows in any of the sources, oldest first."""
        batches_df = union_by_name(
            self.raw(source).select("batch_id") for source in sources
        ).distinct()
        return sorted(row.batch_id for row in batches_df.collect())

    def runs(self) -> list[Run]:
        """Return the requested runs, ordered by run ID."""
        runs_df = self._table(
            "batch_runs", "run_id bigint, batch_id string, run_at timestamp"
        )
        rows = runs_df.select("run_id", "batch_id", unix_micros("run_at")).collect()
        return [
            Run(run_id, batch_id, _EPOCH + timedelta(microseconds=ts))
            for run_id, batch_id, ts in sorted(rows)
        ]

    def last_run_at(self) -> datetime | None:
        """Return the timestamp of the last requested run, or None if there are no runs."""
        runs = self.runs()
        return runs[-1].run_at if runs else None

    def nationality_regions(self) -> DataFrame:
        """Return the manually maintained nationality-to-region lookup table, including duplicates."""
        if self._warehouse:
            return self._warehouse.read("gold", REGION_LOOKUP_TABLE)
        return self._table("nationality_regions", "nationality string, region string")

    def landed_files(self, *sources: Source) -> DataFrame:
        """Return one row per file awaiting ingestion, with its full content, optionally filtered by source."""
        landed_df = self._table(
            "landing_files",
            "file_path string, batch_id string, dataset string, modified_at timestamp, content string",
        )
        return (
            landed_df.filter(col("dataset").isin([source.name for source in sources]))
            if sources
            else landed_df
        )

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse.at(self.spark, self.root)
        return warehouse if files.exists(self.spark, warehouse.bronze) else None

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.escape_glob(f"{self.root}/{name}.parquet")
        )
