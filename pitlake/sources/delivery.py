"""Write records as landing files, to replay an archive or export it to another warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from pitlake.operators.columns import quoted
from pitlake.operators.joins import enrich
from pitlake.operators.lineage import row_origin
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.sources.landing import Landing
from pitlake.sources.readers import CSV_DIALECT
from pitlake.sources.spec import Format, Source
from pitlake.storage.scratch import scratch_folder
from pitlake.storage.sizing import is_large, sized_for

RECORDS_PER_DOCUMENT = 5_000
RECORDS_PER_CSV_FILE = 1_000_000
RECORDS_PER_COMPRESSED_FILE = 500_000
_MIN_RECORDS_PER_FILE = 2_000
_MIN_DOCUMENT_FILL_RATIO = 0.25


def write_csv(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write CSV with a header, preserving spaces and line breaks. Files are not splittable, so their size is capped."""
    _rebalance_by_folder(rows, folders).write.partitionBy(*folders).options(
        **CSV_DIALECT,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        maxRecordsPerFile=RECORDS_PER_CSV_FILE,
    ).csv(path)


def write_json_lines(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write JSON Lines. Large deliveries are gzipped, with file size capped because gzip is not splittable."""
    options = (
        {"compression": "gzip", "maxRecordsPerFile": RECORDS_PER_COMPRESSED_FILE}
        if is_large(rows)
        else {}
    )
    with sized_for(rows):
        _rebalance_by_folder(rows, folders).write.partitionBy(*folders).options(
            **options
        ).json(path)


def write_json_documents(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    records_per_document: int = RECORDS_PER_DOCUMENT,
    byte_order_mark: bool = False,
) -> None:
    """Write rows from a Parquet scan as one multiline JSON array per file.

    Each document is built and read by a single task, so large partitions are split into documents of about
    ``records_per_document`` rows. Large deliveries are gzipped unless the files must start with a byte order mark.
    """
    prefix = "\N{BYTE ORDER MARK}" * byte_order_mark + "[\n  "
    documents_df = (
        _assign_to_documents(rows, folders, records_per_document)
        .groupBy(*folders, "document")
        .agg(concat_ws(",\n  ", collect_list(to_json("record"))).alias("elements"))
        .select(*folders, concat(lit(prefix), "elements", lit("\n]")))
    )
    compression = "gzip" if is_large(rows) and not byte_order_mark else None
    with sized_for(rows):
        documents_df.write.partitionBy(*folders).option("maxRecordsPerFile", 1).text(
            path, compression
        )


def _assign_to_documents(
    rows: DataFrame, folders: Sequence[str], target_rows: int
) -> DataFrame:
    """Return each row as a ``record`` struct, with its partition columns and a ``document`` ID within the partition.

    Adjacent rows of a large input stay together so they compress well downstream, unless partitions are so
    interleaved that this would produce small documents. Otherwise, each partition's rows are distributed by hash.
    """
    record = struct(
        *(quoted(name) for name in rows.columns if name not in folders)
    ).alias("record")
    chunk_id = xxhash64(
        row_origin()["file_path"], floor(row_origin()["row_index"] / target_rows)
    )
    if (
        is_large(rows)
        and _avg_rows_per_chunk(rows, folders, chunk_id)
        >= target_rows * _MIN_DOCUMENT_FILL_RATIO
    ):
        return rows.select(*folders, record, chunk_id.alias("document"))
    partition_hash = xxhash64(lit(0), *folders).alias("folder")
    counts_df = rows.groupBy(partition_hash).agg(
        ceil(count("*") / target_rows).alias("documents")
    )
    records_df = rows.select(
        *folders, partition_hash, record, xxhash64(row_origin()).alias("lot")
    )
    return enrich(records_df, counts_df, "folder").select(
        *folders, "record", pmod("lot", "documents").alias("document")
    )


def _rebalance_by_folder(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns into evenly sized tasks: few files for small partitions, many for skewed ones."""
    return (
        rows.hint("rebalance", *folders)
        if folders and not _can_skip_rebalance(rows, folders)
        else rows
    )


def _can_skip_rebalance(rows: DataFrame, folders: Sequence[str]) -> bool:
    """Return whether the input is large and its tasks have enough rows per output partition to avoid small files."""
    return (
        is_large(rows)
        and _avg_rows_per_chunk(rows, folders, spark_partition_id())
        >= _MIN_RECORDS_PER_FILE
    )


def _avg_rows_per_chunk(
    rows: DataFrame, folders: Sequence[str], chunk_id: Column
) -> float:
    """Return the average row count per combination of ``chunk_id`` and output partition."""
    return rows.groupBy(chunk_id, *folders).count().agg(avg("count")).first()[0] or 0


_WRITERS = {
    Format.CSV: write_csv,
    Format.JSON_LINES: write_json_lines,
    Format.JSON_DOCUMENT: write_json_documents,
}


def deliver(rows: DataFrame, source: Source, landing: Landing) -> None:
    """Write stored raw rows, unchanged, in the source's format to its landing folder, which must not exist yet."""
    _WRITERS[source.format](
        rows.selectExpr(*map(quoted, source.columns)),
        landing.folder(source),
        source.folders,
    )


def deliver_archive(
    archive: Archive, sources: Iterable[Source], root: str | None = None
) -> Landing:
    """Replay the archived sources as files under ``root``, which defaults to a scratch folder."""
    landing = Landing(archive.spark, root or scratch_folder(archive.spark, "landing"))
    with JobPool(archive.spark) as pool:
        for source in sources:
            pool.submit(deliver, archive.raw(source), source, landing)
    return landing
