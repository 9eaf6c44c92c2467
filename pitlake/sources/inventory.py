"""Inventory of the files under a landing root.

Spark's file sources skip empty and hidden files and hold the entire listing in one process. An inventory must
include every file, so executors list folders and write files directly through Arrow's file systems.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    struct,
    substring_index,
    unix_micros,
    when,
)

from pitlake.errors import PitlakeError
from pitlake.operators.joins import enrich
from pitlake.operators.lineage import filter_batches
from pitlake.sources.archive import Archive
from pitlake.sources.spec import Format, Source
from pitlake.storage import files
from pitlake.storage.scratch import (
    IterationResults,
    materialize,
    save_with_metrics,
    scratch_folder,
)

CHUNK_CHARACTERS = 4 << 20
ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_seconds bigint"
)


def _arrow_uri(spark: SparkSession, root: str) -> str:
    scheme, _, rest = files.qualified(spark, root).partition(":")
    prefix = {"file": "file://", "s3a": "s3:"}.get(scheme, f"{scheme}:")
    return prefix + quote(rest, safe="/:@")


def _iter_folder_entries(
    file_system: arrow_fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Yield (name, is_folder, size, mtime) per entry. Mounted folder listings are streamed, not held in memory."""
    if file_system.type_name == "local":
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield entry.name, entry.is_dir(), entry.stat().st_size, entry.stat().st_mtime_ns // 10**9
    else:
        for entry in file_system.get_file_info(arrow_fs.FileSelector(folder)):
            yield entry.base_name, not entry.is_file, entry.size or 0, (
                entry.mtime_ns or 0
            ) // 10**9


def list_files(
    spark: SparkSession, root: str, entries_per_batch: int = ENTRIES_PER_BATCH
) -> DataFrame:
    """List every file under ``root`` with its relative path, size and modification time, without opening it.

    The tree is traversed breadth-first, with each level's folders distributed across tasks.
    """
    uri = _arrow_uri(spark, root)

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_fs.FileSystem.from_uri(uri)
        entries = (
            (prefix + name, *metadata)
            for batch in batches
            for prefix in batch["prefix"].to_pylist()
            for name, *metadata in _iter_folder_entries(
                file_system, f"{base_path.rstrip('/')}/{prefix}"
            )
        )
        while chunk := list(islice(entries, entries_per_batch)):
            yield pa.record_batch(
                list(zip(*chunk)),
                names=["file_path", "is_folder", "size_bytes", "modified_seconds"],
            )

    levels = IterationResults(spark)
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS prefix")
    folder_count = 1
    while folder_count:
        level_df = folders_df.mapInArrow(scan_folders, _ENTRY_SCHEMA)
        level_df, (folder_count,) = save_with_metrics(
            level_df, "count_if(is_folder)", save=levels.save
        )
        folders_df = level_df.filter("is_folder").selectExpr(
            "file_path || '/' AS prefix"
        )
        folders_df = folders_df.repartition(
            min(folder_count + 1, spark.sparkContext.defaultParallelism), "prefix"
        )
    files_df = (
        levels.all()
        .filter("NOT is_folder")
        .withColumn("file_name", substring_index("file_path", "/", -1))
    )
    return files_df.selectExpr(
        "file_path",
        "left(file_path, length(file_path) - length(file_name) - 1) AS folder",
        "file_name",
        "size_bytes",
        "timestamp_seconds(modified_seconds) AS modified_at",
    )


def _read_chunks(
    stream: pa.NativeFile, format_name: str | None, piece_characters: int
) -> Iterator[str]:
    """Yield a file's text. CSV and JSON Lines are split into self-contained chunks, each CSV chunk with the header."""
    reader = io.TextIOWrapper(stream, "utf-8-sig", newline="\n")
    if format_name not in (Format.CSV.name, Format.JSON_LINES.name):
        yield reader.read()
        return
    header, lines = "", reader.readlines(piece_characters) or [""]
    while lines:
        yield header + "".join(lines)
        if format_name == Format.CSV.name and not header:
            header = next((line for line in lines if line.strip(" \r\n")), "")
        lines = reader.readlines(piece_characters)


def read_files(
    files_df: DataFrame, root: str, piece_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Read each ``file_path`` under ``root`` into a ``content`` column and drop the ``format`` column.

    CSV and JSON Lines files produce one row per chunk of complete lines, so they can be of any size. A file that is
    not valid UTF-8 produces a row with null content.
    """
    spark = files_df.sparkSession
    passthrough_schema = files_df.drop("format").schema.toNullable()
    uri = _arrow_uri(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_fs.FileSystem.from_uri(uri)

        def read_file(
            path: str, format_name: str | None, compression: str | None = "detect"
        ) -> Iterator[str | None]:
            has_yielded = False
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression
            ) as stream:
                try:
                    for chunk in _read_chunks(stream, format_name, piece_characters):
                        has_yielded = True
                        yield chunk
                except UnicodeDecodeError:
                    yield None
                except OSError:
                    if has_yielded or compression is None:
                        raise
                    # The content may not match the codec implied by the extension, so retry without decompression.
                    yield from read_file(path, format_name, None)

        for batch in batches:
            for index, file in enumerate(
                batch.select(["file_path", "format"]).to_pylist()
            ):
                row = batch.slice(index, 1).drop_columns("format")
                for content in read_file(*file.values()):
                    yield row.append_column("content", pa.array([content], pa.string()))

    repartitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.mapInArrow(
        read_partition, f"{passthrough_schema.toDDL()}, content string"
    )


def read_landed_files(
    spark: SparkSession,
    root: str,
    batch_ids: Iterable[str] | None = None,
    chunked_sources: Iterable[Source] = (),
    piece_characters: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Read the files at ``<root>/<batch>/<dataset>`` as rows with their content, optionally filtered by batch.

    Files are read whole, except those belonging to ``chunked_sources``; see ``read_files``.
    """
    files_df = (
        list_files(spark, root)
        .filter("folder != ''")
        .selectExpr(
            "file_path",
            "split_part(file_path, '/', 1) AS batch_id",
            "substring_index(split_part(file_path, '/', 2), '.', 1) AS dataset",
            "modified_at",
        )
    )
    if batch_ids is not None:
        files_df = filter_batches(files_df, batch_ids)
    formats = (
        when(col("dataset") == source.name, source.format.name)
        for source in chunked_sources
    )
    return read_files(
        files_df.withColumn("format", coalesce(*formats, expr("string(NULL)"))),
        root,
        piece_characters,
    )


def restore_files(landed_df: DataFrame, root: str, keep_times: bool = True) -> None:
    """Restore archived files under ``root``. Writes are idempotent, so task retries are safe.

    Tasks can only restore ``modified_at`` on a mounted file system; elsewhere, ``keep_times`` raises ``PitlakeError``.
    """
    uri = _arrow_uri(landed_df.sparkSession, root)
    if keep_times and not uri.startswith("file:"):
        raise PitlakeError(
            f"files placed below {root} cannot keep their modification times; use a mounted folder"
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for relative_path, content, mtime_micros in zip(
                batch[0].to_pylist(), batch[1], batch[2].to_pylist()
            ):
                if ".." in relative_path.split("/"):
                    raise ValueError(f"{relative_path} leads out of the landing root")
                path = f"{base_path}/{relative_path}"
                file_system.create_dir(path.rpartition("/")[0])
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
                if keep_times:
                    os.utime(path, ns=(mtime_micros * 1000, mtime_micros * 1000))
            yield batch.select(["file_path"])

    files_df = landed_df.select("file_path", "content", unix_micros("modified_at"))
    files_df.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def find_duplicate_deliveries(landed_df: DataFrame) -> DataFrame:
    """Return non-empty files that duplicate an earlier file's content in the same dataset, with the original's path.

    Contents are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    digests_df = landed_df.filter("content != ''").selectExpr(
        "file_path",
        "dataset",
        "batch_id",
        "modified_at",
        "unhex(sha2(content, 256)) AS digest",
    )
    digests_df = materialize(digests_df)
    earliest_file = F.min(struct("modified_at", "file_path", "batch_id")).alias(
        "original"
    )
    return (
        enrich(
            digests_df,
            digests_df.groupBy("dataset", "digest").agg(earliest_file),
            ["dataset", "digest"],
            "inner",
        )
        .filter("file_path != original.file_path")
        .selectExpr(
            "file_path",
            "dataset",
            "batch_id",
            "original.file_path AS original_path",
            "batch_id = original.batch_id AS same_batch",
        )
    )


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archive's landed files under a new landing root and list them."""
    root = scratch_folder(spark, "landing")
    restore_files(Archive(spark, data_dir).landed_files(), root)
    return list_files(spark, root)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that would duplicate an earlier file's records if loaded."""
    return find_duplicate_deliveries(Archive(spark, data_dir).landed_files())
