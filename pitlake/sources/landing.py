"""The landing zone, where sources deliver their files.

The following layouts are supported. A trailing ``<source>`` is either a folder or a single file with its extension::

    <root>/<source>                                       a snapshot; batch_id, if any, is a regular field
    <root>/<id>/<source>                                  a manually uploaded batch
    <root>/<source>/batch_id=<id>/[file_name=<name>/]     a batch exported by Spark
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr
from pyspark.sql.types import StructType

from pitlake.functions.text import percent_decode
from pitlake.operators.columns import quoted, union_by_name
from pitlake.operators.lineage import (
    LINEAGE,
    require_batch_ids,
    resolve_run_timestamp,
    with_batch_id,
    with_lineage,
)
from pitlake.sources.literal import empty_table
from pitlake.sources.readers import read_csv_by_header, read_declared
from pitlake.sources.spec import Format, Source, ddl
from pitlake.storage import files


@dataclass(frozen=True)
class Landing:
    """Reads landed files with their source's declared schema."""

    spark: SparkSession
    root: str

    def folder(self, source: Source) -> str:
        """Return the path of the source's landing folder."""
        return f"{self.root}/{source.name}"

    def read(
        self,
        source: Source,
        batch_ids: Sequence[str] | None = None,
        run_at: datetime | None = None,
    ) -> DataFrame:
        """Read the given batches (all by default) with lineage columns, without scanning other folders."""
        if batch_ids is None:
            candidate_batch_ids = [
                name
                for name in files.list_names(self.spark, self.root)
                if name != source.name
            ]
            dfs = self._scan_own(source) + self._scan_dropped(
                source, candidate_batch_ids
            )
            if not dfs:
                raise FileNotFoundError(f"{source.name} has no files below {self.root}")
        else:
            batch_ids = require_batch_ids(batch_ids)
            exported_paths = self._exported(source, batch_ids)
            dfs = self._scan_exported(source, exported_paths) + self._scan_dropped(
                source, batch_ids
            )
            if not dfs:
                return empty_table(
                    self.spark, StructType.fromDDL(ddl({**source.columns, **LINEAGE}))
                )
        run_at = resolve_run_timestamp(run_at)
        return union_by_name(_as_bronze(df, source, run_at) for df in dfs)

    def delivered(self, source: Source, batch_ids: Sequence[str]) -> list[str]:
        """Return the ``batch_ids`` for which the source has a folder or file."""
        return [
            batch_id
            for batch_id in require_batch_ids(batch_ids)
            if self._exported(source, [batch_id]) or self._dropped(source, [batch_id])
        ]

    def stream(
        self, source: Source, files_per_increment: int | None = None
    ) -> DataFrame:
        """Stream the source's landing folder, partitioned by ``source.folders``, reading each new file once."""
        # By default, streams skip files over a week older than the newest file, which could drop late-arriving copies.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_increment:
            reader = reader.option("maxFilesPerTrigger", files_per_increment)
        fields = {
            name: data_type
            for name, data_type in source.columns.items()
            if name not in source.folders
        }
        df = read_declared(
            reader,
            source.format,
            files.escape_glob(self.folder(source)),
            fields,
            source.folders,
        )
        return _as_bronze(df, source, None)

    def _existing(self, paths: Sequence[str]) -> list[str]:
        return [
            files.escape_glob(path) for path in paths if files.exists(self.spark, path)
        ]

    def _named_after(self, source: Source, parent: str) -> list[str]:
        return self._existing(
            [
                f"{parent}/{source.name}",
                f"{parent}/{source.name}.{source.format.extension}",
            ]
        )

    def _exported(self, source: Source, batch_ids: Sequence[str]) -> list[str]:
        folder_names = (
            files.partition_folder("batch_id", batch_id) for batch_id in batch_ids
        )
        return self._existing(
            [f"{self.folder(source)}/{name}" for name in folder_names]
        )

    def _dropped(self, source: Source, batch_ids: Sequence[str]) -> list[str]:
        # Skip IDs that are not plain folder names to prevent path traversal outside the landing root.
        folder_names = (
            batch_id
            for batch_id in batch_ids
            if "/" not in batch_id and batch_id not in (".", "..")
        )
        return [
            path
            for name in folder_names
            for path in self._named_after(source, f"{self.root}/{name}")
        ]

    def _scan_own(self, source: Source) -> list[DataFrame]:
        """Scan the source's top-level folder or file: either all exported batches or the snapshot."""
        source_folder = files.escape_glob(self.folder(source))
        if files.glob_exists(self.spark, f"{source_folder}/batch_id=*"):
            return self._scan_exported(source, [source_folder])
        paths = self._named_after(source, self.root)
        if source.format is Format.CSV:
            return [
                read_csv_by_header(self.spark, path, source.fields, source.bookkeeping)
                for path in paths
            ]
        return [
            read_declared(self.spark.read, source.format, path, source.columns)
            for path in paths
        ]

    def _scan_exported(self, source: Source, paths: list[str]) -> list[DataFrame]:
        reader = self.spark.read.option("basePath", self.folder(source))
        return (
            [
                read_declared(
                    reader, source.format, paths, source.fields, source.bookkeeping
                )
            ]
            if paths
            else []
        )

    def _scan_dropped(
        self, source: Source, batch_ids: Sequence[str]
    ) -> list[DataFrame]:
        paths = self._dropped(source, batch_ids)
        if not paths:
            return []
        df = read_declared(
            self.spark.read.option("recursiveFileLookup", "true"),
            source.format,
            paths,
            source.fields,
        )
        if len(batch_ids) == 1:
            return [with_batch_id(df, batch_ids[0])]
        # The batch ID is the first segment of the file path after the landing root.
        root_depth = len(files.qualified(self.spark, self.root).rstrip("/").split("/"))
        batch_folder = expr(
            f"split_part(replace(_metadata.file_path, ':///', ':/'), '/', {root_depth + 1})"
        )
        return [df.withColumn("batch_id", percent_decode(batch_folder))]


def _as_bronze(raw_df: DataFrame, source: Source, run_at: datetime | None) -> DataFrame:
    df = with_lineage(raw_df, run_at)
    if source.tracks_files:
        file_name_cols = ["file_name"] if "file_name" in raw_df.columns else []
        df = df.withColumn(
            "file_name",
            coalesce(*file_name_cols, percent_decode(col("_metadata.file_name"))),
        )
    return df.selectExpr(*map(quoted, [*source.columns, *LINEAGE]))
