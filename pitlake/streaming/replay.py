"""Replay archived data through a streaming job to rebuild its table or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from pitlake.operators.lineage import row_origin
from pitlake.sources.archive import Archive
from pitlake.sources.delivery import deliver
from pitlake.sources.landing import Landing
from pitlake.sources.spec import Source
from pitlake.storage import files
from pitlake.storage.scratch import scratch_folder
from pitlake.storage.sizing import is_large, sized_for
from pitlake.streaming.sinks import start


class Replay:
    """Stages archived rows as files and moves them incrementally into watched input directories."""

    def __init__(self, archive: Archive, num_increments: int = 3) -> None:
        self._archive = archive
        self._spark = archive.spark
        self._increments = num_increments
        self._folder = scratch_folder(self._spark, "replay")
        self._staged = Landing(self._spark, f"{self._folder}/staged")
        self._watched = Landing(self._spark, f"{self._folder}/watched")
        self._waiting: list[tuple[Source, list[str]]] = []

    def landed(self, source: Source) -> DataFrame:
        """Return a stream of a source's landing files, delivered in complete batches but out of order."""
        if not source.folders:
            raise ValueError(f"{source.name} is not delivered in batches")
        deliver(self._archive.raw(source), source, self._staged)
        self._watch(source)
        return self._watched.stream(source)

    def scattered(self, source: Source, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Return an unordered stream of a source's raw rows. Even exact duplicates may arrive in different increments."""
        raw_df = self._archive.raw(source).select(*columns)
        hashed_df = raw_df.withColumn("lot", xxhash64(row_origin()))
        # A large source already has enough read parallelism, so skip the rebalance.
        balanced_df = (
            hashed_df if is_large(raw_df) else hashed_df.hint("rebalance", "lot")
        )
        staged_df = balanced_df.withColumn(
            "increment", pmod("lot", lit(self._increments))
        ).drop("lot")
        with sized_for(raw_df):
            staged_df.write.partitionBy("increment").parquet(
                self._staged.folder(source)
            )
        self._watch(source)
        reader = self._spark.readStream.schema(raw_df.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(files.escape_glob(self._watched.folder(source)))

    def run(self, writer: DataStreamWriter) -> None:
        """Process all increments, stopping the query before the last one and restarting it from its checkpoint."""
        *initial_increments, final_increment = range(self._increments)
        self._run_until_drained(writer, initial_increments)
        self._run_until_drained(writer, [final_increment])

    def _watch(self, source: Source) -> None:
        files.make_folder(self._spark, self._watched.folder(source))
        self._waiting.append(
            (source, files.list_names(self._spark, self._staged.folder(source)))
        )

    def _arrive(self, increment: int) -> None:
        for source, names in self._waiting:
            staging_dir = self._staged.folder(source)
            input_dir = self._watched.folder(source)
            for name in names[increment :: self._increments]:
                files.move(self._spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")

    def _run_until_drained(
        self, writer: DataStreamWriter, increments: Iterable[int]
    ) -> None:
        query = None
        try:
            for increment in increments:
                self._arrive(increment)
                query = query or start(self._spark, writer, f"{self._folder}/progress")
                # Wait twice: the first call can return early if a file listing began before the files arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            if query:
                query.stop()
