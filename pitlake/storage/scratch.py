"""Shared scratch space for intermediate results.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. They survive executor loss, truncate the
lineage of iterative jobs, and give the planner accurate size statistics, so it broadcasts only small tables.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitlake.session import changed_settings, is_local
from pitlake.storage import files


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        files.TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "pitlake").path
    )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is shared by all executors and removed when the application exits."""
    return files.TemporaryFolder(spark, _scratch_root(spark), label).path


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame that reads the result."""
    return _write_and_scan(
        rows, scratch_folder(rows.sparkSession, "rows"), partition_by
    )


def save_with_metrics(
    rows: DataFrame,
    *metric_exprs: str,
    save: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list]:
    """Save ``rows`` and return the saved DataFrame and the given SQL aggregates, without running an extra job.

    The write tasks collect the metrics, and Spark counts each task only once even if it is retried.
    """
    observation = Observation()
    metric_names = [f"measure_{index}" for index in range(len(metric_exprs))]
    saved_df = save(
        rows.observe(
            observation,
            *(
                F.expr(expr).alias(name)
                for expr, name in zip(metric_exprs, metric_names)
            ),
        )
    )
    metrics = observation.get
    return saved_df, [metrics[name] for name in metric_names]


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so that long-running applications do not leak storage."""
    with files.TemporaryFolder(
        rows.sparkSession, _scratch_root(rows.sparkSession), "rows"
    ) as folder:
        yield _write_and_scan(rows, folder, None)


def _write_and_scan(
    rows: DataFrame, folder: str, partition_by: str | None
) -> DataFrame:
    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.escape_glob(f"{folder}/data")
    )


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose outputs are all deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files as soon as a query ends instead of waiting for garbage collection.

    Use it around steps whose results are saved, so that shuffle disk usage is bounded by the largest step.
    """
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class LatestCheckpoint:
    """The latest checkpoint of an iterative job. Each save deletes the previous one, so at most two exist at once."""

    def __init__(self) -> None:
        self._folder: files.TemporaryFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint and read it back. DataFrames from earlier checkpoints become invalid."""
        folder = files.TemporaryFolder(
            rows.sparkSession, _scratch_root(rows.sparkSession), "state"
        )
        checkpoint_df = _write_and_scan(rows, folder.path, None)
        self.close()
        self._folder = folder
        return checkpoint_df

    def close(self) -> None:
        """Delete the current checkpoint, if any."""
        if self._folder:
            self._folder.remove()
            self._folder = None


class IterationResults:
    """The per-iteration results of an iterative job, all with the same schema."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, "steps")
        self._schema = None
        self._count = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next iteration's result and read it back."""
        path = f"{self._folder}/{self._count}"
        rows.write.parquet(path)
        self._schema = rows.schema
        self._count += 1
        return self._scan(path)

    def all(self) -> DataFrame:
        """Read the results of all saved iterations in a single scan."""
        return self._scan(self._folder)

    def _scan(self, path: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            files.escape_glob(path), recursiveFileLookup=True
        )
