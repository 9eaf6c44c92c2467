"""Tune Spark settings to the size of a job's input.

Parquet compresses this data to a few percent of its size in a sort or shuffle. An input of a few dozen megabytes
therefore already counts as large: extra jobs that avoid shuffling its rows cost less than they save.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pitlake.session import changed_settings, get_unset_settings

LARGE_INPUT_SETTING = "pitlake.largeInputBytes"
_LARGE_INPUT_BYTES = 32 << 20
_INPUT_BYTES_PER_TASK = 2 << 20
_MAX_TASKS = 10_000
_INITIAL_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_MB = 8
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}
_FILE_LAYOUT_SETTINGS = {
    # A row group is always read by a single task, regardless of the split size.
    "parquet.block.size": str(4 << 20),
    # Rows are written once per layer and rewritten by merges, so stronger compression is worth the cost.
    "spark.sql.parquet.compression.codec": "zstd",
}
_UNKNOWN_SIZE = 2**63 - 1


def input_bytes(rows: DataFrame) -> int:
    """Return the stored size of the largest input table of ``rows``, or 0 if unknown. Does not trigger a job."""
    if rows.isStreaming:
        return 0
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def is_large(rows: DataFrame) -> bool:
    """Whether ``rows`` are computed from a table of at least ``pitlake.largeInputBytes``."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(LARGE_INPUT_SETTING, str(_LARGE_INPUT_BYTES))
    )
    return not rows.isStreaming and input_bytes(rows) >= threshold_bytes


def task_count(rows: DataFrame) -> int:
    """Return the shuffle partition count needed to sort ``rows`` in memory, never below the session's setting."""
    conf = rows.sparkSession.conf
    configured_partitions = int(
        conf.get(_INITIAL_TASKS, None) or conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        configured_partitions,
        min(input_bytes(rows) // _INPUT_BYTES_PER_TASK, _MAX_TASKS),
    )


@dataclass
class _LargeJobs:
    """The number of large jobs running in a session, and the exit stack that reverts their config overrides."""

    running: int = 0
    settings: ExitStack = field(default_factory=ExitStack)


_LARGE_JOBS: WeakKeyDictionary[SparkSession, _LargeJobs] = WeakKeyDictionary()
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily increase parallelism if ``rows`` is large, so that each task's sort fits in memory.

    A partitioned write sorts each input split, so the session's split size is capped at ``_MAX_SPLIT_MB``.
    Safe for concurrent threads: the session's settings are restored when the last one exits its block.
    """
    if not is_large(rows):
        yield
        return
    spark = rows.sparkSession
    with _SETTINGS_LOCK:
        overrides = get_unset_settings(
            spark, _SMALL_SPLIT_SETTINGS | _FILE_LAYOUT_SETTINGS
        ) | {_INITIAL_TASKS: str(task_count(rows))}
        if spark._jconf.filesMaxPartitionBytes() > _MAX_SPLIT_MB << 20:
            overrides[_SPLIT_SIZE] = f"{_MAX_SPLIT_MB}m"
        jobs = _LARGE_JOBS.setdefault(spark, _LargeJobs())
        jobs.settings.enter_context(changed_settings(spark, overrides))
        jobs.running += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            jobs.running -= 1
            if not jobs.running:
                jobs.settings.close()
