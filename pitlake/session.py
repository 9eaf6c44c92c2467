"""SparkSession configuration and concurrent job execution within a session."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

# Static settings that cannot change after the session is created.
_STARTUP_SETTINGS = {
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Merges and iterative jobs reuse the same few plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sends listeners a plan description after every stage, which is verbose by default.
    "spark.sql.ui.explainMode": "simple",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # 1 MB of these tables holds tens of thousands of rows, enough to justify a separate task when cores are idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Each task writes only a few partitions, so use concurrent writers to avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("pitlake").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_settings(spark, _DEFAULT_SETTINGS).items():
        spark.conf.set(key, value)
    if is_local(spark):
        # Hadoop spawns a process for each file it creates on local disk, and checksum files double the file count.
        file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        file_system.getLocal(spark._jsc.hadoopConfiguration()).setWriteChecksum(False)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class JobPool:
    """Submits Spark jobs from a thread pool so that small tables do not queue behind large ones.

    Exiting the ``with`` block waits for all jobs and then raises the first failure; any others are logged.
    """

    def __init__(self, spark: SparkSession, max_workers: int = 12) -> None:
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers, thread_name_prefix="pitlake")
        self._futures: list[Future] = []

    def submit(
        self, job: Callable, *args: object, after: Iterable[Future] = ()
    ) -> Future:
        """Run ``job(*args)`` once all dependencies in ``after`` succeed. The job does not run if any of them fails."""
        dependencies = list(after)

        def run() -> object:
            for dependency in dependencies:
                dependency.result()
            return job(*args)

        future = self._pool.submit(inheritable_thread_target(self._spark)(run))
        self._futures.append(future)
        return future

    def __enter__(self) -> JobPool:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        self._pool.shutdown(cancel_futures=exc_type is not None)
        failures = [
            future.exception() for future in self._futures if not future.cancelled()
        ]
        failures = [
            failure for failure in dict.fromkeys(failures) if failure is not None
        ]
        first_failure = failures.pop(0) if failures and exc_type is None else None
        for failure in failures:
            logger.error("another job failed too: %s", failure)
        if first_failure is not None:
            raise first_failure
