"""Streaming table sinks with exactly-once semantics.

Spark may replay the last micro-batch after a restart, so every sink here is idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitlake.operators.merge import upsert_into_table
from pitlake.session import changed_settings, is_local, get_unset_settings
from pitlake.storage.scratch import materialized
from pitlake.storage.table import Table

# Without a watermark, state is unbounded, so RocksDB keeps it on executor disks rather than on the heap.
# Changelog checkpointing stays off: with it, Spark 4.1 can fail to reload the state of a task that was interrupted.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting state rows costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query or resume it from ``checkpoint_dir``, which must be shared by all executors.

    Existing session settings take precedence over the defaults, and the session config is restored afterwards.
    """
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is too many for local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _START_LOCK, changed_settings(spark, get_unset_settings(spark, defaults)):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def for_each_micro_batch(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch(batch_df, batch_id)`` for each micro-batch in the given output mode.

    Spark disables adaptive query execution (AQE) for stateful streams. It can be re-enabled downstream of the
    stateful operator, where it is needed to handle skewed keys and size output files.
    """

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with changed_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(write_with_aqe)


def append_sink(
    stream_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Transform and append each micro-batch. The batch ID is committed with the data, so replays are skipped."""
    table.create(transform(stream_df).schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if table.version().marks.get(query_id, -1) < batch_id:
            table.append(transform(batch_df), marks={query_id: batch_id})
        else:
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    return for_each_micro_batch(stream_df, "append", append_batch)


def overwrite_sink(aggregate_df: DataFrame, table: Table) -> DataStreamWriter:
    """Overwrite the table with the complete result of a low-cardinality aggregation after each micro-batch."""
    table.create(aggregate_df.schema)

    def overwrite_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite(batch_df)
        table.free_superseded()

    return for_each_micro_batch(aggregate_df, "complete", overwrite_batch)


def upsert_sink(
    aggregate_df: DataFrame, table: Table, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Upsert the aggregate rows updated by each micro-batch, matching on ``key_columns``."""
    table.create(aggregate_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(batch_df) as updates_df:
            upsert_into_table(table, updates_df, key_columns)
        table.free_superseded()

    return for_each_micro_batch(aggregate_df, "update", upsert_batch)
