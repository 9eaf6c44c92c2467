"""Streaming loads for bronze, silver and a live fact feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from pitlake.operators.columns import quoted, drop_null_keys
from pitlake.operators.conform import TableSpec, standardize, validate_and_deduplicate
from pitlake.operators.joins import enrich
from pitlake.operators.merge import upsert_into_table
from pitlake.plans.bronze import bronze_table
from pitlake.plans.gold import build_region_lookup, with_outcome_flags, with_region
from pitlake.plans.silver import silver_table
from pitlake.racing import CONSTRUCTORS, ENTRY_KEY, OUTCOME_COLUMNS, RESULTS
from pitlake.sources.archive import Archive
from pitlake.sources.literal import empty_table
from pitlake.storage.scratch import materialize, materialized
from pitlake.storage.sizing import sized_for
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse
from pitlake.streaming.replay import Replay
from pitlake.streaming.sinks import append_sink

_FEED_FIELDS = (*RESULTS.source.key, "position", "points")


def merge_micro_batch(batch_df: DataFrame, table: Table, spec: TableSpec) -> None:
    """Upsert raw rows into a table of current records. The merge is idempotent and order-independent.

    A source batch may span micro-batches, so its ID alone cannot resolve conflicts; all precedence columns are
    needed. Those that standardization alters or drops are therefore also stored as ``raw_<field>``.
    """
    spec = spec.keyed()
    raw_columns = {
        f"raw_{name}": col(quoted(name))
        for name in spec.precedence
        if name in spec.altered
    }
    precedence_columns = [
        f"raw_{name}" if name in spec.altered else spec.silver_name(name)
        for name in spec.precedence
    ]
    with sized_for(batch_df), materialized(
        standardize(
            validate_and_deduplicate(batch_df, spec).withColumns(raw_columns), spec
        )
    ) as updates_df:
        upsert_into_table(table, updates_df, spec.key, precedence_columns)
    table.free_superseded()


def upsert_current_rows(
    stream_df: DataFrame, table: Table, spec: TableSpec
) -> DataStreamWriter:
    """Return a writer that upserts a raw stream, keeping one current row per key."""
    merge_micro_batch(empty_table(table.spark, stream_df.schema), table, spec)
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, _: merge_micro_batch(batch_df, table, spec)
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream with a flat schema, emitting each row in the micro-batch where it first appears.

    Streaming ``dropDuplicates`` shuffles every copy of a row to one task, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    # The state store compares keys as bytes, so normalize signed zeros and NaN bit patterns.
    float_types = {
        name: dtype for name, dtype in stream_df.dtypes if dtype in ("float", "double")
    }
    normalized = {
        name: expr(f"nanvl({quoted(name)} + {dtype}(0), {dtype}('NaN'))")
        for name, dtype in float_types.items()
    }
    return (
        stream_df.withColumns(normalized)
        .mapInArrow(deduplicate_batches, stream_df.schema.toNullable())
        .dropDuplicates()
    )


def append_enriched_outcomes(
    results_df: DataFrame, constructors_df: DataFrame, table: Table
) -> DataStreamWriter:
    """Return a writer that appends distinct outcomes from raw results, with flags and constructor attributes."""
    outcomes_df = drop_null_keys(
        results_df.select(*_FEED_FIELDS).toDF(*map(RESULTS.silver_name, _FEED_FIELDS)),
        ENTRY_KEY,
    )
    lookup_df = constructors_df.select(
        "constructor_id", "constructor_name", "nationality_region"
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        flagged_df = with_outcome_flags(batch_df)
        return enrich(flagged_df, lookup_df, "constructor_id").select(
            *flagged_df.columns, *lookup_df.columns[1:]
        )

    return append_sink(deduplicate_stream(outcomes_df), table, enrich_batch)


def stream_bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest result files as they land, storing each file's rows exactly once across a restart."""
    replay = Replay(Archive(spark, data_dir))
    table = bronze_table(Warehouse.temporary(spark), RESULTS.source)
    replay.run(append_sink(replay.landed(RESULTS.source), table))
    return table.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results into silver as corrections and late batches arrive out of order."""
    replay = Replay(Archive(spark, data_dir))
    table = silver_table(Warehouse.temporary(spark), RESULTS.keyed())
    replay.run(upsert_current_rows(replay.scattered(RESULTS.source), table, RESULTS))
    return table.read().select(*ENTRY_KEY, "race_date", *OUTCOME_COLUMNS, "batch_id")


def stream_fact_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated live feed of race outcomes."""
    archive = Archive(spark, data_dir)
    constructors_df = archive.current(CONSTRUCTORS, "constructor_name", "nationality")
    constructors_df = materialize(
        with_region(constructors_df, build_region_lookup(archive.nationality_regions()))
    )
    replay = Replay(archive)
    table = Warehouse.temporary(spark).table("gold", "live_race_outcomes")
    replay.run(
        append_enriched_outcomes(
            replay.scattered(RESULTS.source, _FEED_FIELDS), constructors_df, table
        )
    )
    return table.read()
