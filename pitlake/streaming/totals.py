"""Streaming aggregations over race and sprint results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, trunc
from pyspark.sql.streaming import DataStreamWriter

from pitlake.functions.outcomes import is_podium, is_win, points_or_zero, total_points
from pitlake.operators.columns import is_key_non_null, drop_null_keys
from pitlake.operators.conform import TableSpec
from pitlake.racing import ENTRY_KEY, RACE_SCORES, RESULTS, SPRINT_SCORES
from pitlake.sources.archive import Archive
from pitlake.sources.literal import empty_table
from pitlake.storage.derived import refresh_derived
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse
from pitlake.streaming.loads import merge_micro_batch
from pitlake.streaming.replay import Replay
from pitlake.streaming.sinks import overwrite_sink, upsert_sink


def track_constructor_points(
    results_df: DataFrame, results_table: Table, totals_table: Table
) -> DataStreamWriter:
    """Return a writer that maintains the current result per key and the season totals per constructor.

    Totals are recomputed for the seasons a micro-batch affects rather than adjusted by deltas, so corrections replace
    earlier points exactly and replays are idempotent. Partition both tables by season.
    """

    def aggregate_totals(source_dfs: Mapping[str, DataFrame]) -> DataFrame:
        return (
            source_dfs["counted"]
            .groupBy("season", "constructor_id")
            .agg(
                count("*").alias("entries"),
                count_if(is_win()).alias("wins"),
                count_if(is_podium()).alias("podiums"),
                total_points().alias("total_points"),
            )
        )

    def process_batch(batch_df: DataFrame, _: int | None = None) -> None:
        merge_micro_batch(
            batch_df.select(*RACE_SCORES.source.columns), results_table, RACE_SCORES
        )
        refresh_derived(totals_table, {"counted": results_table}, aggregate_totals)
        totals_table.free_superseded()

    process_batch(empty_table(totals_table.spark, results_df.schema))
    return results_df.writeStream.foreachBatch(process_batch)


def monitor_weekly_quality(
    results_df: DataFrame, table: Table, max_null_key_percent: float = 2
) -> DataStreamWriter:
    """Return a writer that counts rows and null keys per race week and flags weeks above the null-key threshold."""
    weekly_df = results_df.groupBy(trunc("date", "week").alias("week_start")).agg(
        count("*").alias("received_rows"),
        count_if(~is_key_non_null(RESULTS.source.key)).alias("null_key_rows"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    exceeds_threshold = (
        col("null_key_rows") * 100 > col("received_rows") * max_null_key_percent
    )
    return overwrite_sink(weekly_df.withColumn("alert", exceeds_threshold), table)


def pair_sprint_and_race_outcomes(
    sprints_df: DataFrame, results_df: DataFrame, table: Table
) -> DataStreamWriter:
    """Return a writer that upserts each car's sprint and race outcomes as one row, once both have arrived.

    A stream-stream join would emit an extra row for every correction. Instead the streams are unioned, and the state
    holds only the highest-precedence row from each side per key.
    """

    def pack_outcomes(df: DataFrame, spec: TableSpec, struct_name: str) -> DataFrame:
        source = spec.source
        return (
            drop_null_keys(df, source.key)
            .select(*source.key, struct(*source.precedence))
            .toDF(*spec.key, struct_name)
        )

    sprint_outcomes_df = pack_outcomes(sprints_df, SPRINT_SCORES, "sprint")
    race_outcomes_df = pack_outcomes(results_df, RACE_SCORES, "race")
    union_df = sprint_outcomes_df.unionByName(
        race_outcomes_df, allowMissingColumns=True
    )
    weekends_df = union_df.groupBy(*ENTRY_KEY).agg(
        F.max("sprint").alias("sprint"), F.max("race").alias("race")
    )
    pairs_df = weekends_df.filter("sprint IS NOT NULL AND race IS NOT NULL").select(
        *ENTRY_KEY,
        col("sprint.position").alias("sprint_position"),
        col("race.position").alias("race_position"),
        (points_or_zero("sprint.points") + points_or_zero("race.points")).alias(
            "weekend_points"
        ),
    )
    return upsert_sink(pairs_df, table, ENTRY_KEY)


def stream_constructor_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each constructor's season totals as results and corrections arrive."""
    replay = Replay(Archive(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    results_table = warehouse.table("silver", "live_results", "season")
    totals_table = warehouse.table("gold", "live_constructor_points", "season")
    replay.run(
        track_constructor_points(
            replay.scattered(RACE_SCORES.source), results_table, totals_table
        )
    )
    return totals_table.read()


def stream_weekly_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the data quality of the results stream by race week."""
    replay = Replay(Archive(spark, data_dir))
    table = Warehouse.temporary(spark).table("gold", "live_feed_quality")
    replay.run(
        monitor_weekly_quality(
            replay.scattered(RESULTS.source, [*RESULTS.source.key, "date", "batch_id"]),
            table,
        )
    )
    return table.read()


def stream_sprint_race_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sprint and race results and corrections into one row per car and weekend, in any arrival order."""
    replay = Replay(Archive(spark, data_dir))
    table = Warehouse.temporary(spark).table("gold", "live_weekends", "season")
    replay.run(
        pair_sprint_and_race_outcomes(
            replay.scattered(SPRINT_SCORES.source),
            replay.scattered(RACE_SCORES.source),
            table,
        )
    )
    return table.read()
