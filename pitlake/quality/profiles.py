"""Low-cost data profiling with mergeable sketches. Tasks aggregate locally, so only the summaries are shuffled."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
)
from pyspark.sql.types import StringType

from pitlake.analytics.drivers import with_age_days
from pitlake.operators.columns import quoted, drop_null_keys, union_by_name
from pitlake.operators.lineage import filter_batches, require_batch_ids
from pitlake.racing import DRIVERS, RESULTS, SESSION_TYPES
from pitlake.sources.archive import Archive
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse

# Each HyperLogLog (HLL) sketch has 2 ** 14 registers: about 16 KB at most, with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def _distinct_sketch(column: str) -> Column:
    # Hash first to support all data types and to count empty strings, which the sketch would otherwise skip.
    return expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_PRECISION_BITS})"
    )


def profile_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute exact row and null counts, max string length and approximate distinct count per group and column."""

    def build_profile(name: str) -> Column:
        column = quoted(name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        return struct(
            lit(name).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count(*) - count({column}) AS null_count"),
            expr(
                f"max(length({column})) AS max_length"
                if is_string
                else "int(NULL) AS max_length"
            ),
            hll_sketch_estimate(_distinct_sketch(column)).alias("distinct_estimate"),
        )

    profiles = df.groupBy(group_col).agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles.select(group_col, inline("profiles"))


def summarise_drivers(
    sessions: DataFrame,
    warehouse: Warehouse,
    batch_ids: str | Iterable[str] | None = None,
) -> Table:
    """Write a row count and an HLL sketch of driver IDs per season and batch, for ``batch_ids`` (default: all)."""
    table = warehouse.table("silver", "driver_sketches", "batch_id", presorted=True)
    valid_rows = drop_null_keys(sessions, ["season", "driverId"])
    summaries = valid_rows.groupBy("season", "batch_id").agg(
        count("*").alias("batch_rows"), _distinct_sketch("driverId").alias("sketch")
    )
    if batch_ids is None:
        table.overwrite(summaries)
    else:
        batch_ids = require_batch_ids(batch_ids)
        table.replace_partitions(filter_batches(summaries, batch_ids), batch_ids)
    return table


def driver_count_estimates(summaries: DataFrame) -> DataFrame:
    """Estimate each season's per-batch and cumulative distinct driver counts using only the stored sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("season").orderBy("batch_id")
    )
    return summaries.select(
        "season",
        "batch_id",
        "batch_rows",
        hll_sketch_estimate("sketch").alias("batch_drivers"),
        hll_sketch_estimate(cumulative_sketch).alias("drivers_so_far"),
    )


def age_quantiles(
    entries: DataFrame, drivers: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of driver age in days across each season's entries."""
    quantiles = percentile_approx("age_days", [0.1, 0.5, 0.9], round(1 / rank_error))
    seasons = (
        with_age_days(entries, drivers)
        .groupBy("season")
        .agg(count("*").alias("entries"), quantiles.alias("q"))
    )
    return seasons.selectExpr(
        "season", "entries", "q[0] AS age_p10", "q[1] AS age_p50", "q[2] AS age_p90"
    )


def frequent_values(
    df: DataFrame, column: str, min_share: float = 0.01, tolerance: float = 0.001
) -> DataFrame:
    """Find values that make up at least ``min_share`` of the non-null rows, with ``row_estimate`` and ``total_rows``.

    The estimation error is at most ``tolerance`` times the total. There are therefore no false negatives, and
    any false positive has a share of at least ``min_share - 2 * tolerance``.
    """
    threshold = min_share - tolerance
    if tolerance <= 0 or threshold <= tolerance:
        raise ValueError(
            "the tolerance must be positive and less than half of min_share"
        )
    # The sketch's error is below 3.5 / num_counters of the total, and at most top_k values can reach the threshold.
    num_counters = math.ceil(3.5 / tolerance)
    top_k = math.ceil(1 / (threshold - tolerance))
    top_values = drop_null_keys(df, [column]).selectExpr(
        f"approx_top_k({quoted(column)}, {top_k}, {max(num_counters, top_k)}) AS top",
        "count(*) AS total_rows",
    )
    estimates = top_values.select(inline("top"), "total_rows").toDF(
        column, "row_estimate", "total_rows"
    )
    return estimates.filter(col("row_estimate") >= col("total_rows") * threshold)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each results batch to help detect anomalous batches."""
    return profile_columns(
        Archive(spark, data_dir).raw(RESULTS.source),
        "batch_id",
        list(RESULTS.source.fields),
    )


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each season's distinct driver count after each batch of races and sprints."""
    archive = Archive(spark, data_dir)
    sessions = (
        archive.raw(spec.source).select("season", "batch_id", "driverId")
        for spec in SESSION_TYPES.values()
    )
    return driver_count_estimates(
        summarise_drivers(union_by_name(sessions), Warehouse.temporary(spark)).read()
    )


def approx_driver_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of driver age on race day for each season."""
    archive = Archive(spark, data_dir)
    return age_quantiles(
        archive.current(RESULTS, "race_date"), archive.current(DRIVERS, "date_of_birth")
    )


def approx_frequent_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which constructors account for at least 1% of the raw results."""
    frequent = frequent_values(
        Archive(spark, data_dir).raw(RESULTS.source), "constructorId"
    )
    return frequent.withColumnRenamed("constructorId", "constructor_id")
