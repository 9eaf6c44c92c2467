"""Reports relating results to grid position, sprint result, region and recent form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    lag,
    least,
    lit,
    percentile,
    row_number,
    struct,
    try_divide,
    when,
)

from pitlake.analytics.sessions import read_current_sessions, build_race_ordering
from pitlake.functions.outcomes import has_points, is_podium, is_win, total_points
from pitlake.operators.sequences import with_skew_flag
from pitlake.plans.gold import build_region_lookup, with_region
from pitlake.racing import DRIVERS, ENTRY_KEY, RACE_KEY, RESULTS, SPRINTS
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import materialize
from pitlake.storage.sizing import is_large, sized_for, task_count


def compute_grid_conversion(sessions: DataFrame) -> DataFrame:
    """Compute win, podium and scoring rates and the median finish for each session type and grid position."""
    # Compute the exact median from a histogram so that no task holds all rows for a grid position.
    histogram = sessions.groupBy("session_type", "grid_position", "final_position").agg(
        count("*").alias("cars"), count_if(has_points()).alias("scorers")
    )
    car_count = col("cars")
    total_entries = F.sum("cars")
    gained = expr("if(grid_position > 0, double(grid_position) - final_position, NULL)")
    return histogram.groupBy("session_type", "grid_position").agg(
        total_entries.alias("entries"),
        (F.sum(when(is_win(), car_count).otherwise(0)) / total_entries).alias(
            "win_rate"
        ),
        (F.sum(when(is_podium(), car_count).otherwise(0)) / total_entries).alias(
            "podium_rate"
        ),
        (F.sum("scorers") / total_entries).alias("scoring_rate"),
        percentile("final_position", 0.5, car_count).alias("median_position"),
        (F.sum(gained * car_count) / F.sum(when(gained.isNotNull(), car_count))).alias(
            "mean_places_gained"
        ),
    )


def compare_sprint_to_race(sprints: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each car's sprint and race positions from the same weekend, aggregated by season."""
    weekends = sprints.selectExpr(*ENTRY_KEY, "final_position AS sprint").join(
        results.selectExpr(*ENTRY_KEY, "final_position AS race", "true AS raced"),
        list(ENTRY_KEY),
        "left",
    )
    # Spark's corr raises a divide-by-zero error when either column has zero variance.
    correlation = "try_divide(regr_sxy(race, sprint), sqrt(regr_sxx(race, sprint) * regr_syy(race, sprint)))"
    return weekends.groupBy("season").agg(
        expr("count(*) AS sprint_entries"),
        expr("count_if(raced IS NULL) AS without_race"),
        expr("count(sprint, race) AS classified_pairs"),
        expr("count_if(race < sprint) AS improved"),
        expr("count_if(race > sprint) AS worsened"),
        expr("count_if(race = 1 AND sprint = 1) AS double_wins"),
        expr(f"{correlation} AS position_correlation"),
    )


def aggregate_by_region(sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Entries, drivers, wins and points for every subset of season, session type and ``nationality_region``.

    ``total_level`` adds 4, 2 and 1 for those that are totalled, which tells a subtotal from an unknown region.
    """
    per_driver = sessions.groupBy("season", "session_type", "driver_id").agg(
        count("*").alias("entries"),
        count_if(is_win()).alias("wins"),
        F.sum("points").alias("points"),
    )
    dimensions = ("season", "session_type", "nationality_region")
    enriched = per_driver.join(
        drivers.select("driver_id", "nationality_region"), "driver_id", "left"
    )
    totals = enriched.cube(*dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("entries").alias("entries"),
        count_distinct("driver_id").alias("drivers"),
        F.sum("wins").alias("wins"),
        total_points().alias("total_points"),
    )
    return totals.select(
        "total_level", *dimensions, "entries", "drivers", "wins", "total_points"
    )


def with_recent_form(
    entries: DataFrame, metric: Callable[[], Column] = total_points, lookback: int = 5
) -> DataFrame:
    """Add the prior race count and form over the last ``lookback`` races, for both driver and constructor.

    Form is the rolling mean of ``metric``, an aggregate over the entity's rows in each race. It excludes the current
    and later races, so it can be used as a feature without leakage. ``entries`` is scanned several times, so it
    should be materialized. Its keys must be non-null.
    """
    result = entries
    added_cols = []
    is_large_input = is_large(entries)
    for entity in ("driver", "constructor"):
        if is_large_input:
            with sized_for(entries):
                flagged = with_skew_flag(
                    materialize(result) if added_cols else result, [f"{entity}_id"]
                )
            skewed, non_skewed = (
                flagged.filter(cond).drop("_crowded")
                for cond in ("_crowded", "NOT _crowded")
            )
            result = _with_form_single_shuffle(non_skewed, entity, metric(), lookback)
            result = result.unionByName(
                _join_form_by_blocks(skewed, skewed, entity, metric(), lookback)
            )
        else:
            result = _join_form_by_blocks(result, entries, entity, metric(), lookback)
        added_cols += [f"{entity}_prior_races", f"{entity}_form"]
    return result.select(*entries.columns, *added_cols)


def _join_form_by_blocks(
    df: DataFrame, entries: DataFrame, entity: str, metric: Column, lookback: int
) -> DataFrame:
    """Compute form from ``entries`` and join it to ``df``, using blocks to spread skewed keys across tasks."""
    id_col = f"{entity}_id"
    prior_col = f"{entity}_prior_races"
    form_col = f"{entity}_form"
    per_race = entries.groupBy(id_col, *RACE_KEY).agg(metric.alias("measure"))
    history = build_race_ordering([id_col]).trailing(
        per_race, "measure", lookback, "recent", prior_col
    )
    sum_sql = " + ".join(
        f"coalesce(get(recent, {index}), 0D)" for index in range(lookback)
    )
    history = history.selectExpr(
        id_col,
        *RACE_KEY,
        prior_col,
        f"try_divide({sum_sql}, size(recent)) AS {form_col}",
    )
    return df.join(history, [id_col, *RACE_KEY], "left")


def _with_form_single_shuffle(
    entries: DataFrame, entity: str, metric: Column, lookback: int
) -> DataFrame:
    """Add form in one shuffle for keys whose rows fit in one task. Entries are collected per race to avoid a join."""
    id_col = f"{entity}_id"
    window = Window.partitionBy(id_col).orderBy(*RACE_KEY)
    prior_races = (row_number().over(window) - 1).cast("bigint")
    total = sum(
        coalesce(lag("measure", offset + 1).over(window), lit(0.0))
        for offset in range(lookback)
    )
    payload_cols = [name for name in entries.columns if name not in (id_col, *RACE_KEY)]
    return (
        entries.repartition(task_count(entries), id_col)
        .groupBy(id_col, *RACE_KEY)
        .agg(
            metric.alias("measure"),
            collect_list(struct(*payload_cols)).alias("entries"),
        )
        .withColumns(
            {
                "prior": prior_races,
                "form": try_divide(total, least(prior_races, lit(lookback))),
            }
        )
        .selectExpr(
            id_col,
            *RACE_KEY,
            "inline(entries)",
            f"prior AS {entity}_prior_races",
            f"form AS {entity}_form",
        )
    )


def grid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates by grid position for races and sprints."""
    return compute_grid_conversion(
        read_current_sessions(
            Archive(spark, data_dir), "grid_position", "points", "final_position"
        )
    )


def sprint_vs_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well sprint results predict race results in each season."""
    archive = Archive(spark, data_dir)
    return compare_sprint_to_race(
        archive.current(SPRINTS, "final_position"),
        archive.current(RESULTS, "final_position"),
    )


def region_points_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by season, session type and driver region, with all subtotals."""
    archive = Archive(spark, data_dir)
    drivers = with_region(
        archive.current(DRIVERS, "nationality"),
        build_region_lookup(archive.nationality_regions()),
    )
    return aggregate_by_region(
        read_current_sessions(archive, "points", "final_position"), drivers
    )


def pre_race_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race entry with its driver's and constructor's mean points over their previous five races."""
    return with_recent_form(
        materialize(Archive(spark, data_dir).current(RESULTS, "points"))
    ).drop("points")
