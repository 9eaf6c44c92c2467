"""Elo ratings from head-to-head results (duels) between teammates, who drive the same car.

Duels are enumerated pairwise only for small line-ups. In a large line-up, a driver's score is computed from driver
counts per finishing position, and the expected score from driver counts per rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from pitlake.analytics.teammates import LINE_UP
from pitlake.operators.graph import SMALL_CLIQUE_SIZE
from pitlake.operators.joins import enrich
from pitlake.operators.merge import partition_values
from pitlake.operators.pairs import tiled_join
from pitlake.operators.sequences import Ordering
from pitlake.racing import ENTRY_KEY, RESULTS
from pitlake.sources.archive import Archive
from pitlake.sources.literal import literal_table
from pitlake.storage.scratch import (
    IterationResults,
    intermediates,
    materialize,
    save_with_metrics,
)

_RATINGS_SCHEMA = "season int, driver_id string, duels bigint, rating_before double, rating_after double"


def aggregate_season_duels(entries: DataFrame) -> DataFrame:
    """Aggregate classified ``entries`` into ``duels`` and a's ``score`` per season and teammate pair (``a``, ``b``)."""
    a, b = (
        entries.selectExpr(
            *LINE_UP, f"driver_id AS {side}", f"final_position AS place_{side}"
        )
        for side in "ab"
    )
    score = expr("sum((1 + sign(double(place_b) - place_a)) / 2) AS score")
    return (
        a.join(b, list(LINE_UP))
        .filter("a < b")
        .groupBy("season", "a", "b")
        .agg(count("*").alias("duels"), score)
    )


def score_large_line_ups(entries: DataFrame) -> DataFrame:
    """Compute each classified entry's ``score`` against its teammates. ``entries`` must have the line-up ``size``."""
    counts = entries.groupBy(*LINE_UP, "final_position").agg(count("*").alias("tied"))
    ranks = Ordering(
        LINE_UP, ["final_position"], ["final_position DIV 4096"]
    ).running_sum(counts, "tied", "up_to")
    ranked = enrich(entries, ranks, [*LINE_UP, "final_position"])
    return ranked.selectExpr(
        *ENTRY_KEY, "size", "size - up_to + (tied - 1) / 2 AS score"
    )


def rate_drivers(
    results: DataFrame,
    start: float = 1500.0,
    k_factor: float = 16.0,
    small_line_up: int = SMALL_CLIQUE_SIZE,
) -> DataFrame:
    """Compute each driver's rating before and after every season in which they had a duel.

    All duels in a season use the start-of-season ratings, so each season is one distributed iteration.
    """
    spark = results.sparkSession
    classified = results.filter("final_position IS NOT NULL")
    ratings = literal_table(spark, [], _RATINGS_SCHEMA)
    history = IterationResults(spark)
    with intermediates(spark) as save:
        entries = save(classified.select(*ENTRY_KEY, "final_position"))
        large_line_ups = (
            entries.groupBy(*LINE_UP)
            .agg(count("*").alias("size"))
            .filter(col("size") > small_line_up)
        )
        large_line_ups, (large_line_up_seasons,) = save_with_metrics(
            large_line_ups, "collect_set(season)", save=save
        )
        duels = materialize(
            aggregate_season_duels(entries.join(large_line_ups, list(LINE_UP), "anti")),
            partition_by="season",
        )
        large_line_up_scores = (
            save(score_large_line_ups(entries.join(large_line_ups, list(LINE_UP))))
            if large_line_up_seasons
            else None
        )
        seasons = sorted({*partition_values(duels, "season"), *large_line_up_seasons})
        for season in seasons:
            in_season = col("season") == season
            residuals = _compute_duel_residuals(duels.filter(in_season), ratings, start)
            if season in large_line_up_seasons:
                rated = save(
                    _join_ratings(
                        large_line_up_scores.filter(in_season),
                        ratings,
                        "driver_id",
                        "rating",
                        start,
                    )
                )
                rating_counts = save(
                    rated.groupBy(*LINE_UP, "rating").agg(count("*").alias("drivers"))
                )
                residuals = residuals.union(
                    _compute_large_line_up_residuals(rated, rating_counts)
                )
            ratings = history.save(
                _update_ratings(ratings, residuals, season, k_factor)
            )
    return history.all().filter("duels > 0") if seasons else ratings


def _join_ratings(
    rows: DataFrame, ratings: DataFrame, driver: str, rating_column: str, start: float
) -> DataFrame:
    current_ratings = ratings.selectExpr(
        f"driver_id AS {driver}", f"rating_after AS {rating_column}"
    )
    return rows.join(current_ratings, driver, "left").fillna(start, [rating_column])


def _compute_duel_residuals(
    duels: DataFrame, ratings: DataFrame, start: float
) -> DataFrame:
    """Return the driver, rating, residual (actual minus expected score) and duel count for both sides of each pair."""
    for side in "ab":
        duels = _join_ratings(duels, ratings, side, f"rating_{side}", start)
    residuals = duels.selectExpr(
        "*", "score - duels / (1 + pow(10, (rating_b - rating_a) / 400)) AS surprise"
    )
    return residuals.selectExpr(
        "stack(2, a, rating_a, surprise, b, rating_b, -surprise) AS (driver_id, rating, surprise)",
        "duels",
    )


def _compute_large_line_up_residuals(
    rated: DataFrame, rating_counts: DataFrame
) -> DataFrame:
    """Compute duel residuals for large line-ups, excluding each driver's expected 0.5 against themselves."""
    opponents = rating_counts.withColumnRenamed("rating", "other")
    expected = (
        tiled_join(rating_counts.drop("drivers"), opponents, LINE_UP)
        .groupBy(*LINE_UP, "rating")
        .agg(
            expr(
                "sum(drivers / (1 + pow(10, (other - rating) / 400))) - 0.5 AS expected"
            )
        )
    )
    drivers = enrich(rated, expected, [*LINE_UP, "rating"])
    return drivers.selectExpr("driver_id", "rating", "score - expected", "size - 1")


def _update_ratings(
    ratings: DataFrame, residuals: DataFrame, season: int, k_factor: float
) -> DataFrame:
    """Apply one season's Elo update. Inactive drivers are carried forward with zero duels."""
    totals = (
        residuals.union(ratings.selectExpr("driver_id", "rating_after", "0D", "0L"))
        .groupBy("driver_id")
        .agg(
            *map(
                expr,
                (
                    "sum(duels) AS duels",
                    "max(rating) AS rating_before",
                    "sum(surprise) AS surprise",
                ),
            )
        )
    )
    return totals.selectExpr(
        f"int({season}) AS season",
        "driver_id",
        "duels",
        "rating_before",
        f"rating_before + double({k_factor}) * surprise AS rating_after",
    )


def driver_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all drivers season by season."""
    return rate_drivers(Archive(spark, data_dir).current(RESULTS, "final_position"))
