"""Constructor performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, count_if, desc, expr, lower, max_by, trim

from pitlake.analytics.sessions import build_race_ordering
from pitlake.functions.outcomes import has_points, is_win, total_points
from pitlake.operators.dedup import top_per_group
from pitlake.operators.joins import enrich
from pitlake.racing import CIRCUITS, RACE_KEY, RACES, RESULTS
from pitlake.sources.archive import Archive


def rank_constructors_by_circuit(
    results: DataFrame, races: DataFrame, circuits: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` constructors at each circuit across all seasons, ranked by wins, then points."""
    per_race = results.groupBy(*RACE_KEY, "constructor_id").agg(
        count_if(is_win()).alias("wins"), F.sum("points").alias("points")
    )
    circuit_totals = (
        enrich(per_race, races.select(*RACE_KEY, "circuit_id"), RACE_KEY, "inner")
        .groupBy("circuit_id", "constructor_id")
        .agg(
            count("*").alias("races"),
            F.sum("wins").alias("wins"),
            total_points().alias("total_points"),
        )
    )
    order_by = [desc("wins"), desc("total_points"), asc("constructor_id")]
    return (
        top_per_group(circuit_totals, ["circuit_id"], order_by, top_n, "place")
        .join(circuits.select("circuit_id", "country"), "circuit_id")
        .select(
            "circuit_id",
            "place",
            "country",
            "constructor_id",
            "races",
            "wins",
            "total_points",
        )
    )


def compute_reliability(results: DataFrame) -> DataFrame:
    """Compute the finish rate and most common failure per season and constructor. Lapped cars count as finishers."""
    category_sql = """CASE WHEN cause IS NULL OR cause = '' THEN 'unknowns'
                   WHEN cause = 'finished' OR startswith(cause, '+') THEN 'finishes'
                   ELSE 'failures' END"""
    per_cause = results.groupBy(
        "season", "constructor_id", trim(lower("status")).alias("cause")
    ).agg(count("*").alias("entries"), F.sum("completed_laps").alias("laps"))
    totals = (
        per_cause.withColumn("kind", expr(category_sql))
        .groupBy("season", "constructor_id")
        .agg(
            F.sum("entries").alias("entries"),
            *(
                expr(f"sum(if(kind = '{name}', entries, 0)) AS {name}")
                for name in ("finishes", "failures", "unknowns")
            ),
            expr(
                "min(struct(-entries, cause)) FILTER (WHERE kind = 'failures') AS commonest"
            ),
            expr("coalesce(sum(laps), 0) AS total_laps"),
        )
    )
    return totals.selectExpr(
        *totals.columns[:-2],
        "try_divide(finishes, finishes + failures) AS finish_rate",
        "commonest.cause AS top_failure",
        "total_laps",
    )


def compute_scoring_streaks(results: DataFrame) -> DataFrame:
    """Compute each constructor's longest and ongoing scoring streaks. Missed races do not break a streak."""
    races = results.groupBy("constructor_id", *RACE_KEY).agg(
        (count_if(has_points()) > 0).alias("scored")
    )
    runs = (
        build_race_ordering(["constructor_id"])
        .runs(races, "scored")
        .withColumn("streak", expr("if(scored, length, 0)"))
    )
    streak_stats = runs.groupBy("constructor_id").agg(
        F.sum("length").alias("races"),
        F.sum("streak").alias("scoring_races"),
        F.max("streak").alias("longest_streak"),
        expr(
            "max_by(opening, struct(streak, -run)) FILTER (WHERE streak > 0) AS opening"
        ),
        max_by("streak", "run").alias("ongoing_streak"),
    )
    return streak_stats.selectExpr(
        *streak_stats.columns[:4],
        "opening.season AS start_season",
        "opening.round AS start_round",
        "ongoing_streak",
    )


def circuit_top_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three constructors at each circuit."""
    archive = Archive(spark, data_dir)
    return rank_constructors_by_circuit(
        archive.current(RESULTS, "points", "final_position"),
        archive.current(RACES, "circuit_id"),
        archive.current(CIRCUITS, "country"),
    )


def constructor_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's finish rate and most common failure per season."""
    return compute_reliability(
        Archive(spark, data_dir).current(RESULTS, "completed_laps", "status")
    )


def constructor_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constructor's longest and ongoing scoring streaks."""
    return compute_scoring_streaks(Archive(spark, data_dir).current(RESULTS, "points"))
