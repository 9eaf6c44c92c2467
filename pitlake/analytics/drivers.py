"""Driver career reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    struct,
    when,
)

from pitlake.analytics.sessions import read_current_sessions, build_race_ordering
from pitlake.functions.outcomes import is_podium, is_win, total_points
from pitlake.functions.values import parse_day
from pitlake.operators.dedup import top_per_group
from pitlake.operators.joins import enrich
from pitlake.racing import DRIVERS, RACE_KEY, RACES, RESULTS
from pitlake.sources.archive import Archive


def summarise_careers(sessions: DataFrame) -> DataFrame:
    """Summarise each driver's career. Points, seasons and teams include sprints; positions and poles are race-only."""
    is_race = col("session_type") == "RACE"
    race_position = when(is_race, col("final_position"))
    count_conditions = {
        "sprint_entries": ~is_race,
        "race_entries": is_race,
        "wins": is_race & is_win(),
        "podiums": is_race & is_podium(),
        "poles": is_race & (col("grid_position") == 1),
    }
    # Pre-aggregate by driver, season and team, because Spark expands the input rows for the two distinct counts.
    partial_totals = sessions.groupBy("driver_id", "season", "constructor_id").agg(
        F.sum("points").alias("points"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.min(race_position).alias("best"),
        F.sum(race_position).alias("place_sum"),
        count(race_position).alias("classified"),
    )
    return partial_totals.groupBy("driver_id").agg(
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        count_distinct("season").alias("seasons"),
        count_distinct("constructor_id").alias("constructors"),
        total_points().alias("total_points"),
        *(F.sum(name).alias(name) for name in count_conditions),
        F.min("best").alias("best_position"),
        expr("try_divide(sum(place_sum), sum(classified)) AS mean_position"),
    )


def compute_team_stints(results: DataFrame) -> DataFrame:
    """Group each driver's consecutive entries for one constructor into stints, spanning missed races and seasons."""
    stints = build_race_ordering(["driver_id"], then=["constructor_id"]).runs(
        results, "constructor_id", summed=["points"]
    )
    return stints.selectExpr(
        "driver_id",
        "int(run) AS stint",
        "constructor_id",
        "opening.season AS first_season",
        "opening.round AS first_round",
        "closing.season AS last_season",
        "closing.round AS last_round",
        "length AS entries",
        "coalesce(points, 0) AS total_points",
    )


def with_age_days(entries: DataFrame, drivers: DataFrame) -> DataFrame:
    """Add ``age_days``, the driver's age on ``race_date``, and drop rows where it is null or negative."""
    birth_dates = drivers.select(
        "driver_id", parse_day(col("date_of_birth")).alias("born")
    )
    with_age = enrich(entries, birth_dates, "driver_id", "inner").withColumn(
        "age_days", datediff("race_date", "born")
    )
    return with_age.filter("age_days >= 0").drop("born")


def rank_youngest_winners(
    results: DataFrame, races: DataFrame, drivers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each season's ``top_n`` youngest winners, ranked by age on the date of their first win that season."""
    wins = results.filter(is_win()).select(*RACE_KEY, "driver_id")
    dated_wins = enrich(wins, races.select(*RACE_KEY, "race_date"), RACE_KEY, "inner")
    first_win = F.min(struct("age_days", "round", "race_date")).alias("win")
    winners = (
        with_age_days(dated_wins, drivers).groupBy("season", "driver_id").agg(first_win)
    )
    youngest = top_per_group(
        winners, ["season"], [col("win.age_days"), col("driver_id")], top_n, "place"
    )
    return youngest.select(
        "season", "place", "driver_id", "win.round", "win.race_date", "win.age_days"
    )


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's career statistics across all seasons."""
    return summarise_careers(
        read_current_sessions(
            Archive(spark, data_dir), "grid_position", "points", "final_position"
        )
    )


def driver_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's team history, with one row per stint."""
    return compute_team_stints(Archive(spark, data_dir).current(RESULTS, "points"))


def youngest_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten youngest race winners of every season."""
    archive = Archive(spark, data_dir)
    return rank_youngest_winners(
        archive.current(RESULTS, "final_position"),
        archive.current(RACES, "race_date"),
        archive.current(DRIVERS, "date_of_birth"),
    )
