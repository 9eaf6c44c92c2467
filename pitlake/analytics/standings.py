"""Championship standings. Data can be heavily skewed by season, so no report sorts a season in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from pitlake.analytics.sessions import read_current_sessions, build_race_ordering
from pitlake.functions.outcomes import is_podium, is_win, total_points
from pitlake.operators.joins import enrich
from pitlake.operators.sequences import rank_by_score
from pitlake.racing import CONSTRUCTORS, DRIVERS, RACE_KEY, RESULTS
from pitlake.sources.archive import Archive
from pitlake.sources.literal import literal_table
from pitlake.storage.scratch import materialize

# (finishing position, points) pairs.
TOP_SIX_SCALE = ((1, 10), (2, 6), (3, 4), (4, 3), (5, 2), (6, 1))


def _with_standing(totals: DataFrame) -> DataFrame:
    """Rank within each season by points, then wins. Ties share a rank and leave a gap."""
    score_cols = ["total_points", "wins"]
    return totals.join(
        rank_by_score(totals, ["season"], score_cols, "standing"),
        ["season", *score_cols],
        "left",
    )


def rank_drivers(sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rank drivers within each season. Points include sprints; entries, wins and podiums are race-only."""
    is_race = col("session_type") == "RACE"
    totals = sessions.groupBy("season", "driver_id").agg(
        total_points().alias("total_points"),
        count_if(is_race).alias("race_entries"),
        count_if(is_race & is_win()).alias("wins"),
        count_if(is_race & is_podium()).alias("podiums"),
    )
    standings = _with_standing(materialize(totals)).join(
        drivers.select("driver_id", "driver_name"), "driver_id", "left"
    )
    return standings.select(
        "season", "driver_id", "driver_name", *totals.columns[2:], "standing"
    )


def rank_constructors(sessions: DataFrame, constructors: DataFrame) -> DataFrame:
    """Rank constructors within each season, including their one-two finishes and share of the season's points."""
    keys = ["season", "constructor_id"]
    entries = sessions.withColumn(
        "place", expr("if(session_type = 'RACE', final_position, NULL)")
    )
    entries = entries.withColumn("top_round", expr("if(place IN (1, 2), round, NULL)"))
    # Grouping sets aggregate each team by driver and by race with a top-two finish in a single pass.
    subtotals = entries.groupingSets(
        [[*keys, "driver_id"], [*keys, "top_round"]], *keys, "driver_id", "top_round"
    ).agg(
        expr("sum(points) AS points"),
        expr("count_if(place = 1) AS firsts"),
        expr("count_if(place = 2) AS seconds"),
    )
    totals = subtotals.groupBy(*keys).agg(
        total_points("if(driver_id IS NULL, NULL, points)").alias("total_points"),
        count("driver_id").alias("drivers"),
        expr("sum(if(driver_id IS NULL, 0, firsts)) AS wins"),
        expr(
            "count_if(top_round IS NOT NULL AND firsts > 0 AND seconds > 0) AS one_two_finishes"
        ),
    )
    totals = materialize(totals)
    season_points = totals.groupBy("season").agg(
        F.sum("total_points").alias("season_points")
    )
    return (
        enrich(_with_standing(totals), season_points, "season")
        .join(
            constructors.select("constructor_id", "constructor_name"),
            "constructor_id",
            "left",
        )
        .withColumn("points_share", try_divide("total_points", "season_points"))
        .select(
            *keys, "constructor_name", *totals.columns[2:], "points_share", "standing"
        )
    )


def compute_running_standings(sessions: DataFrame) -> DataFrame:
    """Compute each driver's cumulative season points and gap to the leader after every round they entered."""
    per_round = sessions.groupBy(*RACE_KEY, "driver_id").agg(
        total_points().alias("round_points")
    )
    running = materialize(
        build_race_ordering(["season", "driver_id"]).running_sum(
            per_round, "round_points", "running_points"
        )
    )
    round_max = running.groupBy(*RACE_KEY).agg(F.max("running_points").alias("best"))
    leaders = (
        build_race_ordering(["season"])
        .running_max(round_max, "best", "leader_points")
        .drop("best")
    )
    return running.join(leaders, list(RACE_KEY)).withColumn(
        "gap_to_leader", expr("leader_points - running_points")
    )


def rescore(results: DataFrame, scale: Sequence[tuple[int, int]]) -> DataFrame:
    """Compare each season's driver standings under the awarded points and ``scale``, as (position, points) pairs."""
    if len({position for position, _ in scale}) < len(scale):
        raise ValueError("the scale lists a position twice")
    points_lookup = literal_table(
        results.sparkSession, scale, "final_position int, earned bigint"
    )
    scored = results.join(points_lookup, "final_position", "left")
    totals = scored.groupBy("season", "driver_id").agg(
        total_points().alias("awarded_points"),
        expr("coalesce(sum(earned), 0) AS rescored_points"),
    )
    ranked = totals = materialize(totals)
    for system in ("awarded", "rescored"):
        ranks = rank_by_score(
            totals, ["season"], [f"{system}_points"], f"{system}_standing"
        )
        ranked = ranked.join(ranks, ["season", f"{system}_points"], "left")
    places_gained_sql = "awarded_standing - rescored_standing AS places_gained"
    return ranked.selectExpr(
        *totals.columns, "awarded_standing", "rescored_standing", places_gained_sql
    )


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers' championship standings for each season, with corrections applied."""
    archive = Archive(spark, data_dir)
    return rank_drivers(
        read_current_sessions(archive, "points", "final_position"),
        archive.current(DRIVERS, "driver_name"),
    )


def constructor_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constructors' championship standings for each season, with corrections applied."""
    archive = Archive(spark, data_dir)
    sessions = read_current_sessions(archive, "points", "final_position")
    return rank_constructors(
        sessions, archive.current(CONSTRUCTORS, "constructor_name")
    )


def standings_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's cumulative points and gap to the leader by round."""
    return compute_running_standings(
        read_current_sessions(Archive(spark, data_dir), "points")
    )


def points_rescore(
    spark: SparkSession, data_dir: str, scale: Sequence[tuple[int, int]] = TOP_SIX_SCALE
) -> DataFrame:
    """Rescore all seasons under one points scale to compare eras and show changes in standings."""
    return rescore(
        Archive(spark, data_dir).current(RESULTS, "points", "final_position"), scale
    )
