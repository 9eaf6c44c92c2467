"""Reports on teammates: drivers who entered the same race for the same constructor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from pitlake.functions.outcomes import is_win, total_points
from pitlake.operators.columns import drop_null_keys
from pitlake.operators.graph import (
    connected_components,
    build_clique_memberships,
    find_nearest_seeds,
    neighbour_counts,
)
from pitlake.operators.pairs import find_pairs_by_key
from pitlake.racing import ENTRY_KEY, RESULTS
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import materialize

LINE_UP = ("season", "round", "constructor_id")


def build_teammate_pairs(results: DataFrame, *columns: str) -> DataFrame:
    """Return each teammate pair per race as structs ``a`` and ``b``, holding the driver id and the given columns."""
    return find_pairs_by_key(
        materialize(results.select(*ENTRY_KEY, *columns)), LINE_UP, "driver_id"
    )


def compare_teammates(results: DataFrame) -> DataFrame:
    """Compare each teammate pair's finishes, starts and points in shared races, by season and team.

    Any classified finish beats a null position. A pit lane start (grid 0) excludes the race from the start comparison.
    """
    entries = results.selectExpr(
        *ENTRY_KEY,
        "points",
        "coalesce(final_position, double('Infinity')) AS finish",
        "if(grid_position > 0, grid_position, NULL) AS start",
    )
    pair_ids = (expr("a.driver_id AS driver_id_a"), expr("b.driver_id AS driver_id_b"))
    return (
        build_teammate_pairs(entries, "finish", "start", "points")
        .groupBy("season", "constructor_id", *pair_ids)
        .agg(
            expr("count(*) AS races"),
            expr("count_if(a.finish < b.finish) AS a_finished_ahead"),
            expr("count_if(b.finish < a.finish) AS b_finished_ahead"),
            expr("count_if(a.start < b.start) AS a_started_ahead"),
            expr("count_if(b.start < a.start) AS b_started_ahead"),
            total_points("a.points").alias("a_points"),
            total_points("b.points").alias("b_points"),
        )
    )


def find_teammate_communities(entries: DataFrame) -> DataFrame:
    """Return each driver's connected component in the teammate graph and their number of direct teammates."""
    memberships = build_clique_memberships(entries, LINE_UP, "driver_id")
    with JobPool(entries.sparkSession) as pool:
        components = pool.submit(connected_components, memberships)
        degrees = pool.submit(neighbour_counts, memberships)
    drivers = components.result().join(degrees.result(), "member")
    return drivers.toDF("driver_id", "component_id", "component_size", "teammates")


def compute_distance_to_top_winners(
    results: DataFrame, min_wins: int = 10
) -> DataFrame:
    """Find each driver's nearest driver with at least ``min_wins`` wins and the hop count, or nulls if unreachable."""
    entries = materialize(results.select(*ENTRY_KEY, is_win().alias("won")))
    memberships = build_clique_memberships(entries, LINE_UP, "driver_id")
    top_winners = (
        entries.groupBy("driver_id")
        .agg(count_if("won").alias("wins"))
        .filter(col("wins") >= min_wins)
    )
    distances = find_nearest_seeds(memberships, top_winners.select("driver_id"))
    drivers = memberships.select("member").distinct()
    return drivers.join(distances, "member", "left").selectExpr(
        "member AS driver_id", "hops", "seed AS nearest_star"
    )


def teammate_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for each teammate pair per season."""
    return compare_teammates(
        Archive(spark, data_dir).current(
            RESULTS, "grid_position", "points", "final_position"
        )
    )


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the teammate graph."""
    key = RESULTS.source.key
    return find_teammate_communities(
        drop_null_keys(Archive(spark, data_dir).raw(RESULTS.source), key)
        .select(*key)
        .toDF(*ENTRY_KEY)
    )


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's distance in the teammate graph to the nearest driver with at least ten wins."""
    return compute_distance_to_top_winners(
        Archive(spark, data_dir).current(RESULTS, "final_position")
    )
