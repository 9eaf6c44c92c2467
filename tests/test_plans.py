"""Tests for the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from pitlake.analytics import constructors, outcomes, standings
from pitlake.models import ratings
from pitlake.operators import graph
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.operators.joins import enrich, find_duplicate_candidates
from pitlake.operators.lineage import filter_batches
from pitlake.operators.merge import upsert
from pitlake.operators.pairs import find_pairs_by_key
from pitlake.plans import gold
from pitlake.plans.bronze import load_snapshot
from pitlake.plans.history import get_current_rows_for_keys
from pitlake.plans.silver import merge_batches, rebuild_silver
from pitlake.quality.keys import check_unique
from pitlake.racing import RESULTS, SESSION_TYPES
from pitlake.session import changed_settings
from pitlake.sources.archive import Archive
from pitlake.sources.screening import classify_lines
from pitlake.storage.scratch import materialize
from pitlake.storage.table import Table
from tests.support import assert_rows, final_plan, collect_tuples

# Thresholds scaled down so that a few thousand rows behave like tables too large to broadcast.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows share one key, with automatic broadcast joins disabled."""
    with changed_settings(spark, CLUSTER_LIKE_CONF):
        yield spark.range(60_000, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id AS value"
        )


def max_task_share(df, of=None):
    """Return the row count of the largest partition as a fraction of the rows in ``df``, or in ``of`` if given."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / (
        of.count() if of else len(partition_ids)
    )


def test_hot_key_is_split_when_joined_to_deduplicated_parents(skewed):
    parents_df = deduplicate_by_precedence(
        skewed.toDF("key", "label"), ["key"], ["label"]
    )
    assert max_task_share(skewed.join(parents_df, "key", "left")) > 0.33
    assert max_task_share(enrich(skewed, parents_df, "key")) < 0.1
    assert max_task_share(find_duplicate_candidates(skewed, ["key"]), of=skewed) < 0.1


def test_hot_partition_is_written_by_many_tasks(skewed, warehouse):
    table = warehouse.table("gold", "numbers", "part")
    table.overwrite(skewed.selectExpr("int(key > 0) AS part", "value"))
    assert (
        max(
            count
            for _, count in collect_tuples(
                table.read().groupBy("_metadata.file_path").count()
            )
        )
        < 6_000
    )


def test_hot_key_pair_generation_is_distributed_across_tasks(skewed):
    assert (
        max_task_share(
            find_pairs_by_key(
                skewed.filter("value < 1500"), ["key"], "value", tile_rows=10
            )
        )
        < 0.15
    )


@pytest.mark.parametrize(
    "entry",
    [
        (
            "value * 50 AS round",
            "string(key) AS constructor_id",
            "string(key) AS driver_id",
        ),
        (
            "key AS round",
            "string(key) AS constructor_id",
            "md5(string(value)) AS driver_id",
        ),
    ],
    ids=["hot driver and constructor", "hot line-up"],
)
def test_recent_form_is_distributed_across_tasks(skewed, entry):
    assert (
        max_task_share(
            outcomes.with_recent_form(
                skewed.selectExpr("2024 AS season", *entry, "1F AS points")
            )
        )
        < 0.1
    )


def test_deduplication_drops_superseded_rows_before_single_shuffle(spark, small_dir):
    plan = final_plan(Archive(spark, small_dir).current(RESULTS, "points"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("1, Partial")


def test_scan_prunes_columns_and_pushes_down_null_key_filters(spark, small_dir):
    plan = final_plan(Archive(spark, small_dir).current(RESULTS, "grid_position"))
    assert "PushedFilters: [IsNotNull(season), IsNotNull(round)" in plan
    assert not re.search("status|positionText|laps|file_name", plan)


def test_bronze_batch_and_fact_season_filters_prune_partitions(
    spark, small_dir, warehouse
):
    bronze_df = load_snapshot(
        Archive(spark, small_dir), warehouse, RESULTS.source
    ).read()
    assert re.search(
        r"PartitionFilters: \[[^]]*batch_id#\d+ = 2025-04",
        final_plan(filter_batches(bronze_df, "2025-04")),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*season#\d+ = 2025",
        final_plan(gold.sql_season_slice(spark, small_dir)),
    )


def test_session_fact_and_line_classification_do_not_shuffle(
    spark, small_dir, warehouse
):
    archive = Archive(spark, small_dir)
    silver = {
        kind: rebuild_silver(archive.read(spec.source), warehouse, spec)
        for kind, spec in SESSION_TYPES.items()
    }
    assert "Exchange" not in final_plan(
        gold.session_fact({kind: table.read() for kind, table in silver.items()})
    )
    assert "Exchange" not in final_plan(
        classify_lines(archive.landed_files(), RESULTS.source.fields)
    )


def test_region_lookup_is_broadcast_only_below_threshold(spark, small_dir):
    regions_df = Archive(spark, small_dir).nationality_regions()
    people_df = regions_df.select("nationality")
    assert "BroadcastHashJoin" in final_plan(
        gold.with_region(people_df, gold.build_region_lookup(regions_df))
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in final_plan(
            gold.with_region(people_df, gold.build_region_lookup(regions_df))
        )


@pytest.mark.parametrize(
    "query",
    [
        standings.driver_standings,
        standings.constructor_standings,
        standings.standings_progression,
        constructors.circuit_top_constructors,
        outcomes.region_points_cube,
    ],
)
def test_reports_avoid_forced_broadcast_single_partition_cross_join_and_python_udfs(
    spark, small_dir, query
):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|SinglePartition|Cartesian|Python",
            final_plan(query(spark, small_dir)),
        )


def count_shuffles_above(plan, scan_pattern):
    """Return the number of shuffles between the plan root and each node matching ``scan_pattern``."""
    counts, stack = [], []
    for line in plan.splitlines():
        depth = re.match(r"[ :+|-]*", line).end()
        stack = [(level, node) for level, node in stack if level < depth] + [
            (depth, line)
        ]
        if re.search(scan_pattern, line):
            counts.append(
                sum(bool(re.search(r"\bExchange ", node)) for _, node in stack)
            )
    return counts


@pytest.mark.parametrize(("threshold", "shuffles"), [("20k", 0), ("-1", 1)])
def test_upsert_shuffles_unchanged_target_rows_only_for_large_batch(
    spark, threshold, shuffles
):
    target_df = materialize(
        spark.range(60_000).selectExpr(
            "id", "'b1' AS batch", "md5(string(id)) AS payload"
        )
    )
    source_df = materialize(
        spark.range(59_990, 60_010, 1, 1).selectExpr("id", "'b2' AS batch")
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = final_plan(
            upsert(
                target_df,
                source_df.selectExpr("*", "'new' AS payload"),
                ["id"],
                ["batch"],
            )
        )
    assert count_shuffles_above(plan, r"FileScan parquet \[[^]]*payload") == [shuffles]


def test_initial_merge_skips_join_and_next_merge_does_not_shuffle_target(
    spark, small_dir, warehouse, monkeypatch
):
    plans, original_write = [], Table._write

    def write_spy(table, df, **options):
        plans.append(final_plan(df))
        return original_write(table, df, **options)

    monkeypatch.setattr(Table, "_write", write_spy)
    for batch_id in ("2025-02", "2025-04"):
        merge_batches(
            Archive(spark, small_dir).read(RESULTS.source), warehouse, RESULTS, batch_id
        )
    assert "Join" not in plans[0]
    assert count_shuffles_above(plans[1], r"FileScan parquet \[[^]]*race_name") == [0]


def test_uniqueness_check_scans_each_table_once(spark, small_dir):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(check_unique(spark, small_dir))
    assert plan.count("FileScan") == 6 and not re.search("Join|Expand", plan)


def test_rollback_filters_affected_keys_before_sorting(spark, small_dir):
    bronze_df = Archive(spark, small_dir).raw(RESULTS.source)
    spec = RESULTS.keyed()
    affected_keys_df = materialize(
        bronze_df.select(*spec.source.key).toDF(*spec.key).dropna().distinct().limit(20)
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(get_current_rows_for_keys(bronze_df, affected_keys_df, spec))
    assert plan.rindex("WindowGroupLimit") < plan.index("LeftSemi")


@pytest.fixture
def crowd(skewed):
    """Return results for two lineups containing the same 20,000 drivers."""
    return skewed.filter("value < 40000").selectExpr(
        "2024 AS season",
        "value % 2 AS round",
        "'team' AS constructor_id",
        "string(value DIV 2) AS driver_id",
        "int(value DIV 2) AS final_position",
    )


def test_members_of_identical_large_cliques_form_one_equivalence_class(crowd):
    cliques = graph.build_clique_memberships(crowd, ["round"], "driver_id")
    assert [df.count() for df in graph.group_large_clique_members(cliques)] == [
        20_000,
        1,
    ]
    degrees_df = graph.neighbour_counts(cliques)
    assert_rows(degrees_df.groupBy("neighbours").count(), [(19_999, 20_000)])
    assert max_task_share(degrees_df) < 0.1


def test_large_clique_frontier_expansion_is_distributed_across_tasks(spark, crowd):
    salted_memberships = graph.salt_memberships(
        graph.build_clique_memberships(crowd, ["round"], "driver_id")
    )
    expanded_df = graph.expand_frontier(
        salted_memberships, spark.sql("SELECT '7' AS member, '7' AS seed")
    )
    with changed_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert expanded_df.count() == 40_000 and max_task_share(expanded_df) < 0.2


def test_large_lineup_is_rated_without_enumerating_pairs(crowd, monkeypatch):
    row_counts, original_join = [], ratings.tiled_join

    def join_spy(*args):
        row_counts.append(original_join(*args).count())
        return original_join(*args)

    monkeypatch.setattr(ratings, "tiled_join", join_spy)
    ratings_df = ratings.rate_drivers(crowd)
    assert row_counts == [2] and ratings_df.count() == 20_000
    assert_rows(
        ratings_df.filter("driver_id = '0'"),
        [(2024, "0", 39_998, 1500.0, 1500.0 + 16 * 19_999)],
    )
