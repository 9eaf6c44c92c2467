"""Operators for graphs made of cliques: groups in which every pair of members is connected.

A clique of n members implies n squared edges, so the full edge list is never materialised. The operators work on
memberships instead: rows of ``clique``, ``member`` and the clique's ``size``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from pitlake.operators.components import component_roots
from pitlake.operators.joins import enrich
from pitlake.operators.pairs import tiled_join
from pitlake.operators.prefilter import prefilter_by_keys
from pitlake.storage.scratch import (
    LatestCheckpoint,
    IterationResults,
    materialize,
    save_with_metrics,
)
from pitlake.storage.sizing import sized_for

SMALL_CLIQUE_SIZE = 16
MEMBERS_PER_SALT = 1024
_HOPS_BETWEEN_PRUNINGS = 4


def build_clique_memberships(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Build clique memberships from the groups in ``df``. Values must be non-null; duplicate rows are allowed.

    Groups of one or two are identified by their members alone, so a pair that forms many groups is one clique.
    ``head`` is each clique's smallest member.
    """
    membership_cols = (
        struct(*group_cols).alias("group"),
        col(member_col).alias("member"),
    )
    members = df.select(*membership_cols)
    group_aggs = (
        F.count("*").alias("size"),
        F.min("member").alias("head"),
        F.max("member").alias("tail"),
    )
    clique_cols = (
        "size",
        "head",
        "tail",
        when(col("size") > 2, col("group")).alias("group"),
    )
    with sized_for(df):
        # These sizes include duplicates. Only groups that appear larger than a pair are deduplicated and recounted.
        group_stats = (
            members.groupBy("group")
            .agg(*group_aggs)
            .withColumn("size", expr("if(head = tail, 1, size)"))
        )
        group_stats = materialize(group_stats.select(*clique_cols).distinct())
        large_groups = group_stats.filter("size > 2").select("group.*")
        large_group_rows = prefilter_by_keys(df, large_groups, group_cols).join(
            large_groups, list(group_cols), "semi"
        )
        members = materialize(large_group_rows.select(*membership_cols).distinct())
    # IDs are assigned by the write tasks, so a retry cannot change an ID that has already been read.
    cliques = materialize(
        group_stats.filter("size <= 2")
        .union(members.groupBy("group").agg(*group_aggs).select(*clique_cols))
        .distinct()
        .withColumn("clique", monotonically_increasing_id())
    )
    small_cliques = cliques.filter("size <= 2").withColumn(
        "member", explode(array_distinct(array("head", "tail")))
    )
    large_cliques = members.join(cliques.filter("size > 2"), "group")
    output_cols = ("clique", "member", "size", "head")
    return materialize(
        small_cliques.select(*output_cols).union(large_cliques.select(*output_cols))
    )


def group_large_clique_members(
    cliques: DataFrame, small_clique: int = SMALL_CLIQUE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Group members into equivalence classes by the exact set of large cliques they belong to.

    Returns two DataFrames. The first maps each such ``member`` to its ``class``. The second pairs each ``class`` with
    every ``other_class`` it shares a large clique with, itself included, and gives the latter's size as ``members``.
    """
    large_cliques = cliques.filter(col("size") > small_clique)
    digest = struct(
        *(
            bit_xor(xxhash64("clique", lit(half))).alias(half)
            for half in ("high", "low")
        )
    )
    member_classes = materialize(
        large_cliques.groupBy("member").agg(digest.alias("class"))
    )
    classes = member_classes.groupBy("class").agg(
        F.min("member").alias("member"), F.count("*").alias("members")
    )
    memberships = materialize(
        enrich(large_cliques, classes, "member", "inner").select(
            "clique", "class", "members"
        )
    )
    class_pairs = tiled_join(
        memberships.drop("members"),
        memberships.withColumnRenamed("class", "other_class"),
        ["clique"],
    )
    return member_classes, class_pairs.drop("clique").distinct()


def neighbour_counts(
    cliques: DataFrame, small_clique: int = SMALL_CLIQUE_SIZE
) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``member``.

    Pairs are enumerated only for small cliques. Neighbours in large cliques are counted once per distinct set of
    large cliques, so the cost scales with their membership, however often the same members co-occur.
    """
    small_cliques = cliques.filter(col("size") <= small_clique).select(
        "clique", "member"
    )
    # Self-pairs are included here and subtracted from the final count.
    pairs = (
        small_cliques.join(small_cliques.toDF("clique", "other"), "clique")
        .select("member", "other")
        .distinct()
    )
    if cliques.filter(col("size") > small_clique).isEmpty():
        partial_counts = pairs.selectExpr("member", "1L AS met")
    else:
        member_classes, class_pairs = group_large_clique_members(cliques, small_clique)
        class_pairs = materialize(class_pairs)
        pairs = enrich(
            enrich(pairs, member_classes, "member"),
            member_classes.toDF("other", "other_class"),
            "other",
        )
        small_only_counts = enrich(
            pairs, class_pairs, ["class", "other_class"], "anti"
        ).selectExpr("member", "1L AS met")
        class_counts = class_pairs.groupBy("class").agg(F.sum("members").alias("met"))
        partial_counts = small_only_counts.union(
            enrich(member_classes, class_counts, "class").select("member", "met")
        )
    return partial_counts.groupBy("member").agg((F.sum("met") - 1).alias("neighbours"))


def connected_components(cliques: DataFrame) -> DataFrame:
    """Label each ``member`` with its ``component``, identified by its smallest member, and the ``component_size``."""
    roots = component_roots(cliques.select("head", "member")).toDF("member", "root")
    labels = cliques.select("member").distinct().join(roots, "member", "left")
    labels = materialize(labels.withColumn("root", coalesce("root", "member")))
    components = labels.groupBy("root").agg(
        F.min("member").alias("component"), F.count("*").alias("component_size")
    )
    return enrich(labels, materialize(components), "root").drop("root")


def salt_memberships(
    cliques: DataFrame, members_per_salt: int = MEMBERS_PER_SALT
) -> DataFrame:
    """Drop singleton cliques, then add each clique's number of ``salts`` and each membership's ``salt``."""
    return (
        cliques.filter("size > 1")
        .select("clique", "member", ceil(col("size") / members_per_salt).alias("salts"))
        .withColumn("salt", pmod(xxhash64("member"), "salts"))
    )


def expand_frontier(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the memberships of each clique that has a ``frontier`` member, with the smallest ``seed`` to reach it.

    ``memberships`` must come from ``salt_memberships``.
    """
    frontier_memberships = prefilter_by_keys(memberships, frontier, ["member"]).join(
        frontier, "member"
    )
    clique_seeds = frontier_memberships.groupBy("clique", "salts").agg(
        F.min("seed").alias("seed")
    )
    salted_seeds = clique_seeds.selectExpr(
        "clique", "seed", "explode(sequence(0L, salts - 1)) AS salt"
    )
    return prefilter_by_keys(memberships, frontier_memberships, ["clique"]).join(
        salted_seeds, ["clique", "salt"]
    )


def find_nearest_seeds(cliques: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest ``seed`` and ``hops`` to it for each ``member`` reachable from the one-column ``seeds``.

    Runs a multi-source breadth-first search until no new members are reached. Ties go to the smallest seed.
    Every few hops, members whose cliques have all been visited are pruned from the memberships.
    """
    memberships = salt_memberships(cliques)
    checkpoint = LatestCheckpoint()
    levels = IterationResults(cliques.sparkSession)
    frontier = levels.save(
        seeds.toDF("member")
        .distinct()
        .selectExpr("member", "member AS seed", "0 AS hops")
    )
    # The graph is undirected, so any previously visited neighbour is in one of the last two levels.
    recent_levels = frontier
    for hops in count(1):
        prunable = levels.all() if hops % _HOPS_BETWEEN_PRUNINGS == 0 else None
        reached = (
            expand_frontier(memberships, frontier)
            .groupBy("member")
            .agg(F.min("seed").alias("seed"))
        )
        unvisited = reached.join(recent_levels, "member", "left_anti").withColumn(
            "hops", lit(hops)
        )
        level, (level_size,) = save_with_metrics(
            unvisited, "count(*)", save=levels.save
        )
        if not level_size:
            return levels.all()
        if prunable is not None:
            memberships = checkpoint.save(
                memberships.join(prunable, "member", "left_anti")
            )
        frontier, recent_levels = level, level.union(frontier)
