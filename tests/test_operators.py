"""Tests that skew-aware operators return the same results as naive reference implementations."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pitlake.analytics.teammates import teammate_separation
from pitlake.operators import graph, pairs
from pitlake.operators.components import component_roots
from pitlake.operators.merge import upsert
from pitlake.operators.sequences import Ordering, rank_by_score
from pitlake.sources.literal import literal_table
from tests.support import assert_rows, expected_current_results, collect_tuples

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
series = st.dictionaries(
    st.tuples(st.sampled_from("ab"), st.integers(-20, 20)),
    st.integers(-2, 2),
    min_size=5,
)


@few_examples
@given(series, st.sampled_from([1, 3, 7, 100]))
def test_blockwise_windows_match_naive_windows(spark, values, block_size):
    df = literal_table(
        spark,
        [(*key, value) for key, value in values.items()],
        "who string, day int, value int",
    )
    ordering = Ordering(["who"], ["day"], [f"day DIV {block_size}"])
    expected = defaultdict(list)
    runs = defaultdict(list)
    for (partition_key, day), value in values.items():
        prefix = [
            values[key]
            for key in sorted(values)
            if key[0] == partition_key and key[1] <= day
        ]
        expected["sum"].append((partition_key, day, value, sum(prefix)))
        expected["max"].append((partition_key, day, value, max(prefix)))
        runs[partition_key, len(list(itertools.groupby(prefix))), value].append(day)
        expected["trailing"].append(
            (partition_key, day, value, len(prefix) - 1, prefix[:-1][::-1][:3])
        )
    assert_rows(ordering.running_sum(df, "value", "total"), expected["sum"])
    assert_rows(ordering.running_max(df, "value", "best"), expected["max"])
    assert_rows(
        ordering.runs(df, "value", summed=["day"]),
        [
            (*run, len(days), {"day": min(days)}, {"day": max(days)}, sum(days))
            for run, days in runs.items()
        ],
    )
    assert_rows(
        ordering.trailing(df, "value", 3, "recent", "earlier"), expected["trailing"]
    )


points = st.sampled_from([-1.5, -0.25, -0.0, 0.0, 0.25, 0.5, 1.5, 9.0])


@few_examples
@given(st.lists(st.tuples(points, st.integers(0, 1)), min_size=6))
def test_rank_is_one_plus_count_of_higher_scores(spark, scores):
    df = literal_table(
        spark,
        [(2024, *score) for score in scores],
        "season int, points double, wins int",
    )
    ranked_df = df.join(
        rank_by_score(df, ["season"], ["points", "wins"], "rank"), df.columns
    )
    assert_rows(
        ranked_df,
        [
            (2024, *score, 1 + sum(other > score for other in scores))
            for score in scores
        ],
    )


versions = st.dictionaries(
    st.integers(0, 5),
    st.tuples(st.sampled_from(["10", "9"]), st.none() | st.integers(0, 9)),
)


@few_examples
@given(versions, versions)
def test_upsert_replaces_whole_rows_unless_source_is_older(spark, target, source):
    def create_df(rows, created):
        records = [(key, *row, created) for key, row in rows.items()]
        return literal_table(
            spark, records, "id int, batch string, value int, created string"
        )

    merged = {
        **target,
        **{
            key: row for key, row in source.items() if row[0] >= target.get(key, row)[0]
        },
    }
    assert_rows(
        upsert(
            create_df(target, "then"),
            create_df(source, "now"),
            ["id"],
            ["batch"],
            keep=["created"],
        ),
        [
            (key, *row, "then" if key in target else "now")
            for key, row in merged.items()
        ],
    )


def test_hot_key_is_tiled_without_losing_pairs(spark):
    members = [("crowd", i) for i in range(40)] + [("two", 1), ("two", 2), ("one", 1)]
    pairs_df = pairs.find_pairs_by_key(
        literal_table(spark, members, "team string, id int"),
        ["team"],
        "id",
        tile_rows=4,
    )
    expected = [
        (a[0], a[1], b[1])
        for a, b in itertools.combinations(members, 2)
        if a[0] == b[0]
    ]
    assert_rows(pairs_df.select("team", "a.id", col("b.id").alias("other")), expected)


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
    )


def test_all_pairs_within_one_edit_are_found_once(spark):
    rng = random.Random(3)
    people = [
        (i, "".join(rng.choices("aé😀", k=rng.randint(1, 4))), rng.choice("xxy"))
        for i in range(120)
    ]
    expected = [
        (a[0], b[0], a[2], distance)
        for a, b in itertools.combinations(people, 2)
        if a[2] == b[2] and (distance := edit_distance(a[1], b[1])) <= 1
    ]
    df = literal_table(spark, people, "person int, name string, born string")
    assert_rows(
        pairs.find_pairs_within_one_edit(df, "person", "name", "born"), expected
    )


def test_all_nearby_pairs_are_found_once_including_poles_and_antimeridian(spark):
    def to_unit_vector(point):
        lat = math.radians(point[1])
        lon = math.radians(point[2])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    rng = random.Random(5)
    coords = [
        (90 - rng.uniform(0, 0.03), rng.uniform(-180, 180)) for _ in range(50)
    ] + [(-90.0, 0.0), (-90.0, 77.0)]
    coords += [
        (rng.uniform(-0.03, 0.03), rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.03)))
        for _ in range(50)
    ]
    coords += [
        (45 + rng.uniform(0, 0.06), rng.uniform(-0.04, 0.04)) for _ in range(50)
    ] + [(45.0, 0.0)] * 3
    points = [(i, *coord) for i, coord in enumerate(coords)]
    expected = [
        (a[0], b[0], distance)
        for a, b in itertools.combinations(points, 2)
        if (
            distance := 2
            * 6371
            * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
        )
        <= 2
    ]
    df = literal_table(spark, points, "place int, lat double, lon double")
    assert_rows(pairs.find_pairs_within_km(df, "place", "lat", "lon", 2.0), expected)


def build_adjacency(memberships):
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for group, member in memberships:
        groups[group].add(member)
    for members in groups.values():
        for member in members:
            neighbours[member] |= members - {member}
    return neighbours


def distances_from(start, neighbours):
    distances, queue = {start: 0}, [start]
    for member in queue:
        for neighbour in neighbours[member] - distances.keys():
            distances[neighbour] = distances[member] + 1
            queue.append(neighbour)
    return distances


def nearest(seeds, neighbours):
    nearest_seeds = {}
    for seed in seeds:
        for member, hops in distances_from(seed, neighbours).items():
            nearest_seeds[member] = min(
                nearest_seeds.get(member, (hops, seed)), (hops, seed)
            )
    return nearest_seeds


def test_components_and_degrees_of_chains_hubs_and_overlapping_cliques(spark):
    rng = random.Random(8)
    memberships = [
        (f"link{i}", f"c{i + offset:03d}") for i in range(150) for offset in (0, 1)
    ]
    memberships += [
        (f"spoke{i}", member) for i in range(60) for member in ("hub", f"s{i}")
    ]
    memberships += [("crowd", f"m{i}") for i in range(400)]
    memberships += [("throng", f"m{i}") for i in range(390, 700)]
    memberships += [
        ("inside", "m1"),
        ("inside", "m2"),
        ("across", "m3"),
        ("across", "m600"),
        ("across", "hub"),
    ]
    memberships += [
        (f"g{rng.randrange(40)}", f"r{rng.randrange(70)}") for _ in range(90)
    ] + [("solo", "alone")] * 2
    neighbours = build_adjacency(memberships)
    components = {}
    for member in sorted(neighbours):
        if member not in components:
            reachable = distances_from(member, neighbours)
            components |= dict.fromkeys(reachable, (member, len(reachable)))
    cliques = graph.build_clique_memberships(
        literal_table(spark, memberships, "team string, who string"), ["team"], "who"
    )
    assert_rows(
        graph.connected_components(cliques),
        [(member, *component) for member, component in components.items()],
    )
    assert_rows(
        graph.neighbour_counts(cliques),
        [(member, len(adjacent)) for member, adjacent in neighbours.items()],
    )


def test_graph_contraction_matches_single_task_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(200)] + [(300, 300), (301, None)]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(220)]
    edges += [(-1, -spoke) for spoke in range(2, 150)]
    neighbours = build_adjacency(
        (edge, vertex)
        for edge in edges
        for vertex in edge
        if None not in edge and edge[0] != edge[1]
    )
    expected = {frozenset(distances_from(vertex, neighbours)) for vertex in neighbours}
    for edges_per_task in (100, 1000):
        components = defaultdict(set)
        for vertex, root in collect_tuples(
            component_roots(literal_table(spark, edges, "a int, b int"), edges_per_task)
        ):
            components[root].add(vertex)
        assert set(map(frozenset, components.values())) == expected


def test_nearest_seed_breaks_ties_by_smallest_id(spark):
    memberships = [
        (f"link{i}", f"c{i + offset:02d}") for i in range(18) for offset in (0, 1)
    ]
    memberships += [("trio", "c03"), ("trio", "x"), ("trio", "y"), ("far", "z")]
    seeds = ["c00", "c06"]
    cliques = graph.build_clique_memberships(
        literal_table(spark, memberships, "team string, who string"), ["team"], "who"
    )
    actual_df = graph.find_nearest_seeds(
        cliques, literal_table(spark, zip(seeds), "seed string")
    )
    expected = [
        (member, *closest)
        for member, closest in nearest(seeds, build_adjacency(memberships)).items()
    ]
    assert_rows(actual_df.select("member", "hops", "seed"), expected)


def test_teammate_separation_matches_breadth_first_search(spark, data_dir):
    results = expected_current_results(data_dir)
    lineups = (
        ((row["season"], row["round"], row["constructorId"]), row["driverId"])
        for row in results
    )
    neighbours = build_adjacency(lineups)
    wins = Counter(row["driverId"] for row in results if row["position"] == 1)
    nearest_seeds = nearest(
        [driver for driver, count in wins.items() if count >= 10], neighbours
    )
    expected = [
        (driver, *nearest_seeds.get(driver, (None, None))) for driver in neighbours
    ]
    assert_rows(teammate_separation(spark, data_dir), expected)
