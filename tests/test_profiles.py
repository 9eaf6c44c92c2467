"""Tests that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest

from pitlake.quality import profiles
from pitlake.racing import DRIVERS, RESULTS
from pitlake.sources.archive import Archive
from tests.archives import read_table
from tests.support import assert_rows, expected_current_results, collect_tuples


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_column_profiles(spark, data_dir):
    column_values = defaultdict(list)
    for row in read_table(data_dir, "raw_results"):
        for name in RESULTS.source.fields:
            column_values[row["batch_id"], name].append(row[name])
    expected = {
        key: (
            len(values),
            values.count(None),
            max(
                (len(value) for value in values if isinstance(value, str)), default=None
            ),
            approx_count(len(set(values) - {None})),
        )
        for key, values in column_values.items()
    }
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(profiles.approx_column_profile(spark, data_dir))
    } == expected


def test_per_batch_and_cumulative_distinct_driver_counts(spark, data_dir):
    drivers_by_batch = defaultdict(list)
    for row in read_table(data_dir, "raw_results") + read_table(
        data_dir, "raw_sprints"
    ):
        if row["season"] is not None and row["driverId"] is not None:
            drivers_by_batch[row["season"], row["batch_id"]].append(row["driverId"])
    cumulative, expected = defaultdict(set), {}
    for (season, batch_id), drivers in sorted(drivers_by_batch.items()):
        cumulative[season].update(drivers)
        expected[season, batch_id] = (
            len(drivers),
            approx_count(len(set(drivers))),
            approx_count(len(cumulative[season])),
        )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(profiles.approx_distinct_drivers(spark, data_dir))
    } == expected


def test_incremental_summaries_match_full_refresh(spark, small_dir, warehouse):
    archive = Archive(spark, small_dir)
    results_df = archive.raw(RESULTS.source)
    batch_ids = archive.batch_ids([RESULTS.source])
    profiles.summarise_drivers(results_df, warehouse, batch_ids[1:])
    incremental_df = profiles.summarise_drivers(
        results_df, warehouse, batch_ids[:2]
    ).read()
    full_refresh_df = profiles.summarise_drivers(results_df, warehouse).read()
    assert_rows(
        profiles.driver_count_estimates(incremental_df),
        profiles.driver_count_estimates(full_refresh_df),
    )


def test_age_quantiles(spark, data_dir):
    birth_dates = {}
    for driver, date_string in collect_tuples(
        Archive(spark, data_dir).current(DRIVERS, "date_of_birth")
    ):
        try:
            birth_dates[driver] = date.fromisoformat(date_string)
        except (TypeError, ValueError):
            continue
    ages = defaultdict(list)
    for row in expected_current_results(data_dir):
        if (
            row["date"]
            and row["driverId"] in birth_dates
            and row["date"] >= birth_dates[row["driverId"]]
        ):
            ages[row["season"]].append(
                (row["date"] - birth_dates[row["driverId"]]).days
            )
    actual = collect_tuples(profiles.approx_driver_age_quantiles(spark, data_dir))
    assert_rows(
        [row[:2] for row in actual],
        [(season, len(season_ages)) for season, season_ages in ages.items()],
    )
    for season, entry_count, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in ages[season]
            assert (
                sum(age < estimate for age in ages[season]) / entry_count
                <= quantile + 0.01
            )
            assert (
                sum(age <= estimate for age in ages[season]) / entry_count
                >= quantile - 0.01
            )


def assert_frequent(actual, exact_counts):
    total = sum(exact_counts.values())
    reported = {value for value, *_ in actual}
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    } <= reported
    for value, estimate, total_rows in actual:
        assert total_rows == total and exact_counts[value] >= 0.008 * total
        assert abs(estimate - exact_counts[value]) <= 0.002 * total


def test_frequent_constructors(spark, data_dir):
    exact_counts = Counter(
        row["constructorId"] for row in read_table(data_dir, "raw_results")
    )
    exact_counts.pop(None, None)
    assert_frequent(
        collect_tuples(profiles.approx_frequent_constructors(spark, data_dir)),
        exact_counts,
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    team_expr = """CASE WHEN id % 100 = 0 THEN 'just in'
                   WHEN id % 100 = 1 AND id < 237000 THEN 'just out'
                   WHEN id % 3 = 0 THEN 'hot'
                   ELSE string(id) END AS team"""
    df = spark.range(300_000, numPartitions=6).selectExpr(team_expr)
    actual = collect_tuples(profiles.frequent_values(df, "team"))
    assert {value for value, *_ in actual} == {"hot", "just in"}
    assert_frequent(actual, Counter(team for (team,) in collect_tuples(df)))
