"""Tests for ratings, effects, predictions and segments, using brute-force references or accuracy thresholds."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitlake.models import effects, podium, ratings, segments
from pitlake.sources.literal import literal_table
from tests.archives import read_table, result, write_archive
from tests.support import assert_rows, expected_current_results, collect_tuples

RATES_SCHEMA = "driver_id string, podium_rate double, scoring_rate double, unclassified_rate double"


def expected_pairwise_ratings(data_dir):
    lineups = defaultdict(lambda: defaultdict(list))
    for row in expected_current_results(data_dir):
        if row["position"] is not None:
            lineups[row["season"]][row["round"], row["constructorId"]].append(
                (row["driverId"], row["position"])
            )
    elo, expected = defaultdict(lambda: 1500.0), []
    for season in sorted(lineups):
        residuals = defaultdict(list)
        for lineup in lineups[season].values():
            for (driver_a, position_a), (
                driver_b,
                position_b,
            ) in itertools.permutations(lineup, 2):
                score = 0.5 if position_a == position_b else position_a < position_b
                residuals[driver_a].append(
                    score - 1 / (1 + 10 ** ((elo[driver_b] - elo[driver_a]) / 400))
                )
        for driver, values in residuals.items():
            expected.append(
                (
                    season,
                    driver,
                    len(values),
                    elo[driver],
                    elo[driver] + 16 * sum(values),
                )
            )
            elo[driver] = expected[-1][-1]
    return expected


def test_elo_ratings_match_pairwise_reference(spark, data_dir):
    assert_rows(
        ratings.driver_elo_ratings(spark, data_dir), expected_pairwise_ratings(data_dir)
    )


def test_elo_ratings_match_pairwise_reference_for_large_lineups(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [
        result(
            f"d{driver}",
            season=season,
            round=race,
            position=int(rng.choice([-5000, 1, 2, 3, 9000])),
        )
        for season in (2023, 2024)
        for race, size in enumerate((60, 40, 2, 3, 1))
        for driver in rng.choice(80, size, replace=False)
    ]
    data_dir = write_archive(tmp_path, raw_results=rows)
    assert_rows(
        ratings.driver_elo_ratings(spark, data_dir), expected_pairwise_ratings(data_dir)
    )


def test_effects_are_coordinate_wise_optimal(spark, data_dir):
    classified = [
        row for row in expected_current_results(data_dir) if row["position"] is not None
    ]
    fitted = {
        (kind, name): rest
        for kind, name, *rest in collect_tuples(
            effects.driver_constructor_effects(spark, data_dir)
        )
    }
    mean = sum(row["position"] for row in classified) / max(len(classified), 1)
    residuals = defaultdict(list)
    for row in classified:
        entities = ("driver", row["driverId"]), ("constructor", row["constructorId"])
        for entity in entities:
            residuals[entity].append(
                row["position"] - mean - sum(fitted[key][1] for key in entities)
            )
    assert fitted.keys() == residuals.keys()
    for entity, (entry_count, effect) in fitted.items():
        assert entry_count == len(residuals[entity])
        assert effect == pytest.approx(
            (sum(residuals[entity]) + entry_count * effect) / (entry_count + 10),
            abs=0.01,
        )


def test_effects_converge_to_exact_ridge_solution(spark):
    rng = np.random.default_rng(2)
    samples = rng.integers([0, 0, 1], [12, 2, 20], size=(300, 3)).tolist()
    entries = [
        (driver, (driver + offset) // 3, position)
        for driver, offset, position in samples
    ]
    design = np.zeros((len(entries), 17))
    for index, (driver, team, _) in enumerate(entries):
        design[index, [driver, 12 + team]] = 1
    positions = np.array([position for *_, position in entries])
    expected = np.linalg.solve(
        design.T @ design + 10 * np.eye(17), design.T @ (positions - positions.mean())
    )
    df = literal_table(
        spark, entries, "driver_id int, constructor_id int, final_position int"
    )
    solution = collect_tuples(effects.fit_effects(df, tolerance=1e-9))
    fitted = {
        entity_id + 12 * (kind == "constructor"): effect
        for kind, entity_id, _, effect in solution
    }
    assert [fitted[index] for index in range(17)] == pytest.approx(expected, abs=1e-7)


def test_podium_predictions_beat_base_rate_on_holdout_season(spark, medium_dir):
    results = expected_current_results(medium_dir)
    latest_season = max(row["season"] for row in results)
    base_rate = np.mean(
        [
            row["position"] in (1, 2, 3)
            for row in results
            if row["season"] < latest_season
        ]
    )
    predictions = collect_tuples(podium.podium_prediction(spark, medium_dir))
    expected = [
        (
            latest_season,
            row["round"],
            row["constructorId"],
            row["driverId"],
            row["position"] in (1, 2, 3),
        )
        for row in results
        if row["season"] == latest_season
    ]
    assert_rows([row[:-1] for row in predictions], expected)
    labels, probabilities = np.array([row[-2:] for row in predictions], dtype=float).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )


def test_podium_predictions_have_no_leakage_from_current_or_later_races(
    spark, small_dir, tmp_path
):
    raw = read_table(small_dir, "raw_results")
    latest_season = max(row["season"] or 0 for row in raw)
    rounds = sorted(
        {row["round"] for row in raw if row["season"] == latest_season and row["round"]}
    )
    cutoff = rounds[len(rounds) // 2]
    modified = [
        (
            {**row, "position": 1}
            if row["season"] == latest_season and (row["round"] or 0) >= cutoff
            else row
        )
        for row in raw
    ]
    before_df, after_df = (
        podium.podium_prediction(spark, data_dir)
        .filter(f"round <= {cutoff}")
        .drop("is_podium")
        for data_dir in (small_dir, write_archive(tmp_path, raw_results=modified))
    )
    assert_rows(before_df, after_df)


@pytest.mark.parametrize(
    ("earlier", "chance"), [([], 0.5), ([result("a", season=2023, position=9)], 0.0)]
)
def test_podium_predictions_with_empty_or_single_class_training_data(
    spark, tmp_path, earlier, chance
):
    data_dir = write_archive(
        tmp_path, raw_results=[*earlier, result("a", position=1, grid=1), result("b")]
    )
    predictions_df = podium.podium_prediction(spark, data_dir).select(
        "driver_id", "is_podium", "podium_probability"
    )
    assert_rows(predictions_df, [("a", True, chance), ("b", False, chance)])


def test_every_entry_in_latest_season_has_valid_probability(
    spark, awkward_dir, empty_dir
):
    for data_dir in (awkward_dir, empty_dir):
        probabilities = [
            row[-1] for row in collect_tuples(podium.podium_prediction(spark, data_dir))
        ]
        assert len(probabilities) == sum(
            row["season"] == 2025 for row in expected_current_results(data_dir)
        )
        assert all(0 <= probability <= 1 for probability in probabilities)


def test_segments_explain_most_variance_in_career_rates(spark, medium_dir):
    outcomes = defaultdict(list)
    for row in expected_current_results(medium_dir):
        position = row["position"]
        outcomes[row["driverId"]].append(
            (position in (1, 2, 3), (row["points"] or 0) > 0, position is None)
        )
    actual = collect_tuples(segments.driver_segments(spark, medium_dir))
    expected = [
        (driver, len(entries), *np.mean(entries, axis=0).tolist())
        for driver, entries in outcomes.items()
    ]
    assert_rows(
        [row[:-1] for row in actual], [career for career in expected if career[1] >= 10]
    )
    features = np.array([row[2:5] for row in actual])
    labels = np.array([row[-1] for row in actual])
    assert set(labels) == set(range(5))
    inertia = sum(
        (
            (features[labels == label] - features[labels == label].mean(axis=0)) ** 2
        ).sum()
        for label in range(5)
    )
    assert inertia <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [0, 1, 3, 5, 6])
def test_segments_are_nonempty_and_group_identical_careers(spark, distinct):
    careers = [
        (index / 100, 0.5, 0.0)
        for index in range(distinct)
        for _ in range(2 if index else 500)
    ]
    rates_df = literal_table(
        spark,
        [(str(index), *career) for index, career in enumerate(careers)],
        RATES_SCHEMA,
    )
    assignment_counts = Counter(
        row[1:] for row in collect_tuples(segments.segment_careers(rates_df))
    )
    assert len(assignment_counts) == distinct
    assert {segment for *_, segment in assignment_counts} == set(
        range(min(distinct, 5))
    )
