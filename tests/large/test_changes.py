"""Test that a large change feed compares versions only for keys with multiple versions."""

from __future__ import annotations

from pitlake.plans.history import outcome_changes
from pitlake.racing import RESULTS
from pitlake.session import changed_settings
from tests.large.support import LARGE_INPUT_CONF, count_shuffled_rows
from tests.support import assert_rows, collect_tuples


def test_single_version_results_are_not_shuffled(spark, archive):
    expected = collect_tuples(outcome_changes(archive.raw(RESULTS.source)))
    with changed_settings(spark, LARGE_INPUT_CONF):
        changes_df = outcome_changes(archive.raw(RESULTS.source))
        assert count_shuffled_rows(changes_df, "status") < 20
        assert_rows(changes_df, expected)
