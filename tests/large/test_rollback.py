"""Test that a rollback on a large table shuffles only rows with affected keys."""

from __future__ import annotations

from pitlake.operators.conform import conform
from pitlake.plans.history import get_current_rows_for_keys
from pitlake.racing import RESULTS
from pitlake.storage.scratch import materialize
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_unaffected_bronze_rows_are_not_shuffled(large, archive):
    spec = RESULTS.keyed()
    raw_df = archive.raw(RESULTS.source)
    affected_keys_df = materialize(
        conform(raw_df.filter("batch_id = 'b2'"), spec).select(*spec.key)
    )
    restored_df = get_current_rows_for_keys(
        raw_df.filter("batch_id = 'b1'"), affected_keys_df, spec
    )
    assert count_shuffled_rows(restored_df, "status") <= 4
    assert_rows(restored_df.select("driver_id", "completed_laps"), [("d1", 1)])
