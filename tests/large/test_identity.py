"""Test that master ID mapping on large inputs shuffles only results whose driver ID changes."""

from __future__ import annotations

from pitlake.plans.identity import _with_master_ids
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_results_with_unchanged_id_are_not_shuffled(large):
    results_df = large.range(500).selectExpr(
        "string(nullif(id, 9)) AS driver_id", "id AS laps"
    )
    master_ids_df = large.range(500).selectExpr(
        "string(id) AS driver_id", "string(if(id < 3, 0, id)) AS master_id"
    )
    mapped_df = _with_master_ids(results_df, master_ids_df)
    assert count_shuffled_rows(mapped_df, "laps") == 2
    assert_rows(mapped_df, results_df.join(master_ids_df, "driver_id"))
