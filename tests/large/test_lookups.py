"""Test that a large input is shuffled only once when joined to multiple lookup tables."""

from __future__ import annotations

from pitlake.operators.joins import enrich, enrich_all
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_enrich_all_shuffles_once_with_null_and_duplicate_keys(large):
    df = large.range(300).selectExpr(
        "id", "nullif(id % 3, 0) AS a", "nullif(id % 5, 0) AS b"
    )
    lookup_a_df = large.range(4).selectExpr("id % 2 AS a", "id AS x")
    lookup_b_df = large.range(3).selectExpr("id AS b", "-id AS y")
    enriched_df = enrich_all(df, {"a": lookup_a_df, "b": lookup_b_df})
    assert count_shuffled_rows(enriched_df, "id") == 300
    assert_rows(
        enriched_df,
        enrich(enrich(df, lookup_a_df, "a"), lookup_b_df, "b").select(
            "id", "a", "b", "x", "y"
        ),
    )
