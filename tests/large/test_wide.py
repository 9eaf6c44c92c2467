"""Test that a large wide table joins the driver and constructor dimensions in one shuffle."""

from __future__ import annotations

from pitlake.plans.gold import join_session_dimensions
from tests.large.support import count_shuffled_rows


def test_sessions_are_shuffled_twice_for_three_dimensions(large):
    keys = (
        "2024 AS season",
        "id AS round",
        "string(id % 7) AS driver_id",
        "string(id % 5) AS constructor_id",
    )
    columns = "race_name race_date circuit_name country driver_name constructor_name nationality_region".split()
    dim_df = large.range(3).selectExpr(
        *keys, *(f"string(id) AS {column}" for column in columns)
    )
    wide_df = join_session_dimensions(
        large.range(200).selectExpr(*keys, "id * 2 AS points"), dim_df, dim_df, dim_df
    )
    assert count_shuffled_rows(wide_df, "points") == 400
