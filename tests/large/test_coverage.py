"""Test that dimension coverage is computed without shuffling the full fact table."""

from __future__ import annotations

from pitlake.plans.named import dimension_coverage
from pitlake.racing import FACT_TABLE
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_fact_rows_are_aggregated_before_join(large):
    keys = (
        "2024 AS season",
        "id % 2 AS round",
        "string(id % 4) AS driver_id",
        "string(id % 5) AS constructor_id",
    )
    tables = {
        f"dim_{name}": large.range(1).selectExpr(*keys)
        for name in ("races", "drivers", "constructors")
    }
    tables[FACT_TABLE] = large.range(2000).selectExpr(
        *keys, "'RACE' AS session_type", "0.5F AS points"
    )
    for name, df in tables.items():
        df.createGlobalTempView(name)
    coverage_df = dimension_coverage(large, "global_temp")
    for name in tables:
        large.catalog.dropGlobalTempView(name)
    assert count_shuffled_rows(coverage_df, "session_type") < 1000
    assert_rows(coverage_df, [(2024, "RACE", 2000, 1000.0, 1000, 500, 400)])
