"""Test that consecutive-run detection on a large table splits only skewed groups into blocks."""

from __future__ import annotations

from pitlake.operators.sequences import Ordering
from pitlake.session import changed_settings
from tests.large.support import LARGE_INPUT_CONF, count_shuffled_rows
from tests.support import assert_rows, collect_tuples


def test_sparse_sort_key_does_not_create_one_partial_run_per_row(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "if(id % 20 = 0, -1, id % 31) AS who", "id AS day", "id DIV 700 % 2 AS team"
    )
    ordering = Ordering(["who"], ["day"], ["day DIV 10"])
    expected = collect_tuples(ordering.runs(df, "team"))
    monkeypatch.setattr("pitlake.operators.sequences.ROWS_PER_WINDOW", 80)
    with changed_settings(spark, LARGE_INPUT_CONF):
        runs_df = ordering.runs(df, "team")
        assert count_shuffled_rows(runs_df, "length") < 500
        assert_rows(runs_df, expected)
