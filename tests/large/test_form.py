"""Test that recent form on large inputs needs one shuffle for drivers and one for constructors."""

from __future__ import annotations

from pitlake.analytics.outcomes import with_recent_form
from pitlake.session import changed_settings
from tests.large.support import LARGE_INPUT_CONF, count_shuffled_rows
from tests.support import assert_rows, collect_tuples


def test_recent_form_matches_default_plan_for_normal_and_skewed_keys(
    spark, monkeypatch
):
    entries_df = spark.range(1000).selectExpr(
        "int(2020 + id % 2) AS season",
        "id DIV 50 * 5000 AS round",
        "string(if(id % 10 = 0, -1, id % 19)) AS constructor_id",
        "string(if(id % 11 = 0, -1, id % 23)) AS driver_id",
        "float(nullif(id % 7, 3)) AS points",
    )
    expected = collect_tuples(with_recent_form(entries_df))
    monkeypatch.setattr("pitlake.operators.sequences.ROWS_PER_WINDOW", 80)
    with changed_settings(spark, LARGE_INPUT_CONF):
        form_df = with_recent_form(entries_df)
        assert count_shuffled_rows(form_df, "season") < 2000
        assert_rows(form_df, expected)
