"""Test that a large upsert joins only keys present in both source and target."""

from __future__ import annotations

from pitlake.operators.merge import MergeMetrics, upsert_into_table
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_unmatched_rows_are_not_shuffled(large, warehouse, monkeypatch):
    table = warehouse.table("silver", "numbers", "part")
    metrics = MergeMetrics()
    shuffle_counts = []
    table.overwrite(
        large.range(500).selectExpr(
            "id", "int(id % 2) AS part", "2 AS batch", "'old' AS text", "1 AS run"
        )
    )
    source_df = large.range(490, 1000).selectExpr(
        "id",
        "int(id % 2) AS part",
        "if(id < 494, 1, 3) AS batch",
        "'new' AS text",
        "2 AS run",
    )
    original_write = table._write

    def spy_write(df, **options):
        shuffle_counts.append(count_shuffled_rows(df, "text"))
        return original_write(df, **options)

    monkeypatch.setattr(table, "_write", spy_write)
    upsert_into_table(
        table, source_df, ["id", "part"], ["batch"], ["run"], tally=metrics
    )
    assert (
        metrics == MergeMetrics(inserted=500, updated=6, skipped_older=4)
        and max(shuffle_counts) <= 20
    )
    expected = [
        (i, "old" if i < 494 else "new", 1 if i < 500 else 2) for i in range(1000)
    ]
    assert_rows(table.read().select("id", "text", "run"), expected)
