"""Test that redelivering and reloading a large batch avoids a full shuffle."""

from __future__ import annotations

import gzip
import json

import pytest

from pitlake.operators.merge import MergeMetrics, upsert_into_table, upsert
from pitlake.sources.delivery import write_json_documents
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows, collect_tuples


def make_wide_rows(df, text, key="id", batch="2", run="1"):
    padding = (f"id + {i} AS value_{i}" for i in range(3))
    return df.selectExpr(
        f"{key} AS key",
        f"{batch} AS batch",
        f"{run} AS run",
        f"'{text}' AS text",
        *padding,
    )


def test_reloaded_batch_avoids_full_shuffle(large, warehouse, monkeypatch):
    table = warehouse.table("silver", "numbers")
    shuffle_counts = []
    table.overwrite(
        make_wide_rows(
            large.range(500), "old", batch="if(id = 0, 3, 2)", run="if(id = 1, 0, 1)"
        )
    )
    original_write = table._write

    def spy_write(df, **options):
        shuffle_counts.append(count_shuffled_rows(df, "text"))
        return original_write(df, **options)

    monkeypatch.setattr(table, "_write", spy_write)
    upsert_into_table(
        table,
        make_wide_rows(large.range(501), "new", run="2"),
        ["key"],
        ["batch"],
        ["run"],
    )
    assert max(shuffle_counts) <= 4
    expected = [
        (0, "old", 1),
        (1, "new", 0),
        *((i, "new", 1) for i in range(2, 500)),
        (500, "new", 2),
    ]
    assert_rows(table.read().select("key", "text", "run"), expected)


@pytest.mark.parametrize(
    ("guard", "keep", "blocks"),
    [(["batch"], ["run"], 4), (["batch"], ["run"], 1), ([], [], 4)],
)
def test_upsert_handles_false_positives_nulls_and_target_duplicates(
    large, warehouse, monkeypatch, guard, keep, blocks
):
    monkeypatch.setattr("pitlake.operators.prefilter._MAX_BLOCKS", blocks)
    table = warehouse.table("silver", "numbers")
    metrics = MergeMetrics()
    key_expr = "CASE WHEN id < 2 THEN NULL WHEN id = 2 THEN 501 ELSE id END"
    run_expr = "if(id % 50 = 0, 1, NULL)"
    table.overwrite(
        make_wide_rows(
            large.range(1000), "old", key_expr, "nullif(int(id % 20), 0)", run_expr
        )
    )
    source_df = make_wide_rows(
        large.range(100, 1100), "new", batch="if(id % 97 = 0, NULL, 18)", run="2"
    )
    expected = collect_tuples(upsert(table.read(), source_df, ["key"], guard, keep))
    upsert_into_table(table, source_df, ["key"], guard, keep, tally=metrics)
    assert_rows(table.read(), expected)
    num_updated = sum(row[3] == "new" for row in expected) - 100
    assert metrics == MergeMetrics(
        inserted=100, updated=num_updated, skipped_older=901 - num_updated
    )


@pytest.mark.parametrize(
    ("folder", "are_neighbours"), [("id DIV 40", True), ("id % 10", False)]
)
def test_documents_hold_contiguous_rows_unless_partitions_interleave(
    large, tmp_path, folder, are_neighbours
):
    large.range(400, numPartitions=1).selectExpr(
        "id", f"{folder} AS box"
    ).write.parquet(str(tmp_path / "rows"))
    write_json_documents(
        large.read.parquet(str(tmp_path / "rows")),
        str(tmp_path / "landed"),
        ["box"],
        20,
    )
    payloads = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "landed").rglob("part-*")
    ]
    documents = [
        [record["id"] for record in json.loads(payload)] for payload in payloads
    ]
    assert len(documents) == 20 and sorted(
        record_id for ids in documents for record_id in ids
    ) == list(range(400))
    assert all(max(ids) - min(ids) < 20 for ids in documents) == are_neighbours
