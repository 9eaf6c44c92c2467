"""Test that large micro-batches are merged in a single join and use splittable files."""

from __future__ import annotations

import pyarrow.parquet as pq

from pitlake.racing import RACE_SCORES
from pitlake.storage.sizing import sized_for
from pitlake.streaming.loads import merge_micro_batch
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows, collect_tuples


def test_matched_keys_are_shuffled_once_per_join_side(
    large, archive, warehouse, monkeypatch
):
    table = warehouse.table("silver", "counted", "season")
    raw_df = archive.raw(RACE_SCORES.source)
    shuffle_counts = []
    merge_micro_batch(raw_df, table, RACE_SCORES)
    expected = collect_tuples(table.read())
    original_write = table._write

    def spy_write(df, **options):
        shuffle_counts.append(count_shuffled_rows(df, "points"))
        return original_write(df, **options)

    monkeypatch.setattr(table, "_write", spy_write)
    merge_micro_batch(raw_df.filter("batch_id = 'b1'"), table, RACE_SCORES)
    assert shuffle_counts == [1000]
    assert_rows(table.read(), expected)


def test_large_task_writes_multiple_row_groups(large, tmp_path):
    df = large.range(1_500_000, numPartitions=1).selectExpr("xxhash64(id) AS noise")
    with sized_for(df):
        df.write.parquet(str(tmp_path / "rows"))
    (path,) = (tmp_path / "rows").glob("part-*")
    assert pq.read_metadata(path).num_row_groups >= 3
