"""Test that building a Bloom filter shuffles only key hashes."""

from __future__ import annotations

from pitlake.operators.prefilter import KeyBloomFilter
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_each_block_is_built_by_one_task(large):
    df = large.range(1500).selectExpr("id % 1000 AS key")
    bloom_filter = KeyBloomFilter.of(df, ["key"], min_rows=2)
    assert count_shuffled_rows(bloom_filter.blocks, "_block") == 0
    unique_df, duplicates_df = bloom_filter.split(df, ["key"])
    assert_rows(unique_df, [(i,) for i in range(500, 1000)])
    assert_rows(duplicates_df, [(i,) for i in range(500)] * 2)
