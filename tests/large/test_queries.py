"""Test that end-to-end queries return correct results with little shuffling under large-input plans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from pitlake.catalog import discover_queries
from pitlake.expected import expected_sql
from tests.large.support import count_shuffled_rows
from tests.support import assert_matches_sql

QUERY_NAMES = [
    "concurrent_batch_loads",
    "fact_session_results",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_each_write_shuffles_few_rows(large, archive, monkeypatch, name):
    query = discover_queries()[name]
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        if "points" in writer._df.columns:
            shuffle_counts.append(count_shuffled_rows(writer._df, "points"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert_matches_sql(query(large, archive.root), expected_sql(query), archive.root)
    assert max(shuffle_counts) < 50
