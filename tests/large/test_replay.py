"""Test that a large replay stages its increments without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from pitlake.racing import RESULTS
from pitlake.streaming.replay import Replay
from tests.large.support import count_shuffled_rows
from tests.support import assert_rows


def test_all_rows_are_assigned_to_increments_without_shuffle(
    large, archive, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda writer, _: written_dfs.append(writer._df)
    )
    Replay(archive).scattered(RESULTS.source)
    (staged_df,) = written_dfs
    assert count_shuffled_rows(staged_df, "status") == 0
    assert_rows(staged_df.drop("increment"), archive.raw(RESULTS.source))
    assert_rows(staged_df.select("increment").distinct(), [(0,), (1,), (2,)])
