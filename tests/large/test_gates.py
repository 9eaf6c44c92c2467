"""Test that quality checks on large batches run in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from pitlake.quality.gates import publish_passing_batches
from pitlake.racing import DRIVERS, RESULTS
from tests.support import assert_rows


def test_quality_gate_writes_use_small_input_splits(
    large, archive, warehouse, monkeypatch
):
    split_sizes = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        split_sizes.add(large.conf.get("spark.sql.files.maxPartitionBytes"))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    report = publish_passing_batches(
        archive.read(RESULTS.source), archive.raw(DRIVERS.source), warehouse
    )
    assert split_sizes == {"8m"}
    assert_rows(
        report.read().select("batch_id", "repeated_key_rows", "published"),
        [("b1", 1, True), ("b2", 0, False)],
    )
