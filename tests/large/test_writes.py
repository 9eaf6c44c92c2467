"""Test that large tables are written as compressed files by tasks of bounded size."""

from __future__ import annotations

import pytest

from pitlake.plans.incremental import run_batches
from pitlake.racing import RESULTS
from pitlake.session import changed_settings


@pytest.mark.parametrize(("split", "least_tasks"), [("1g", 2), ("2m", 5)])
def test_partitioned_write_caps_split_size_and_restores_conf(
    large, warehouse, tmp_path, split, least_tasks
):
    noise_df = large.range(1_500_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS noise", "1 AS part"
    )
    noise_df.write.option("parquet.block.size", 1 << 20).parquet(str(tmp_path / "rows"))
    table = warehouse.table("bronze", "noise", "part")
    with changed_settings(
        large,
        {
            "spark.sql.files.maxPartitionBytes": split,
            "spark.sql.files.minPartitionNum": "1",
        },
    ):
        table.overwrite(large.read.parquet(str(tmp_path / "rows")))
        assert large.conf.get("spark.sql.files.maxPartitionBytes") == split
    assert (
        len(table.read().inputFiles()) >= least_tasks
        and table.read().count() == 1_500_000
    )


@pytest.mark.parametrize(
    ("chosen", "suffix"),
    [({}, "zstd"), ({"spark.sql.parquet.compression.codec": "gzip"}, "gz")],
)
def test_batch_run_uses_zstd_for_all_layers_unless_codec_is_configured(
    large, archive, warehouse, chosen, suffix
):
    with changed_settings(large, chosen):
        run_batches(archive, warehouse, "b1", [RESULTS.keyed()])
    table_dfs = [warehouse.read(layer, name) for layer, name in warehouse.names()]
    session_dfs = [df for df in table_dfs if "points" in df.columns]
    assert [df.count() for df in session_dfs] == [501, 500, 500]
    assert all(
        path.endswith(f".{suffix}.parquet")
        for df in session_dfs
        for path in df.inputFiles()
    )
