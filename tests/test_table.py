"""Tests for table storage: atomic writes, schema enforcement, versioning and concurrent writers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from pitlake.errors import PartitionError, SchemaMismatchError
from pitlake.storage import files
from pitlake.storage.derived import refresh_derived
from pitlake.storage.scratch import (
    LatestCheckpoint,
    materialize,
    materialized,
    scratch_folder,
)
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse
from tests.support import assert_rows

FAILING_EXPR = "if(n = 2, int(raise_error('disk on fire')), n) AS n"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "part string, n int")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a [table]"), "part")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_leaves_table_unchanged(table, rows):
    table.overwrite(rows(("a", 9)))
    failing_df = rows(("a", 1), ("a", 2), ("a", 3)).selectExpr("part", FAILING_EXPR)
    write_operations = (
        table.overwrite,
        table.append,
        lambda df: table.replace_partitions(df, ["a"]),
        lambda df: table.rewrite(df.union),
    )
    for write in write_operations:
        with pytest.raises(Exception, match="disk on fire"):
            write(failing_df)
        assert_rows(table.read(), [("a", 9)])
    assert table.version().number == 1


def test_replacing_or_dropping_partitions_preserves_other_partitions(table, rows):
    table.overwrite(rows(("01", 1), ("1", 2), (None, 3), ("x/y %2F*", 4)))
    unchanged_files = set(table.read(partitions=["1"]).inputFiles())
    table.replace_partitions(rows(("01", 5)), ["01", None])
    assert_rows(table.read(), [("01", 5), ("1", 2), ("x/y %2F*", 4)])
    table.drop_partitions(["x/y %2F*"])
    assert table.partitions() == {"01", "1"}
    assert unchanged_files and unchanged_files <= set(table.read().inputFiles())


@pytest.mark.parametrize("named", [["a"], []])
def test_rejects_rows_outside_target_partitions(table, rows, named):
    table.overwrite(rows(("a", 1), ("b", 2)))
    with pytest.raises(PartitionError):
        table.replace_partitions(rows(("a", 3), ("b", 4)), named)
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_append_rejects_mismatched_partition_column(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    with pytest.raises(PartitionError):
        Table(spark, table.path, "n").append(rows(("b", 2)))


def test_append_resolves_columns_by_name_and_widens_numeric_types(spark, table):
    table.overwrite(
        spark.sql(
            "SELECT 'a' part, 1L n, named_struct('x', 1, 'y', 2) pair, 'note' remark"
        )
    )
    table.append(
        spark.sql("SELECT named_struct('Y', 4, 'X', int(NULL)) PAIR, 3 N, 'b' Part")
    )
    assert (
        table.read().schema.simpleString()
        == "struct<part:string,n:bigint,pair:struct<x:int,y:int>,remark:string>"
    )
    assert_rows(
        table.read(),
        [("a", 1, {"x": 1, "y": 2}, "note"), ("b", 3, {"x": None, "y": 4}, None)],
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("1 n, 1 extra, 1 more", "unknown column extra; unknown column more"),
        ("1L n", "column n is bigint, not int"),
        ("'x' pair", "column pair is string, not struct<x:int>"),
        ("named_struct('z', 1) pair", "unknown column pair.z"),
        ("1 n, 2 N", "ambiguous column n"),
    ],
)
def test_schema_mismatch_error_names_invalid_columns(spark, table, columns, message):
    table.overwrite(spark.sql("SELECT 'a' part, 1 n, named_struct('x', 1) pair"))
    with pytest.raises(SchemaMismatchError, match=message):
        table.overwrite(spark.sql(f"SELECT 'a' part, {columns}"))
    assert table.version().number == 1


def test_read_snapshot_is_isolated_from_later_overwrite(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    snapshot_df = table.read()
    table.overwrite(spark.sql("SELECT 'b' part, 'text' n"), replace_schema=True)
    assert_rows(table.read(), [("b", "text")])
    assert_rows(snapshot_df, [("a", 1)])


def test_concurrent_appends_preserve_all_rows(spark, table, rows):
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda n: Table(spark, table.path, "part").append(rows(("a", n))),
                range(8),
            )
        )
    assert_rows(table.read(), [("a", n) for n in range(8)])


def test_rewrite_retries_on_write_conflict(spark, table, rows):
    table.overwrite(rows(("a", 1), ("b", 2)))
    concurrent_appends = [rows(("b", 4)), rows(("a", 3))]

    def multiply_with_concurrent_append(existing_df):
        Table(spark, table.path, "part").append(concurrent_appends.pop())
        return existing_df.selectExpr("part", "n * 10 AS n")

    table.rewrite(multiply_with_concurrent_append, ["a"])
    assert_rows(table.read(), [("a", 10), ("a", 30), ("b", 2), ("b", 4)])


def test_write_text_if_absent_succeeds_for_exactly_one_concurrent_writer(
    spark, tmp_path
):
    with ThreadPoolExecutor(8) as pool:
        succeeded = list(
            pool.map(
                lambda n: files.write_text_if_absent(
                    spark, str(tmp_path / "name"), str(n)
                ),
                range(16),
            )
        )
    assert succeeded.count(True) == 1
    assert [path.read_text() for path in tmp_path.iterdir()] == [
        str(succeeded.index(True))
    ]


def test_derived_table_recomputes_only_changed_partitions(spark, table, rows, tmp_path):
    totals_table = Table(spark, str(tmp_path / "totals"), "part")
    recomputed_partitions = []

    def sum_by_partition(inputs):
        recomputed_partitions.append({row.part for row in inputs["numbers"].collect()})
        return inputs["numbers"].groupBy("part").agg({"n": "sum"}).toDF("part", "total")

    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    refresh_derived(totals_table, {"numbers": table}, sum_by_partition)
    table.append(rows(("a", 10)))
    table.drop_partitions(["c"])
    for _ in range(2):
        refresh_derived(totals_table, {"numbers": table}, sum_by_partition)
    assert recomputed_partitions == [{"a", "b", "c"}, {"a"}]
    assert_rows(totals_table.read(), [("a", 11), ("b", 2)])


def test_stale_refresh_does_not_overwrite_newer_refresh(spark, table, rows, tmp_path):
    def refresh(build):
        refresh_derived(
            Table(spark, str(tmp_path / "copy"), "part"), {"numbers": table}, build
        )

    def build_with_concurrent_refresh(inputs):
        if table.version().number == 1:
            table.overwrite(rows(("a", 2)))
            refresh(lambda updated_inputs: updated_inputs["numbers"])
        return inputs["numbers"]

    table.overwrite(rows(("a", 1)))
    refresh(build_with_concurrent_refresh)
    assert_rows(Table(spark, str(tmp_path / "copy")).read(), [("a", 2)])


def test_writer_deletes_only_its_own_superseded_data_files(spark, table, rows):
    Table(spark, table.path, "part").overwrite(rows(("a", 0)))
    table.overwrite(rows(("a", 1), ("b", 2)))
    for n in (3, 4):
        table.replace_partitions(rows(("a", n)), ["a"])
    write_dirs = [
        table.version(version).folders[-1].partition("/")[0] for version in (1, 2, 3, 4)
    ]
    table.free_superseded(spared_states=1)
    assert files.list_names(spark, f"{table.path}/data") == sorted(
        set(write_dirs) - {write_dirs[2]}
    )
    assert_rows(table.read(), [("a", 4), ("b", 2)])


def test_catalog_exposes_only_current_rows_to_other_sessions(spark, tmp_path, rows):
    warehouse = Warehouse.at(spark, str(tmp_path / "it's [here]")).in_catalog(
        "raw", "clean", "gold"
    )
    table = warehouse.table("gold", "numbers", "part")
    reader_session = spark.newSession()
    edge_case_rows = [("01", 1), ("1", 2), (None, 3), ("x/y %2F*+,}='é", 4)]
    table.create(rows().schema)
    assert reader_session.table("gold.numbers").isEmpty()
    table.overwrite(rows(*edge_case_rows))
    assert_rows(reader_session.table("gold.numbers"), edge_case_rows)
    table.replace_partitions(rows(("01", 5)), ["01", "1"])
    with pytest.raises(Exception, match="disk on fire"):
        table.overwrite(rows(("a", 1), ("a", 2)).selectExpr("part", FAILING_EXPR))
    assert_rows(
        reader_session.sql("SELECT * FROM gold.numbers"),
        [("01", 5), *edge_case_rows[2:]],
    )
    warehouse.table("gold", "numbers").overwrite(
        spark.sql("SELECT 'text' AS `a b`"), replace_schema=True
    )
    assert_rows(reader_session.sql("SELECT `a b` FROM gold.numbers"), [("text",)])


def test_warehouses_have_isolated_namespaces(spark, tmp_path, rows):
    warehouse_a, warehouse_b = (
        Warehouse.at(spark, str(tmp_path / name)) for name in "ab"
    )
    for n, warehouse in enumerate((warehouse_a, warehouse_b)):
        warehouse.table("gold", "numbers").overwrite(rows(("a", n), ("{b}", n)))
    query = "WITH own AS (SELECT * FROM GOLD_numbers) SELECT n FROM own WHERE part IN (:part, '{c}') ORDER BY n;"
    results = [
        warehouse.sql(query, part="{b}") for warehouse in (warehouse_a, warehouse_b)
    ]
    assert [result.collect() for result in results] == [[(0,)], [(1,)]]
    assert not spark.catalog.tableExists("gold_numbers")
    warehouse_a.in_catalog("a_bronze", "a_silver", "a_gold")
    warehouse_b.in_catalog("b_bronze", "b_silver", "b_gold")
    assert [spark.table(f"{name}_gold.numbers").first().n for name in "ab"] == [0, 1]


def test_intermediate_results_are_materialized_in_shared_checkpoint_dir(spark, rows):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    materialized_df = materialize(rows(("a", 1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_file_path(materialized_df).is_relative_to(urlparse(checkpoint_dir).path)
    with materialized(materialized_df) as temp_df:
        assert_rows(temp_df, [("a", 1)])
    assert (
        get_file_path(materialized_df).exists() and not get_file_path(temp_df).exists()
    )
    checkpoint = LatestCheckpoint()
    previous_df = checkpoint.save(materialized_df)
    assert (
        get_file_path(checkpoint.save(previous_df)).exists()
        and not get_file_path(previous_df).exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")
