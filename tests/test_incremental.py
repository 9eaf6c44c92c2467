"""Tests for replayed, out-of-order, concurrent, interrupted and rolled-back incremental loads."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from pitlake.errors import BatchIdError, SchemaMismatchError
from pitlake.operators.lineage import AUDIT, LINEAGE
from pitlake.plans.bronze import load_batches
from pitlake.plans.catch_up import catch_up
from pitlake.plans.gold import fact_table, refresh_gold
from pitlake.plans.history import state_as_of, rollback_batch
from pitlake.plans.incremental import (
    backfill,
    build_current_fact,
    load_and_merge,
    refresh_seasons,
    run_batches,
    season_totals,
)
from pitlake.plans.refresh import refresh_all_layers
from pitlake.plans.silver import merge_batches, merge_runs
from pitlake.quality.gates import publish_passing_batches
from pitlake.racing import CIRCUITS, DRIVERS, FACT_TABLE, KEYED_TABLES, RESULTS
from pitlake.session import changed_settings
from pitlake.sources.archive import Archive, Run
from pitlake.storage.warehouse import Warehouse
from tests.archives import at, read_table, result, write_archive
from tests.support import assert_rows, write_landing_files, collect_tuples

KEYED_RESULTS = RESULTS.keyed()


def assert_same_tables(warehouse, other):
    assert warehouse.names() == other.names()
    for layer, name in warehouse.names():
        assert_rows(
            *(
                side.read(layer, name).drop(*LINEAGE, *AUDIT)
                for side in (warehouse, other)
            )
        )


def results_archive(spark, archive_dir, rows):
    return Archive(spark, write_archive(archive_dir, raw_results=rows))


def test_replayed_batch_does_not_overwrite_newer_records(spark, tmp_path, warehouse):
    source_rows = [
        ("2025-01", "alpha", "alpha RING", 1.5),
        ("2025-01", "alpha", "alpha RING", 1.5),
        ("2025-01", "beta", "beta park", 3.0),
        ("2025-01", None, "ghost", 0.0),
        ("2025-02", "alpha", "alpha ring two", None),
        ("2025-02", "gamma", "gamma loop", 5.0),
    ]
    rows = [
        dict(zip(("batch_id", "circuitId", "circuitName", "lat"), row))
        for row in source_rows
    ]
    archive = Archive(spark, write_archive(tmp_path / "archive", raw_circuits=rows))
    for day, batch_id in enumerate(["2025-01", "2025-02", "2025-01"], start=1):
        table = load_and_merge(archive, warehouse, CIRCUITS, batch_id, at(day))
    assert warehouse.read("bronze", "circuits").count() == 6
    assert_rows(
        table.read().select(
            "circuit_id", "circuit_name", "latitude", "batch_id", *AUDIT
        ),
        [
            ("alpha", "Alpha Ring Two", None, "2025-02", at(1), at(2)),
            ("beta", "Beta Park", 3.0, "2025-01", at(1), at(3)),
            ("gamma", "Gamma Loop", 5.0, "2025-02", at(2), at(2)),
        ],
    )


def test_out_of_order_batches_match_full_refresh(spark, awkward_dir, warehouse):
    archive = Archive(spark, awkward_dir)
    expected_warehouse = Warehouse.temporary(spark)
    batch_ids = archive.batch_ids(spec.source for spec in KEYED_TABLES)
    for selected_ids in (batch_ids[3:], batch_ids[:3], batch_ids[1]):
        run_batches(archive, warehouse, selected_ids)
    refresh_all_layers(archive, expected_warehouse, KEYED_TABLES)
    assert len(warehouse.names()) == 17
    assert_same_tables(warehouse, expected_warehouse)
    latest_state_df = state_as_of(archive.raw(RESULTS.source), RESULTS, batch_ids[-1])
    assert_rows(
        warehouse.read("silver", "results").select(*latest_state_df.columns),
        latest_state_df,
    )


def test_run_batches_rejects_empty_batch_id_before_writing(spark, small_dir, warehouse):
    with pytest.raises(BatchIdError):
        run_batches(Archive(spark, small_dir), warehouse, "")
    assert warehouse.names() == []


def test_merge_rejects_target_that_allows_duplicate_keys(spark, tmp_path, warehouse):
    archive = results_archive(
        spark, tmp_path / "archive", [result("a", "b1"), result("a", "b2")]
    )
    refresh_all_layers(archive, warehouse, [RESULTS])
    with pytest.raises(SchemaMismatchError, match="keyed"):
        run_batches(archive, warehouse, "b2", [RESULTS])
    assert warehouse.read("silver", "results").count() == 2
    refresh_all_layers(archive, warehouse, [KEYED_RESULTS])
    run_batches(archive, warehouse, "b2", [KEYED_RESULTS])
    assert_rows(season_totals(warehouse, RESULTS, ["b2"]), [(2024, 2, 1, 1, 1, 0.0, 0)])


def test_unaffected_season_partitions_are_not_rewritten(spark, tmp_path, warehouse):
    rows = [result("a", "b1", season=2023), result("a", "b1")]
    rows += [result("a", "b2", points=1), result(None, "b2", season=2023)]
    archive = results_archive(spark, tmp_path / "archive", rows)

    def list_partition_files(season):
        tables = (warehouse.table("silver", "results"), fact_table(warehouse))
        return [
            sorted(table.read(partitions=[season]).inputFiles()) for table in tables
        ]

    run_batches(archive, warehouse, "b1", [KEYED_RESULTS])
    files_before = list_partition_files(2023)
    run_batches(archive, warehouse, "b2", [KEYED_RESULTS])
    assert_rows(
        warehouse.read("gold", FACT_TABLE).select("season", "points"),
        [(2023, None), (2024, 1.0)],
    )
    bronze_by_session = {"RACE": archive.raw(RESULTS.source)}
    assert refresh_seasons(bronze_by_session, fact_table(warehouse), "b2") == [2024]
    assert_rows(
        warehouse.read("gold", FACT_TABLE), build_current_fact(bronze_by_session)
    )
    assert list_partition_files(2023) == files_before


def test_rerun_recovers_from_failed_merge(spark, tmp_path, warehouse):
    archive = results_archive(
        spark,
        tmp_path / "archive",
        [result("a", "b1", laps=1), result("a", "b2", laps=2)],
    )
    run_batches(archive, warehouse, "b1", [KEYED_RESULTS])
    bronze_df = load_batches(archive, warehouse, RESULTS.source, "b2").read()
    with pytest.raises(Exception, match="executor lost"):
        failing_df = bronze_df.selectExpr(
            "* EXCEPT (status)",
            "if(laps = 2, raise_error('executor lost'), status) AS status",
        )
        merge_batches(failing_df, warehouse, RESULTS, "b2")
    assert_rows(warehouse.read("silver", "results").select("completed_laps"), [(1,)])
    run_batches(archive, warehouse, "b2", [KEYED_RESULTS])
    assert_rows(warehouse.read("gold", FACT_TABLE).select("completed_laps"), [(2,)])


def test_failed_initial_merge_does_not_create_table(spark, tmp_path, warehouse):
    bronze_df = results_archive(
        spark, tmp_path / "archive", [result("a", "b1", laps=2)]
    ).read(RESULTS.source)
    failing_df = bronze_df.selectExpr(
        "* EXCEPT (status)",
        "if(laps = 2, raise_error('executor lost'), status) AS status",
    )
    with pytest.raises(Exception, match="executor lost"):
        merge_batches(failing_df, warehouse, RESULTS, "b1")
    refresh_gold(warehouse)
    assert (
        not warehouse.table("silver", "results").exists()
        and not fact_table(warehouse).exists()
    )


def test_merges_runs_in_order_and_cleans_up_scratch_files(spark, tmp_path, warehouse):
    rows = [
        result("a", "b1", laps=1),
        result("b", "b1", laps=5),
        result("a", "b2", laps=2),
    ]
    archive = results_archive(spark, tmp_path / "archive", rows)
    scratch_dir = tmp_path / "scratch"
    runs = [
        Run(day, batch_id, at(day))
        for day, batch_id in enumerate(["b1", "", "b2", "no rows", "b1"], start=1)
    ]
    with changed_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with changed_settings(spark, {"spark.checkpoint.dir": str(scratch_dir)}):
            table = merge_runs(archive, warehouse, RESULTS, runs, ahead=1)
    assert_rows(
        table.read().select("driver_id", "completed_laps", *AUDIT),
        [("a", 2, at(1), at(3)), ("b", 5, at(1), at(5))],
    )
    assert not any(scratch_dir.iterdir())


def test_prefetch_failure_does_not_block_earlier_runs(spark, tmp_path, warehouse):
    class FailingArchive(Archive):
        def read(self, *args):
            status_expr = "if(laps = 3, raise_error('executor lost'), status) AS status"
            return super().read(*args).selectExpr("* EXCEPT (status)", status_expr)

    days = range(1, 5)
    data_dir = write_archive(
        tmp_path / "archive",
        raw_results=[result("a", f"b{day}", laps=day) for day in days],
    )
    with pytest.raises(Exception, match="executor lost"):
        merge_runs(
            FailingArchive(spark, data_dir),
            warehouse,
            RESULTS,
            [Run(day, f"b{day}", at(day)) for day in days],
        )
    assert_rows(warehouse.read("silver", "results").select("completed_laps"), [(2,)])


def test_catch_up_loads_only_batches_with_unprocessed_files(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_catch_up(files):
        return catch_up(
            write_landing_files(spark, tmp_path, files), warehouse, [DRIVERS]
        ).drop("dataset")

    initial_files = {
        "b1/drivers/a.json": '{"driverId":"a"}',
        "b2/drivers.json": '{"driverId":"a"}',
        "b0/drivers/_SUCCESS": "",
    }
    assert_rows(run_catch_up(initial_files), [("b1", "new", 1, 0), ("b2", "new", 1, 1)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("pitlake.plans.incremental.merge_batches", lambda *_: 1 / 0)
        run_catch_up({"b1/drivers/b.json": '{"driverId":"b"}'})
    # Intentionally corrupt an already loaded file to verify that it is not read again.
    assert_rows(
        run_catch_up({"b2/drivers.json": "{"}),
        [("b1", "reloaded", 2, 1), ("b2", "skipped", 1, 1)],
    )


def test_gold_picks_up_silver_changes_from_interrupted_run(spark, tmp_path, warehouse):
    rows = [result("a", f"b{i}", season=2020 + i) for i in (1, 2, 3)]
    archive = results_archive(spark, tmp_path / "archive", rows)
    run_batches(archive, warehouse, "b1", [KEYED_RESULTS])
    load_and_merge(archive, warehouse, KEYED_RESULTS, "b2")
    run_batches(archive, warehouse, "b3", [KEYED_RESULTS])
    assert_rows(
        warehouse.read("gold", FACT_TABLE).select("season"), [(2021,), (2022,), (2023,)]
    )


def test_readers_see_only_complete_batches_during_backfill(spark, small_dir, warehouse):
    archive = Archive(spark, small_dir)
    raw_rows = read_table(small_dir, "raw_results")
    batch_sizes = Counter(row["batch_id"] for row in raw_rows)
    batch_keys = [
        (row["batch_id"], tuple(row[name] for name in RESULTS.source.key))
        for row in raw_rows
    ]
    bronze = warehouse.table("bronze", "results")
    silver = warehouse.table("silver", "results")

    def assert_complete_batches(table, version=None):
        if table is bronze:
            counts = (
                table.read(state=table.version(version)).groupBy("batch_id").count()
            )
            assert dict(collect_tuples(counts)).items() <= batch_sizes.items()
            return
        silver_rows = collect_tuples(
            table.read(state=table.version(version)).select("batch_id", *RESULTS.key)
        )
        merged_batch_ids = {row[0] for row in silver_rows}
        expected_keys = {
            key
            for batch_id, key in batch_keys
            if batch_id in merged_batch_ids and None not in key
        }
        assert_rows([row[1:] for row in silver_rows], expected_keys)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            backfill, archive, warehouse, RESULTS, list(batch_sizes), 3
        )
        while not future.done():
            for table in (bronze, silver):
                if table.exists():
                    assert_complete_batches(table)
        future.result()
    assert bronze.version().number == len(batch_sizes)
    for table in (bronze, silver):
        for version in range(1, table.version().number + 1):
            assert_complete_batches(table, version)


@pytest.mark.parametrize(
    "spec", [KEYED_RESULTS, DRIVERS.keyed()], ids=lambda spec: spec.name
)
def test_rollback_fully_reverts_batch_and_is_idempotent(
    spark, awkward_dir, warehouse, spec
):
    archive = Archive(spark, awkward_dir)
    expected_warehouse = Warehouse.temporary(spark)
    *other_batch_ids, bad_batch_id = archive.batch_ids([spec.source])
    run_batches(archive, warehouse, [*other_batch_ids, bad_batch_id], [spec])
    run_batches(archive, expected_warehouse, other_batch_ids, [spec])
    assert not rollback_batch(warehouse, spec, bad_batch_id).isEmpty()
    refresh_gold(warehouse)
    assert_same_tables(warehouse, expected_warehouse)
    versions = [warehouse.table(*name).version() for name in warehouse.names()]
    assert rollback_batch(warehouse, spec, bad_batch_id).isEmpty()
    assert [warehouse.table(*name).version() for name in warehouse.names()] == versions


def test_failed_table_blocks_only_downstream_tables(spark, tmp_path, warehouse):
    files = {
        "b1/circuits.csv": "circuitId,url,circuitName,lat,long,locality,country\nc,,ring,,,,",
        "races.csv": "season,round,url,raceName,date,circuitId\n2024,1,,gp,2024-03-01,c",
        "constructors.json": '{"constructorId":"t","nationality":"british"}',
        # Intentionally truncated.
        "drivers.json": '{"driverId":',
        "results/a.json": '{"season":2024,"round":1,"constructorId":"t","driverId":"d"}',
        "sprints/a.json": "[]",
    }
    with pytest.raises(Exception, match="drivers.json"):
        refresh_all_layers(write_landing_files(spark, tmp_path, files), warehouse)
    assert len(warehouse.names()) == 14
    assert not any("drivers" in name for _, name in warehouse.names())
    assert_rows(
        warehouse.read("gold", "dim_constructors"), [("t", None, "British", "Europe")]
    )
    refresh_all_layers(
        write_landing_files(spark, tmp_path, {"drivers.json": '{"driverId":"d"}'}),
        warehouse,
    )
    assert_rows(
        warehouse.row_counts().groupBy("row_count").count(), [(0, 2), (1, 14), (45, 1)]
    )


def test_quarantined_batch_is_released_after_passing_quality_checks(
    spark, tmp_path, warehouse
):
    def publish(dir_name, rows):
        archive = results_archive(spark, tmp_path / dir_name, rows)
        report = publish_passing_batches(
            archive.read(RESULTS.source), archive.raw(DRIVERS.source), warehouse
        )
        return dict(collect_tuples(report.read().select("batch_id", "published")))

    batch_at_threshold = [
        result(None, "b1"),
        *(result(f"d{i}", "b1") for i in range(49)),
    ]
    assert publish(
        "first", [*batch_at_threshold, result(None, "b2"), result("x", "b2")]
    ) == {"b1": True, "b2": False}
    assert (
        warehouse.read("bronze", "results_held").count(),
        warehouse.read("silver", "results").count(),
    ) == (2, 49)
    assert publish("fixed", [result("y", "b2"), result("x", "b2")]) == {
        "b1": True,
        "b2": True,
    }
    assert (
        warehouse.read("bronze", "results_held").count(),
        warehouse.read("silver", "results").count(),
    ) == (0, 51)
