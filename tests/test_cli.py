"""End-to-end CLI tests, from an archive to a report."""

from __future__ import annotations

import pytest

from pitlake.analytics.standings import driver_standings
from pitlake.cli import main
from pitlake.expected import expected_sql
from pitlake.plans.gold import sql_season_slice
from tests.archives import read_table
from tests.support import assert_matches_sql, assert_rows, write_landing_files


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("cli") / "result")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_end_to_end_from_landing_files_to_sql_and_reports(run, small_dir, tmp_path):
    landing_root = str(tmp_path / "landing")
    warehouse_root = str(tmp_path / "warehouse")
    assert main(["deliver", small_dir, landing_root]) == 0
    assert (
        run("refresh", "--landing", landing_root, "--warehouse", warehouse_root).count()
        == 17
    )
    season_df = run(
        "sql",
        "SELECT * FROM gold_fact_session_results WHERE season = 2025",
        "--warehouse",
        warehouse_root,
    )
    assert_matches_sql(season_df, expected_sql(sql_season_slice), small_dir)
    assert_matches_sql(
        run("query", "driver_standings", warehouse_root),
        expected_sql(driver_standings),
        small_dir,
    )

    warehouse_args = ["--warehouse", str(tmp_path / "live")]
    stream_args = [
        "--landing",
        landing_root,
        "--checkpoint",
        str(tmp_path / "progress"),
        "--files-per-increment",
        "15",
    ]
    for _ in range(2):
        assert main(["stream", "results", *stream_args, *warehouse_args]) == 0
    assert run("tables", *warehouse_args).first().row_count == len(
        read_table(small_dir, "raw_results")
    )


def test_backfilled_batch_can_be_rolled_back(run, small_dir, tmp_path):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--gold",
        str(tmp_path / "published"),
    ]
    run("backfill", "results", "2025-02", "--archive", small_dir, *warehouse_args)
    assert (tmp_path / "published" / "fact_session_results").is_dir()
    assert not run("withdraw", "results", "2025-02", *warehouse_args).isEmpty()
    assert run(
        "sql", "SELECT * FROM gold_fact_session_results", *warehouse_args
    ).isEmpty()


def test_screened_batch_can_be_inspected_and_rolled_back(spark, run, tmp_path):
    # The second file is intentionally truncated.
    files = {
        "b1/drivers/a.json": '{"driverId":"a"}',
        "b1/drivers/b.json": "{",
        "b2/drivers.json": '{"driverId":"c"}',
    }
    landing_root = write_landing_files(spark, tmp_path, files).root
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    for batch_id in ("b1", "b2"):
        run("run-batch", batch_id, "--screen", landing_root, *warehouse_args)
    assert_rows(
        run(
            "sql", "SELECT file_path FROM bronze_drivers_refused_files", *warehouse_args
        ),
        [("b1/drivers/b.json",)],
    )
    assert_rows(
        run("withdraw", "drivers", "b2", *warehouse_args).select("driver_id"), [("c",)]
    )
    assert_rows(
        run("sql", "SELECT driver_id FROM gold_dim_drivers", *warehouse_args), [("a",)]
    )


def test_catch_up_and_load_csv_register_catalog_tables(spark, run, tmp_path):
    landing_root = write_landing_files(
        spark,
        tmp_path,
        {"b1/drivers.json": '{"driverId":"a"}', "stops/a.csv": "Crew,seconds\nx,2.5"},
    ).root
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schemas",
        "cli_bronze",
        "cli_silver",
        "cli_gold",
    ]
    assert_rows(
        run("catch-up", "--landing", landing_root, *warehouse_args),
        [("drivers", "b1", "new", 1, 1)],
    )
    run("load-csv", f"{landing_root}/stops", "stops", *warehouse_args)
    assert_rows(spark.table("cli_gold.dim_drivers").select("driver_id"), [("a",)])
    assert_rows(spark.table("cli_bronze.stops").select("crew", "seconds"), [("x", 2.5)])


def test_validation_error_prints_message_and_sets_exit_code(
    spark, small_dir, tmp_path, capsys
):
    assert (
        main(["run-batch", "", "--archive", small_dir, "--warehouse", str(tmp_path)])
        == 2
    )
    assert "batch id" in capsys.readouterr().err


def test_failed_load_reports_invalid_file(spark, tmp_path, capsys, caplog):
    # The grid value intentionally has the wrong type.
    landing = write_landing_files(
        spark, tmp_path, {"b1/results/culprit.json": '{"grid":"pole"}'}
    )
    assert (
        main(
            [
                "run-batch",
                "b1",
                "--landing",
                landing.root,
                "--warehouse",
                str(tmp_path / "warehouse"),
            ]
        )
        == 1
    )
    assert "culprit.json" in capsys.readouterr().err.rpartition("failed:\n")[2]
    assert "sprints has no delivery for batch b1" in caplog.text


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "The ten youngest race winners" in capsys.readouterr().out
