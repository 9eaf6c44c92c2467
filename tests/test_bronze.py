"""Tests for bronze ingestion: lossless round trips, the three landing layouts, and loads that must fail."""

from __future__ import annotations

import math
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from pitlake.errors import BatchIdError, SchemaMismatchError
from pitlake.plans import bronze, steps
from pitlake.racing import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, SPRINTS
from pitlake.sources import delivery
from pitlake.sources.landing import Landing
from pitlake.sources.spec import Format
from pitlake.storage.scratch import materialize
from pitlake.streaming.loads import stream_bronze_results
from tests.archives import INVALID_JSON_LINES, at, read_table, result, write_archive
from tests.support import assert_rows, write_landing_files, collect_tuples

HEADER = "circuitId,url,circuitName,lat,long,locality,country\n"


def delivered_rows(data_dir, source):
    rows = read_table(data_dir, f"raw_{source.name}")
    if source.format is Format.CSV:
        return [
            {name: None if value == "" else value for name, value in row.items()}
            for row in rows
        ]
    return rows


def assert_source_files_exist(bronze_df):
    for (uri,) in collect_tuples(bronze_df.select("source_file").distinct()):
        assert Path(unquote(urlparse(uri).path)).is_file()


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (bronze.bronze_races, RACES.source),
        (bronze.bronze_constructors, CONSTRUCTORS.source),
        (bronze.bronze_drivers, DRIVERS.source),
        (bronze.bronze_results, RESULTS.source),
        (bronze.bronze_sprints, SPRINTS.source),
        (steps.trace_constructors, CONSTRUCTORS.source),
    ],
)
def test_snapshot_round_trip_preserves_rows(spark, data_dir, query, source):
    bronze_df = query(spark, data_dir)
    assert bronze_df.columns == [*source.columns, "ingestion_timestamp", "source_file"]
    assert_rows(
        bronze_df.select(*source.columns),
        [row.values() for row in delivered_rows(data_dir, source)],
    )
    load_times = collect_tuples(bronze_df.select("ingestion_timestamp").distinct())
    assert len(load_times) <= 1 and (None,) not in load_times
    assert_source_files_exist(bronze_df)


def test_round_trip_preserves_extreme_values(spark, tmp_path):
    extreme_rows = [
        result("\x00\u2028", points=points, round=-(2**63))
        for points in (math.nan, -math.inf, 1e-45, 0.1)
    ]
    dated_rows = [
        {**row, "date": day}
        for row, day in zip(
            extreme_rows, (date.min, date(1582, 10, 10), date.max, None)
        )
    ]
    races = [
        {"raceName": "\r" + "x" * 50_000, "date": row["date"], "batch_id": "\n"}
        for row in dated_rows
    ]
    data_dir = write_archive(
        tmp_path, raw_results=dated_rows, raw_sprints=extreme_rows, raw_races=races
    )
    queries = {
        bronze.bronze_results: RESULTS,
        bronze.bronze_sprints: SPRINTS,
        bronze.bronze_races: RACES,
    }
    for query, spec in queries.items():
        expected = [row.values() for row in delivered_rows(data_dir, spec.source)]
        assert_rows(query(spark, data_dir).select(*spec.source.columns), expected)


def test_streaming_round_trip_preserves_rows_across_restart(spark, data_dir):
    bronze_df = stream_bronze_results(spark, data_dir)
    expected = delivered_rows(data_dir, RESULTS.source)
    assert_rows(
        bronze_df.select(*RESULTS.source.columns), [row.values() for row in expected]
    )
    assert bronze_df.select("ingestion_timestamp").dropna().distinct().count() >= (
        3 if expected else 0
    )
    assert_source_files_exist(bronze_df)


def test_ingestion_timestamp_matches_latest_batch_run(spark, data_dir):
    runs = sorted(read_table(data_dir, "batch_runs"), key=lambda run: run["run_id"])
    last_run_at = {run["batch_id"]: run["run_at"] for run in runs}
    bronze_df = bronze.bronze_circuits(spark, data_dir)
    expected = [
        (*row.values(), last_run_at[row["batch_id"]])
        for row in delivered_rows(data_dir, CIRCUITS.source)
    ]
    assert_rows(
        bronze_df.select(*CIRCUITS.source.columns, "ingestion_timestamp"), expected
    )
    assert_source_files_exist(bronze_df)


def test_rerun_overwrites_only_its_own_batch(spark, warehouse, tmp_path):
    def load(batch_id, day):
        table = bronze.load_batches(
            landing, warehouse, CIRCUITS.source, batch_id, at(day)
        )
        return table.read().select("circuitId", "batch_id", "ingestion_timestamp")

    files = {
        "01/circuits.csv": HEADER + "a,,,,,,\na,,,,,,",
        "1/circuits/x.csv": HEADER + "b,,,,,,",
    }
    landing = write_landing_files(spark, tmp_path, files)
    load("01", 1)
    assert_rows(
        load("1", 2), [("a", "01", at(1)), ("a", "01", at(1)), ("b", "1", at(2))]
    )
    write_landing_files(spark, tmp_path, {"01/circuits.csv": HEADER + "c,,,,,,"})
    assert_rows(load("01", 3), [("c", "01", at(3)), ("b", "1", at(2))])
    write_landing_files(spark, tmp_path, {"01/circuits.csv": HEADER})
    assert_rows(load("01", 4), [("b", "1", at(2))])
    landing = Landing(spark, str(tmp_path / "nothing delivered"))
    assert_rows(load("1", 5), [("b", "1", at(2))])


@pytest.mark.parametrize("batch_id", ["", None, ["b1", ""]])
def test_rejects_empty_batch_id(spark, warehouse, tmp_path, batch_id):
    with pytest.raises(BatchIdError):
        bronze.load_batches(
            Landing(spark, str(tmp_path)), warehouse, CIRCUITS.source, batch_id
        )
    assert warehouse.names() == []


def test_prevents_path_traversal_via_batch_id(spark, tmp_path):
    landing = write_landing_files(spark, tmp_path, {"b1/circuits.csv": HEADER})
    (tmp_path / "circuits.csv").write_text(HEADER + "outside,,,,,,")
    assert landing.read(CIRCUITS.source, ["..", "b1/../.."]).isEmpty()


@pytest.mark.parametrize(
    ("source", "text"),
    [(RESULTS.source, '{"grid":1}'), (SPRINTS.source, '[\n{"grid":1}\n]')],
)
def test_derives_batch_id_and_file_name_from_path(spark, tmp_path, source, text):
    batch_files = [("b [1]+%41", "é 1+%20.json"), ("b2", "x.json"), ("b3", "y.json")]
    landing = write_landing_files(
        spark,
        tmp_path,
        {f"{batch}/{source.name}/{name}": text for batch, name in batch_files},
    )
    for batch_ids, count in (
        (None, 3),
        (["b [1]+%41"], 1),
        (["b [1]+%41", "b2", "absent"], 2),
    ):
        assert_rows(
            landing.read(source, batch_ids).select("batch_id", "file_name"),
            batch_files[:count],
        )


def test_loads_snapshots_without_batch_id(spark, warehouse, tmp_path):
    files = {
        "races.csv": "ROUND,season,extra,circuitId,date,raceName,url\r\n7,2024,x,007,2024-03-01,gp,\r\n",
        "sprints/one.json": '{\n"grid": 3\n}',
    }
    landing = write_landing_files(spark, tmp_path, files)
    races = bronze.load_snapshot(landing, warehouse, RACES.source).read()
    assert_rows(
        races.select(*RACES.source.columns),
        [(2024, 7, None, "gp", date(2024, 3, 1), "007", None)],
    )
    sprints = bronze.load_snapshot(landing, warehouse, SPRINTS.source).read()
    assert_rows(
        sprints.select("grid", "batch_id", "file_name"), [(3, None, "one.json")]
    )


# The second payload in each case is intentionally malformed.
@pytest.mark.parametrize(
    ("source", "path", "sound", "broken"),
    [
        (RESULTS.source, "results/a.json", '{"grid":1}', '{"grid":1}\n{"grid":"2"}'),
        (RESULTS.source, "results/a.json", '{"grid":1}', '{"grid":1}\n{"grid":'),
        (RESULTS.source, "results/a.json", '{"grid":1}', '{"date":"2026-02-30"}'),
        *(
            (RESULTS.source, "results/a.json", '{"grid":1}', line)
            for line in INVALID_JSON_LINES
        ),
        (
            CONSTRUCTORS.source,
            "constructors.json",
            "{}",
            '{"constructorId":"a"}{"constructorId":"b"}',
        ),
        (
            CIRCUITS.source,
            "b1/circuits.csv",
            HEADER + "a,,,,,,",
            HEADER + 'a,,,,,,"open\nb,,,,,,\nc,,,,,,\n',
        ),
        (
            CIRCUITS.source,
            "b1/circuits.csv",
            HEADER + "a,,,,,,",
            HEADER + 'a,,,,,,"open\nb,,,,,,"again\nc,,,,,,\n',
        ),
        (DRIVERS.source, "drivers.json", "{}", '{"name":"flat"}'),
        (SPRINTS.source, "sprints/a.json", "[{}]", '{"grid":1}\n{"grid":2}'),
        (SPRINTS.source, "sprints/a.json", "[{}]", '[{"laps":1.5}]'),
        (
            CIRCUITS.source,
            "b1/circuits.csv",
            HEADER + "a,,,,,,",
            HEADER.replace("lat,long", "long,lat") + "a,,,1,2,,",
        ),
        (
            CIRCUITS.source,
            "b1/circuits.csv",
            HEADER + "a,,,,,,",
            HEADER + "a,,,n/a,2,,",
        ),
    ],
)
def test_malformed_record_fails_load_and_leaves_table_unchanged(
    spark, warehouse, tmp_path, source, path, sound, broken
):
    rows_before = collect_tuples(
        bronze.load_snapshot(
            write_landing_files(spark, tmp_path, {path: sound}), warehouse, source
        ).read()
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|malformed or mistyped"):
        bronze.load_snapshot(
            write_landing_files(spark, tmp_path, {path: broken}), warehouse, source
        )
    assert len(rows_before) == 1
    assert_rows(warehouse.read("bronze", source.name), rows_before)


def test_missing_source_or_column_raises(spark, tmp_path):
    landing = write_landing_files(
        spark, tmp_path, {"races.csv": "season,round\n2024,1"}
    )
    with pytest.raises(SchemaMismatchError, match="url, raceName, date, circuitId"):
        landing.read(RACES.source)
    with pytest.raises(FileNotFoundError, match="drivers"):
        landing.read(DRIVERS.source)


@pytest.mark.parametrize(
    "source", [RESULTS.source, SPRINTS.source], ids=lambda source: source.name
)
def test_ignores_byte_order_mark(spark, tmp_path, source):
    landing = write_landing_files(
        spark,
        tmp_path,
        {f"{source.name}/a.json": '\N{BYTE ORDER MARK}{"grid":1,"status":1.10}'},
    )
    assert_rows(landing.read(source).select("grid", "status"), [(1, "1.10")])


def test_splits_skewed_partition_of_identical_rows_into_bounded_documents(
    spark, tmp_path
):
    df = materialize(spark.range(1000).selectExpr("1 AS grid", "'b1' AS batch_id"))
    delivery.write_json_documents(
        df, str(tmp_path / "out"), ["batch_id"], records_per_document=100
    )
    record_counts = [
        path.read_text().count("grid") for path in (tmp_path / "out").glob("*/part-*")
    ]
    assert sum(record_counts) == 1000 and max(record_counts) <= 150
