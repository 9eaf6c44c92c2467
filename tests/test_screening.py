"""Tests for landing file validation, using Python's CSV and JSON parsers as the reference."""

from __future__ import annotations

import csv
import json
import re
from collections import defaultdict
from datetime import date

import pytest

from pitlake.errors import PitlakeError, SchemaMismatchError
from pitlake.plans import inferred
from pitlake.plans.incremental import load_and_merge, screened_batch_run
from pitlake.racing import CIRCUITS, CONSTRUCTORS, DRIVERS, RESULTS, SPRINTS
from pitlake.sources import drift, inventory, screening
from pitlake.sources.archive import Archive
from tests.archives import at, read_table
from tests.support import assert_rows, write_landing_files, collect_tuples

MALFORMED = object()
INTEGER_BITS = {
    "season": 32,
    "grid": 32,
    "laps": 32,
    "number": 32,
    "position": 32,
    "round": 64,
}


def landed(data_dir, *datasets):
    return [
        file
        for file in read_table(data_dir, "landing_files")
        if file["dataset"] in datasets
    ]


def get_numbered_lines(file):
    return [
        (line_no, line)
        for line_no, line in enumerate(re.split("\r?\n", file["content"]), 1)
        if line.strip(" ")
    ]


def parse_csv_rows(file):
    return [next(csv.reader([line])) for _, line in get_numbered_lines(file)]


class FloatLiteral(float):
    """A float that preserves its original text representation."""

    def __init__(self, text):
        self.text = text


def parse(text):
    try:
        return json.loads(text, parse_constant=int, parse_float=FloatLiteral)
    except ValueError:
        return MALFORMED


def is_day(value):
    try:
        return date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        return False


def is_decimal(text):
    return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)


def fits_signed_int(value, bits):
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def has_valid_numeric_fields(record):
    integers_valid = all(
        record.get(name) is None or fits_signed_int(record[name], bits)
        for name, bits in INTEGER_BITS.items()
    )
    return integers_valid and type(record.get("points")) in (
        int,
        FloatLiteral,
        type(None),
    )


def outcome(line):
    record = parse(line)
    if not isinstance(record, dict):
        return "malformed"
    return (
        "loaded"
        if has_valid_numeric_fields(record)
        and (record.get("date") is None or is_day(record["date"]))
        else "mistyped"
    )


def as_text(value):
    if isinstance(value, FloatLiteral):
        return value.text
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def cast_record(record, fields):
    converters = {
        "string": as_text,
        "float": lambda value: None if value is None else float(value),
    }
    return [
        converters.get(dtype, lambda value: value)(record.get(name))
        for name, dtype in fields.items()
    ]


def infer_narrowest_type(values):
    def is_integer(text, bits):
        return re.fullmatch(r"[+-]?\d+", text) and fits_signed_int(int(text), bits)

    type_checks = {
        "int": lambda text: is_integer(text, 32),
        "bigint": lambda text: is_integer(text, 64),
        "double": is_decimal,
        "date": is_day,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (
            dtype
            for dtype, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


def test_csv_types_are_inferred_per_file(spark, data_dir):
    expected = []
    for file in landed(data_dir, "circuits", "races"):
        header, *rows = parse_csv_rows(file) or [[]]
        for index, name in enumerate(header):
            values = [row[index] for row in rows if index < len(row) and row[index]]
            expected.append(
                (
                    file["file_path"],
                    index + 1,
                    name,
                    infer_narrowest_type(values),
                    len(values),
                )
            )
    assert_rows(drift.csv_scan_inferred(spark, data_dir), expected)


def test_inferred_schema_merges_columns_and_widens_types_across_files(spark, data_dir):
    expected = []
    for dataset in ("circuits", "races"):
        records, column_names = {}, set()
        for file in landed(data_dir, dataset):
            header, *rows = parse_csv_rows(file) or [[]]
            header = [name.lower() for name in header]
            column_names |= set(header) - {""}
            records[file["file_path"]] = [
                dict(reversed(list(zip(header, row)))) for row in rows
            ]
        for name in column_names:
            values = {
                path: [row[name] for row in rows if row.get(name)]
                for path, rows in records.items()
                if rows
            }
            dtype = infer_narrowest_type(
                [value for file_values in values.values() for value in file_values]
            )
            for path, file_values in values.items():
                max_number = (
                    max(map(float, file_values), default=None)
                    if dtype in ("int", "bigint", "double")
                    else None
                )
                max_text = max(file_values, default=None) if dtype == "string" else None
                expected.append(
                    (
                        dataset,
                        path,
                        name,
                        dtype,
                        len(records[path]),
                        len(file_values),
                        max_number,
                        max_text,
                    )
                )
    assert_rows(inferred.bronze_inferred_load(spark, data_dir), expected)


def test_inferred_load_aligns_columns_by_name_and_enforces_schema(
    spark, tmp_path, warehouse
):
    def load(files):
        return inferred.load_inferred_csv(
            write_landing_files(spark, tmp_path, files).root, warehouse, "stops", at(1)
        ).read()

    bronze_df = load(
        {
            "a.csv": "Lap,a.`b,source_file\n1,true,x",
            "deep/_b.csv": "\nday,LAP,lap\n2024-03-01,3000000000,z",
        }
    )
    assert bronze_df.columns == [
        "day",
        "lap",
        "a.`b",
        "source_file",
        "ingestion_timestamp",
        "_source_file",
    ]
    expected = [
        (None, 1, True, "x", at(1), "a.csv"),
        (date(2024, 3, 1), 3 * 10**9, None, None, at(1), "deep/_b.csv"),
    ]
    with pytest.raises(SchemaMismatchError, match="lap is string"):
        load({"c.csv": "lap\nlast"})
    assert_rows(warehouse.read("bronze", "stops"), expected)


def test_csv_files_require_declared_header(spark, data_dir):
    expected = []
    for file in landed(data_dir, "circuits"):
        header, *rows = parse_csv_rows(file) or [[]]
        if [name.lower() for name in header] == [
            name.lower() for name in CIRCUITS.source.fields
        ]:
            for row in rows:
                raw_values = (row + [""] * 7)[:7]
                values = [text or None for text in raw_values]
                values[3:5] = [
                    float(text) if is_decimal(text) else None
                    for text in raw_values[3:5]
                ]
                expected.append((file["file_path"], file["batch_id"], *values))
    assert_rows(screening.csv_scan_declared(spark, data_dir), expected)


def test_results_file_loads_only_if_all_lines_are_valid(spark, data_dir):
    expected = []
    for file in landed(data_dir, "results"):
        lines = get_numbered_lines(file)
        invalid = [line_no for line_no, line in lines if outcome(line) != "loaded"]
        loaded_count = 0 if invalid else len(lines)
        expected.append(
            (
                file["file_path"],
                len(lines),
                len(invalid),
                min(invalid, default=None),
                not invalid,
                loaded_count,
            )
        )
    assert_rows(screening.strict_scan(spark, data_dir), expected)


def test_invalid_lines_are_quarantined_without_affecting_valid_lines(spark, data_dir):
    output_fields = {
        name: RESULTS.source.fields[name]
        for name in ("season", "round", "driverId", "points")
    }
    expected = [
        (file["file_path"], line_no, outcome(line))
        + (
            (*cast_record(parse(line), output_fields), None)
            if outcome(line) == "loaded"
            else (None, None, None, None, line)
        )
        for file in landed(data_dir, "results")
        for line_no, line in get_numbered_lines(file)
    ]
    assert_rows(screening.bad_record_quarantine(spark, data_dir), expected)


def test_flat_json_lines_follow_declared_schema(spark, data_dir):
    expected = []
    for file in landed(data_dir, "constructors"):
        records = [parse(line) for _, line in get_numbered_lines(file)]
        if all(isinstance(record, dict) for record in records):
            expected += [
                (file["file_path"], *cast_record(record, CONSTRUCTORS.source.fields))
                for record in records
            ]
    assert_rows(screening.json_scan_ddl(spark, data_dir), expected)


def test_nested_name_must_be_json_object(spark, data_dir):
    expected = []
    for file in landed(data_dir, "drivers"):
        records = [parse(line) for _, line in get_numbered_lines(file)]
        if all(
            isinstance(record, dict) and isinstance(record.get("name"), dict | None)
            for record in records
        ):
            for record in records:
                name = record.get("name") or {}
                values = [
                    record.get("driverId"),
                    name.get("givenName"),
                    name.get("familyName"),
                ]
                values += [record.get("dateOfBirth"), record.get("nationality")]
                expected.append((file["file_path"], *map(as_text, values)))
    assert_rows(screening.json_scan_nested(spark, data_dir), expected)


def test_multiline_json_loads_only_if_all_records_are_valid(spark, data_dir):
    expected = []
    for file in landed(data_dir, "sprints"):
        document = parse(file["content"])
        records = document if isinstance(document, list) else [document]
        if all(
            isinstance(record, dict) and has_valid_numeric_fields(record)
            for record in records
        ):
            expected += [
                (file["file_path"], *cast_record(record, SPRINTS.source.fields))
                for record in records
            ]
    assert_rows(screening.json_scan_multiline(spark, data_dir), expected)


def test_schema_drift_report_counts_field_name_mismatches(spark, data_dir):
    def detect_drift(record, declared, prefix=""):
        yield from (
            (prefix + name, "missing") for name in declared if name not in record
        )
        for name in record.keys() - declared:
            yield prefix + name, (
                "wrong_case"
                if name.lower() in map(str.lower, declared)
                else "undeclared"
            )

    affected_paths = defaultdict(list)
    for source in (CONSTRUCTORS.source, DRIVERS.source, RESULTS.source):
        for file in landed(data_dir, source.name):
            values = (parse(line) for _, line in get_numbered_lines(file))
            for record in (value for value in values if isinstance(value, dict)):
                mismatches = set(detect_drift(record, source.fields))
                if source is DRIVERS.source and isinstance(record.get("name"), dict):
                    mismatches |= set(
                        detect_drift(
                            record["name"], ["givenName", "familyName"], "name."
                        )
                    )
                for mismatch in mismatches:
                    affected_paths[file["batch_id"], source.name, *mismatch].append(
                        file["file_path"]
                    )
    expected = [
        (*key, len(paths), len(set(paths))) for key, paths in affected_paths.items()
    ]
    assert_rows(drift.schema_drift_report(spark, data_dir), expected)


def test_rejected_files_are_recorded_with_reason(spark, awkward_dir, warehouse, caplog):
    result = screening.screen_files(
        Archive(spark, awkward_dir).landed_files(CIRCUITS.source), CIRCUITS.source
    )
    report_df = screening.report_rejected_files(
        result.refused, warehouse, CIRCUITS.source
    ).read()
    assert_rows(
        report_df.groupBy("reason").count(),
        [("no header", 2), ("the header is not the declared one", 2)],
    )
    assert "4 circuits files refused" in caplog.text


def test_screened_batch_run_loads_exactly_the_valid_files(spark, data_dir):
    files = [
        [line for _, line in get_numbered_lines(file)]
        for file in landed(data_dir, "results")
    ]
    valid_files = [
        lines for lines in files if all(outcome(line) == "loaded" for line in lines)
    ]
    keys = [
        tuple(parse(line).get(name) for name in RESULTS.source.key)
        for lines in valid_files
        for line in lines
    ]
    counts = {
        row[:2]: row[2] for row in collect_tuples(screened_batch_run(spark, data_dir))
    }
    assert len(counts) == 17 + 6
    assert counts["bronze", "results_refused_files"] == len(files) - len(valid_files)
    assert counts["bronze", "results"] == len(keys)
    assert counts["silver", "results"] == len({key for key in keys if None not in key})
    assert (
        counts["gold", "fact_session_results"]
        == counts["silver", "results"] + counts["silver", "sprints"]
    )


def test_restored_files_round_trip_unchanged(spark, awkward_dir, tmp_path):
    archived_df = (
        Archive(spark, awkward_dir).landed_files().filter("file_path != 'top.json'")
    )
    root = str(tmp_path / "landing [é] 100%")
    inventory.restore_files(archived_df, root)
    columns = ("file_path", "batch_id", "dataset", "content")
    assert_rows(
        inventory.read_landed_files(spark, root).select(*columns),
        collect_tuples(archived_df.select(*columns)),
    )


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    traversal_df = spark.createDataFrame(
        [("../escaped", "x", at(0))], ["file_path", "content", "modified_at"]
    )
    with pytest.raises(Exception, match="leads out of the landing root"):
        inventory.restore_files(traversal_df, str(tmp_path / "landing"))
    assert not (tmp_path / "escaped").exists()


@pytest.mark.parametrize(
    "source", [DRIVERS.source, SPRINTS.source], ids=lambda source: source.name
)
def test_numeric_literal_in_string_field_is_preserved_verbatim(spark, source):
    literals = [
        "1.10",
        "1e2",
        "12345678901234567890.5",
        "-0",
        '[1.50,{"a":"2.50","b":2E-1}]',
    ]
    template = (
        '{"url":"\\" 1.0,","points": 1.50,"driverId":%s ,"name":{"givenName":%s}}'
    )
    files = [(literal, "b1", template % (literal, literal)) for literal in literals]
    records_df = screening.screen_files(
        spark.createDataFrame(files, ["file_path", "batch_id", "content"]), source
    ).records
    extra_column = "name.givenName" if source is DRIVERS.source else "points"
    expected = [
        ('" 1.0,', literal, literal if source is DRIVERS.source else 1.5)
        for literal in literals
    ]
    assert_rows(records_df.select("url", "driverId", extra_column), expected)


def test_chunked_validation_rejects_entire_invalid_file(spark, tmp_path):
    drivers_json = "".join(f'{{"driverId":"d{i}"}}\r\n' for i in range(2000))
    circuits_csv = (
        "\n \n"
        + ",".join(CIRCUITS.source.fields)
        + "".join(f"\nc{i},,,1.5,,," for i in range(2000))
    )
    # Two files are intentionally invalid: one is truncated and one is Latin-1 encoded.
    files = {
        "b1/drivers/sound.json": drivers_json,
        "b1/drivers/cut.json": drivers_json + "{",
        "b1/circuits/a.csv": circuits_csv,
    }
    root = write_landing_files(spark, tmp_path, files).root
    (tmp_path / "landing/b1/drivers/latin.json").write_bytes(
        (drivers_json + '{"driverId":"citroën"}').encode("latin-1")
    )
    chunks_df = inventory.read_landed_files(
        spark, root, None, [DRIVERS.source, CIRCUITS.source], piece_characters=1000
    )
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 1100
    drivers_result = screening.screen_files(
        chunks_df.filter("dataset = 'drivers'"), DRIVERS.source
    )
    assert_rows(
        drivers_result.records.groupBy("file_path").count(),
        [("b1/drivers/sound.json", 2000)],
    )
    assert dict(collect_tuples(drivers_result.refused.drop("batch_id"))) == {
        "b1/drivers/cut.json": "a line is malformed or mistyped",
        "b1/drivers/latin.json": "the file is not UTF-8 text",
    }
    circuits_df = screening.screen_files(
        chunks_df.filter("dataset = 'circuits'"), CIRCUITS.source
    ).records
    assert_rows(
        circuits_df.select("circuitId", "lat"), [(f"c{i}", 1.5) for i in range(2000)]
    )


def test_fully_rejected_batch_preserves_existing_data(spark, tmp_path, warehouse):
    def create_feed(text):
        root = write_landing_files(spark, tmp_path, {"b1/drivers/a.json": text}).root
        return screening.ScreenedFeed(
            inventory.read_landed_files(spark, root), warehouse
        )

    # The second payload is intentionally truncated.
    for text in ('{"driverId":"a"}', '{"driverId":'):
        load_and_merge(create_feed(text), warehouse, DRIVERS, "b1")
        assert_rows(warehouse.read("bronze", "drivers").select("driverId"), [("a",)])
    assert warehouse.read("bronze", "drivers_refused_files").count() == 1
    with pytest.raises(PitlakeError, match="every file"):
        create_feed("{").read(DRIVERS.source)


def test_nested_directories_are_listed_in_batches_across_tasks(spark, tmp_path):
    paths = [
        f"b1/results/day {day}/hour/{i}.json" for day in range(12) for i in range(5)
    ]
    listing_df = inventory.list_files(
        spark,
        write_landing_files(spark, tmp_path, dict.fromkeys(paths, "")).root,
        entries_per_batch=2,
    )
    assert_rows(listing_df.select("file_path"), zip(paths))
    assert listing_df.select("_metadata.file_path").distinct().count() >= min(
        spark.sparkContext.defaultParallelism, 2
    )


def test_restore_files_fails_if_modification_times_cannot_be_preserved(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(inventory.files, "qualified", lambda _, path: path)
    with pytest.raises(PitlakeError, match="modification times"):
        inventory.restore_files(
            Archive(spark, awkward_dir).landed_files(), "hdfs://store/landing"
        )
