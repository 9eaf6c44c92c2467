"""Shared test helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitlake.sources.landing import Landing
from tests.archives import read_table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each archive table registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) + 0.0 if isinstance(value, float) else None for value in row]
    )


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(expected)
        )
    return got == expected


def assert_rows(
    got: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    got, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (got, expected)
    )
    for got_row, expected_row in zip(got, expected):
        rows_match = len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {got_row}, expected {expected_row}; {len(got)} rows against {len(expected)}"
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` over the archive."""
    got = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    assert (
        got.column_names == expected.column_names
    ), f"{got.column_names} against {expected.column_names}"
    for field, expected_field in zip(got.schema, expected.schema):
        assert (
            pa.types.is_timestamp(field.type) or field.type == expected_field.type
        ), f"{field} against {expected_field}"
    assert_rows(collect_tuples(got), collect_tuples(expected))


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def write_landing_files(
    spark: SparkSession, base_dir: Path, files: dict[str, str]
) -> Landing:
    """Write ``files``, a mapping of relative path to content, under ``base_dir/landing``."""
    for relative_path, text in files.items():
        path = base_dir / "landing" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return Landing(spark, str(base_dir / "landing"))


def expected_current_results(data_dir: str, table: str = "raw_results") -> list[dict]:
    """Deduplicate raw results in plain Python: keep the latest row per non-null key, breaking ties by greatest values."""
    rows = read_table(data_dir, table)
    rows.sort(
        key=lambda row: (
            row["batch_id"],
            [(value is not None, value) for value in row.values()],
        )
    )
    latest_by_key = {
        (row["season"], row["round"], row["constructorId"], row["driverId"]): row
        for row in rows
    }
    return [row for key, row in latest_by_key.items() if None not in key]
