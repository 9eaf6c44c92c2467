"""Register tables as views in the Spark catalog so they can be queried without this library.

Each view reads the table's committed Parquet directories. Sessions cache the file listing of a catalog table
but resolve a view on every query, so all sessions see a write as soon as the view has been altered.
"""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

from pitlake.operators.columns import quoted
from pitlake.storage import files
from pitlake.storage.table import Table, Version

_NAME_LOCKS: dict[str, threading.Lock] = {}


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create a schema if it does not exist. Views store no data, so its directory stays empty."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {_sql_literal(files.qualified(spark, location))}"
    )


def publish_view(schema: str, name: str, table: Table) -> None:
    """Create or update the view ``schema.name`` to read the table's latest version."""
    spark = table.spark
    view = f"{quoted(schema)}.{quoted(name)}"
    with _NAME_LOCKS.setdefault(view, threading.Lock()):
        # CREATE OR REPLACE would drop the view first, so concurrent readers could find it missing.
        command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(
            f"{command} VIEW {view} AS {_current_rows_sql(table.path, table.version())}"
        )


def _current_rows_sql(path: str, snapshot: Version) -> str:
    if not snapshot.folders:
        return (
            f"SELECT inline(CAST(array() AS array<struct<{snapshot.schema.toDDL()}>>))"
        )
    write_folders = ",".join(
        sorted({folder.partition("/")[0] for folder in snapshot.folders})
    )
    pattern = f"{files.escape_glob(path)}/data/{{{write_folders}}}"
    columns = {name: quoted(name) for name in snapshot.schema.names}
    if snapshot.partition_by is None:
        return f"SELECT {', '.join(columns.values())} FROM parquet.{quoted(pattern)}"
    # File path predicates are pushed down to the file listing, so they prune like partition filters.
    folder_expr = _percent_decode_sql(
        "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)"
    )
    value_expr = _percent_decode_sql(
        f"nullif(substring_index({folder_expr}, '=', -1), '{files.NULL_PARTITION}')"
    )
    partition_type = snapshot.schema[snapshot.partition_by].dataType.simpleString()
    columns[snapshot.partition_by] = (
        f"CAST({value_expr} AS {partition_type}) AS {quoted(snapshot.partition_by)}"
    )
    return (
        f"SELECT {', '.join(columns.values())} FROM parquet.{quoted(pattern + '/*=*')} "
        f"WHERE {folder_expr} IN ({', '.join(map(_sql_literal, snapshot.folders))})"
    )


def _percent_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
