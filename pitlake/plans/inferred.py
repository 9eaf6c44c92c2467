"""Bronze CSV ingestion with schema inference: column names come from headers, and types are inferred from all values.

Spark's built-in inference applies the first file's header to every file, which would misalign the values of files
with different or reordered columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_and,
    count,
    explode,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
)

from pitlake.errors import PitlakeError
from pitlake.functions.records import csv_fields
from pitlake.functions.text import split_non_blank_lines
from pitlake.functions.values import compatible_type_mask, parse_value, narrowest_type
from pitlake.operators.columns import quoted, union_tagged
from pitlake.operators.lineage import LINEAGE, resolve_run_timestamp
from pitlake.racing import CIRCUITS, RACES
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.sources.inventory import list_files, restore_files, read_files
from pitlake.sources.spec import Format, Source
from pitlake.storage.scratch import intermediates, save_with_metrics, scratch_folder
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse

MAX_COLUMNS = 2000
_PROFILE_SCHEMA = "column_name: string, stored_type: string, filled_values: bigint, max_number: double, max_text: string"


def load_inferred_csv(
    folder: str, warehouse: Warehouse, table_name: str, run_at: datetime | None = None
) -> Table:
    """Overwrite the bronze table ``table_name`` with all CSV files under ``folder``, read as one record per line.

    Columns are matched by lowercased header name. Unnamed, duplicate and extra fields are ignored; empty or missing
    fields are null. Each column gets the narrowest type that fits all its values. The ingestion timestamp and relative
    file path are appended last, prefixed with underscores if their names collide with a header. Data that is
    incompatible with an existing table's schema, or is not UTF-8, is rejected.
    """
    spark = warehouse.spark
    listing_df = list_files(spark, folder).select(
        "file_path", lit(Format.CSV.name).alias("format")
    )
    chunks_df = read_files(listing_df, folder).select(
        "file_path", split_non_blank_lines("content").alias("lines")
    )
    chunks_df = chunks_df.withColumn(
        "header", transform(csv_fields(get("lines", 0)), lambda field: lower(field))
    )
    with intermediates(spark) as save:
        chunks_df, (unreadable_path,) = save_with_metrics(
            chunks_df, "min(if(lines IS NULL, file_path, NULL))", save=save
        )
        if unreadable_path:
            raise PitlakeError(f"{unreadable_path} is not UTF-8 text")
        names = _header_names(chunks_df)
        lines_df = chunks_df.select(
            "file_path",
            "header",
            explode(F.slice("lines", 2, size("lines"))).alias("line"),
        )
        records_df = lines_df.withColumn("fields", csv_fields(F.col("line")))
        raw_df = records_df.select(
            "file_path",
            *(_get_field(column).alias(f"text_{i}") for i, column in enumerate(names)),
        )
        raw_cols = [F.col(column) for column in raw_df.columns[1:]]
        types = (
            raw_df.agg(
                *(
                    narrowest_type(bit_and(compatible_type_mask(col)))
                    for col in raw_cols
                )
            ).first()
            if names
            else ()
        )
        typed_df = raw_df.select(
            *map(parse_value, raw_cols, types),
            lit(resolve_run_timestamp(run_at)),
            "file_path",
        )
        table = warehouse.table("bronze", table_name)
        table.overwrite(
            typed_df.toDF(
                *names, *(_make_unique_name(column, names) for column in LINEAGE)
            )
        )
    return table


def _header_names(chunks_df: DataFrame) -> list[str]:
    """Return the distinct column names, ordered by their earliest position in any header."""
    positions_df = chunks_df.select(posexplode("header").alias("place", "name")).filter(
        "name != ''"
    )
    min_positions = (
        positions_df.groupBy("name").min("place").limit(MAX_COLUMNS + 1).collect()
    )
    if len(min_positions) > MAX_COLUMNS:
        raise PitlakeError(
            f"the headers name over {MAX_COLUMNS} columns; do the files have headers?"
        )
    return [name for name, _ in sorted(min_positions, key=lambda row: row[::-1])]


def _get_field(name: str) -> Column:
    return get("fields", (array_position("header", name) - 1).cast("int"))


def _make_unique_name(name: str, existing_names: list[str]) -> str:
    return (
        _make_unique_name(f"_{name}", existing_names)
        if name in existing_names
        else name
    )


def profile_files(df: DataFrame) -> DataFrame:
    """Return the data type, row count, non-null count and maximum for each file and column of an inferred table."""
    *data_columns, _, (source_file_column, _) = df.dtypes
    profile_exprs = (
        struct(
            lit(name),
            lit(dtype),
            count(quoted(name)),
            F.max(quoted(name)) if dtype in ("int", "bigint", "double") else lit(None),
            F.max(quoted(name)) if dtype == "string" else lit(None),
        ).cast(f"struct<{_PROFILE_SCHEMA}>")
        for name, dtype in data_columns
    )
    file_stats_df = df.groupBy(F.col(source_file_column).alias("file_path")).agg(
        count("*").alias("stored_rows"),
        array(*profile_exprs)
        .cast(f"array<struct<{_PROFILE_SCHEMA}>>")
        .alias("columns"),
    )
    return file_stats_df.select("file_path", "stored_rows", inline("columns")).select(
        "file_path",
        "column_name",
        "stored_type",
        "stored_rows",
        "filled_values",
        "max_number",
        "max_text",
    )


def bronze_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the circuits and races landing files with inferred schemas, and profile the resulting tables."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def load_and_profile(source: Source) -> DataFrame:
        folder = scratch_folder(spark, "landing")
        restore_files(archive.landed_files(source), folder, keep_times=False)
        return profile_files(load_inferred_csv(folder, warehouse, source.name).read())

    with JobPool(spark) as jobs:
        profile_jobs = {
            spec.name: jobs.submit(load_and_profile, spec.source)
            for spec in (CIRCUITS, RACES)
        }
    return union_tagged(
        {name: job.result() for name, job in profile_jobs.items()}, "dataset"
    )
