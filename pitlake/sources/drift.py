"""Detect schema drift in landed files that would not cause a load to fail."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bit_and,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    lower,
    map_keys,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from pitlake.functions.records import csv_fields, is_json_object
from pitlake.functions.text import split_non_blank_lines, split_lines
from pitlake.functions.values import compatible_type_mask, narrowest_type
from pitlake.operators.columns import union_tagged
from pitlake.racing import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS
from pitlake.sources.archive import Archive
from pitlake.sources.spec import Source, ddl


def infer_csv_columns(landed_df: DataFrame) -> DataFrame:
    """Return the name, narrowest type and populated value count of each column in each CSV file.

    Spark infers one schema per scan, which would require a job per file. This handles all files in one job.
    """
    files_df = landed_df.select(
        "file_path", split_non_blank_lines("content").alias("lines")
    )
    files_df = files_df.select(
        "file_path", "lines", csv_fields(get("lines", 0)).alias("header")
    )
    lines_df = files_df.select(
        "file_path", "header", posexplode_outer("lines").alias("index", "line")
    )
    # Keep the header as a row with null values so that header-only files still report their columns.
    lines_df = lines_df.withColumn(
        "values", when(col("index") > 0, csv_fields(col("line")))
    )
    cells_df = lines_df.select(
        "file_path",
        "values",
        posexplode_outer("header").alias("position", "column_name"),
    )
    cells_df = cells_df.withColumn(
        "types", compatible_type_mask(get("values", col("position")))
    )
    return (
        cells_df.filter("position IS NOT NULL")
        .groupBy("file_path", expr("position + 1 AS column_number"), "column_name")
        .agg(
            narrowest_type(bit_and("types")).alias("inferred_type"),
            count("types").alias("filled_values"),
        )
    )


def _field_name_findings(
    actual: Column, declared: Sequence[str], prefix: str = ""
) -> Column:
    """Compare an object's actual and declared field names, returning an array of (``field_name``, ``finding``)."""

    def build_finding(name: Column, finding: Column) -> Column:
        return struct(
            concat(lit(prefix), name).alias("field_name"), finding.alias("finding")
        )

    def classify_extra_field(name: Column) -> Column:
        is_case_mismatch = lower(name).isin([field.lower() for field in declared])
        return build_finding(
            name, when(is_case_mismatch, "wrong_case").otherwise("undeclared")
        )

    expected = array(*map(lit, declared))
    actual = coalesce(actual, expected)
    missing = transform(
        array_except(expected, actual), lambda name: build_finding(name, lit("missing"))
    )
    return concat(
        missing, transform(array_except(actual, expected), classify_extra_field)
    )


def _file_findings(landed_df: DataFrame, source: Source) -> DataFrame:
    line = col("line")
    structs = [
        field
        for field in StructType.fromDDL(ddl(source.fields))
        if isinstance(field.dataType, StructType)
    ]
    nested_names = [
        map_keys(
            from_json(line, f"`{field.name}` map<string, string>")[field.name]
        ).alias(f"names_{index}")
        for index, field in enumerate(structs)
    ]
    # Most records in a file have the same field names, so check each distinct set of names only once.
    field_sets_df = (
        landed_df.filter(col("dataset") == source.name)
        .select("batch_id", "file_path", explode(split_lines("content")).alias("line"))
        .filter(is_json_object(line))
        .groupBy(
            "batch_id",
            "file_path",
            json_object_keys(line).alias("names"),
            *nested_names,
        )
        .agg(count("*").alias("records"))
    )
    findings = concat(
        _field_name_findings(col("names"), list(source.fields)),
        *(
            _field_name_findings(
                col(f"names_{index}"), field.dataType.names, f"{field.name}."
            )
            for index, field in enumerate(structs)
        ),
    )
    return field_sets_df.select(
        "batch_id", "file_path", "records", inline(array_distinct(findings))
    )


def json_field_drift(landed_df: DataFrame, sources: Iterable[Source]) -> DataFrame:
    """Report missing, undeclared and wrong-case fields in JSON Lines records, including one level of struct nesting."""
    findings_df = union_tagged(
        {source.name: _file_findings(landed_df, source) for source in sources},
        "dataset",
    )
    return findings_df.groupBy("batch_id", "dataset", "field_name", "finding").agg(
        F.sum("records").alias("records"), count_distinct("file_path").alias("files")
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns of every landed CSV file, to see where types or headers differ between deliveries."""
    return infer_csv_columns(
        Archive(spark, data_dir).landed_files(CIRCUITS.source, RACES.source)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and files with field name drift, per batch and JSON Lines source."""
    sources = [CONSTRUCTORS.source, DRIVERS.source, RESULTS.source]
    return json_field_drift(Archive(spark, data_dir).landed_files(), sources)
