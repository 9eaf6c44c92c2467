"""Data-quality checks that apply to any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
)

from pitlake.operators.columns import (
    is_key_non_null,
    nested_paths,
    quoted,
    drop_null_keys,
)
from pitlake.operators.conform import DedupStrategy, TableSpec


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``row_count`` and ``null_count`` for each column and struct field, in one scan."""
    paths = nested_paths(df.schema, columns, with_structs=True)
    counts = [
        struct(
            lit(path.replace("`", "")).alias("column_name"),
            expr("count(*) AS row_count"),
            expr(f"count_if({path} IS NULL) AS null_count"),
        )
        for path in paths
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and counts of distinct ``batches`` and ``versions`` of ``values``.

    Null keys are included and compare equal. The input is scanned once, and only the first shuffle carries the values.
    """
    versions = df.groupBy(*key, *values).agg(
        count("*").alias("_rows"), collect_set("batch_id").alias("_batches")
    )
    return (
        versions.select(
            *key, "_rows", posexplode_outer("_batches").alias("_place", "batch_id")
        )
        .withColumn("_first", expr("coalesce(_place, 0) = 0"))
        .groupBy(*key)
        .agg(
            expr("sum(if(_first, _rows, 0)) AS row_count"),
            count_distinct("batch_id").alias("batches"),
            count_if("_first").alias("versions"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    children: DataFrame, parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the join keys with no matching parent, each with its ``orphan_rows`` count. Null keys never match."""
    child_key_counts = children.groupBy(*on).agg(count("*").alias("orphan_rows"))
    return child_key_counts.join(
        drop_null_keys(parents.select(*on), on).distinct(), list(on), "left_anti"
    )


def conformance_losses(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a one-row summary of how many rows conforming drops as null keys or duplicates, and how many remain."""
    source = spec.source
    dedup_columns = (
        source.key
        if spec.dedup is DedupStrategy.KEY
        else [name for name in source.columns if name not in spec.drop]
    )
    groups = bronze.groupBy(*map(quoted, dedup_columns)).agg(count("*").alias("_rows"))
    totals = groups.withColumn(
        "_valid", is_key_non_null(source.key) if spec.require_key else lit(True)
    ).selectExpr(
        "coalesce(sum(_rows), 0) AS bronze_rows",
        "coalesce(sum(_rows) FILTER (WHERE NOT _valid), 0) AS null_key_rows",
        "count_if(_valid) AS silver_rows",
    )
    return totals.selectExpr(
        "bronze_rows",
        "null_key_rows",
        "bronze_rows - silver_rows - null_key_rows AS repeated_rows",
        "bronze_rows - silver_rows AS rejected_rows",
        "silver_rows",
    )
