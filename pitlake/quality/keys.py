"""Null, uniqueness and foreign-key checks over all six sources."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from pitlake.operators.checks import (
    conformance_losses,
    count_nulls,
    find_orphan_keys,
    find_duplicate_keys,
)
from pitlake.operators.columns import union_by_name, union_tagged
from pitlake.operators.conform import TableSpec
from pitlake.racing import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULTS,
    SPRINTS,
    TABLES,
)
from pitlake.sources.archive import Archive

# (child, parent) pairs. Each child references its parent's business key using the same column names.
FOREIGN_KEYS = (
    (RACES, CIRCUITS),
    *(
        (child, parent)
        for child in (RESULTS, SPRINTS)
        for parent in (RACES, CONSTRUCTORS, DRIVERS)
    ),
)

_KEY_COLUMNS = {
    "season": "int",
    "round": "bigint",
    "constructor_id": "string",
    "driver_id": "string",
    "circuit_id": "string",
}


def null_report(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Count nulls in each source column. Only nulls in key columns fail the check."""
    counts = count_nulls(bronze, list(spec.source.fields))
    counts = counts.withColumn("is_key", col("column_name").isin(list(spec.source.key)))
    return counts.withColumn("passed", expr("NOT is_key OR null_count = 0"))


def repeated_key_report(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Report duplicate keys. ``versions`` is 1 when the duplicates match on every field retained in silver."""
    source = spec.source
    value_cols = [
        name for name in source.fields if name not in (*source.key, *spec.drop)
    ]
    raw_names = dict(zip(spec.key, source.key))
    key_exprs = (
        f"CAST({raw_names.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in _KEY_COLUMNS.items()
    )
    return find_duplicate_keys(bronze, source.key, value_cols).selectExpr(
        *key_exprs, "row_count", "batches", "versions"
    )


def orphan_report(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Report orphaned values and their row counts for each foreign key. ``bronze`` is keyed by source name."""
    reports = []
    for child, parent in FOREIGN_KEYS:
        key = parent.source.key
        if parent is RACES:
            key_exprs = ("season", "round", "string(NULL) AS parent_id")
        else:
            key_exprs = (
                "int(NULL) AS season",
                "bigint(NULL) AS round",
                f"{key[0]} AS parent_id",
            )
        labels = (f"'{child.name}' AS child_table", f"'{parent.name}' AS parent_table")
        reports.append(
            find_orphan_keys(bronze[child.name], bronze[parent.name], key).selectExpr(
                *labels, *key_exprs, "orphan_rows"
            )
        )
    return union_by_name(reports)


def find_late_arriving_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Find foreign key values whose parent record first arrived in a later batch or never arrived."""
    keys_by_event = {
        "used": child_df.select(key, "batch_id"),
        "delivered": parent_df.select(key, "batch_id"),
    }
    events = union_tagged(keys_by_event, "event")
    per_batch = (
        events.filter(isnotnull(key))
        .groupBy(col(key).alias("parent_id"), "batch_id", "event")
        .count()
    )
    # Pre-aggregation leaves at most two rows per ID and batch, however many child rows reference the ID.
    delivery_expr = "min(if(event = 'delivered', batch_id, NULL)) OVER (PARTITION BY parent_id) AS first_delivered_batch"
    return (
        per_batch.selectExpr("*", delivery_expr)
        .filter("first_delivered_batch IS NULL OR batch_id < first_delivered_batch")
        .groupBy("parent_id", "first_delivered_batch")
        .agg(
            F.min("batch_id").alias("first_used_batch"),
            F.sum("count").alias("early_rows"),
        )
        .select("parent_id", "first_used_batch", "first_delivered_batch", "early_rows")
    )


def _for_each_table(
    archive: Archive, check: Callable[[DataFrame, TableSpec], DataFrame]
) -> DataFrame:
    return union_tagged(
        {spec.name: check(archive.raw(spec.source), spec) for spec in TABLES},
        "table_name",
    )


def rejected_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped for null keys or as duplicates when each source is conformed."""
    return _for_each_table(Archive(spark, data_dir), conformance_losses)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts for every column of every source."""
    return _for_each_table(Archive(spark, data_dir), null_report)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys in every source."""
    return _for_each_table(Archive(spark, data_dir), repeated_key_report)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys that reference missing races, circuits, constructors or drivers."""
    archive = Archive(spark, data_dir)
    return orphan_report({spec.name: archive.raw(spec.source) for spec in TABLES})


def late_arriving_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drivers and constructors referenced by results before their own records arrived."""
    archive = Archive(spark, data_dir)
    results = archive.raw(RESULTS.source)
    parents = (DRIVERS.source, CONSTRUCTORS.source)
    reports = {
        parent.name: find_late_arriving_keys(
            results, archive.raw(parent), parent.key[0]
        )
        for parent in parents
    }
    return union_tagged(reports, "parent_table")
