"""Quality-gated loads that quarantine rejected data for inspection and repair."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from pitlake.errors import SpecError
from pitlake.operators.columns import is_key_non_null, quoted, drop_null_keys
from pitlake.operators.conform import TableSpec
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.operators.joins import enrich, find_duplicate_candidates
from pitlake.operators.lineage import filter_batches, row_origin
from pitlake.plans.silver import merge_batches, rebuild_silver
from pitlake.racing import DRIVERS, RESULTS, SPRINTS
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import materialize
from pitlake.storage.sizing import sized_for
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse


def rejected_rows(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows dropped by key validation or deduplication, each with a ``reason``.

    The reasons are ``null_key``; ``repeat`` if the values match the row retained for the key; ``superseded`` if
    the row is from an older batch; and otherwise ``conflict``. ``bronze`` must be a Parquet file scan, because
    exact duplicates are distinguished by their row position in the source file.
    """
    source = spec.source
    keyed_rows = drop_null_keys(bronze.withColumn("_origin", row_origin()), source.key)
    candidates = materialize(find_duplicate_candidates(keyed_rows, source.key))
    values = struct(*(quoted(name) for name in source.fields if name not in spec.drop))
    retained = deduplicate_by_precedence(
        candidates, spec.sort_key, [*source.precedence, "_origin"]
    ).select(
        *source.key,
        struct("_origin", "batch_id", values.alias("values")).alias("_winner"),
    )
    reason = (
        when(values == col("_winner.values"), "repeat")
        .when(col("batch_id") < col("_winner.batch_id"), "superseded")
        .otherwise("conflict")
    )
    duplicates = enrich(candidates, retained, source.key, "inner").filter(
        "_origin != _winner._origin"
    )
    null_key_rows = bronze.filter(~is_key_non_null(source.key)).withColumn(
        "reason", lit("null_key")
    )
    return null_key_rows.unionByName(
        duplicates.withColumn("reason", reason).drop("_origin", "_winner")
    )


def rebuild_with_quarantine(
    bronze: DataFrame, warehouse: Warehouse, spec: TableSpec
) -> Table:
    """Rebuild a silver table and return the ``<name>_rejected`` quarantine table of rejected bronze rows."""
    if not spec.has_unique_keys:
        raise SpecError(f"{spec.name}: a quarantine needs one row per complete key")
    quarantine = warehouse.table("silver", f"{spec.name}_rejected")
    with JobPool(warehouse.spark) as jobs:
        jobs.submit(rebuild_silver, bronze, warehouse, spec)
        jobs.submit(lambda: quarantine.overwrite(rejected_rows(bronze, spec)))
    return quarantine


def check_result_batches(
    results: DataFrame, drivers: DataFrame, max_null_key_percent: float = 2
) -> DataFrame:
    """Return one row of quality metrics per batch.

    Exceeding the null key threshold blocks publishing; duplicate keys and unknown drivers are warnings only.
    """
    key = RESULTS.source.key
    per_key = (
        results.groupBy("batch_id", *key)
        .agg(count("*").alias("rows"))
        .withColumn("complete", is_key_non_null(key))
    )
    per_driver = per_key.groupBy("batch_id", "driverId").agg(
        F.sum("rows").alias("rows"),
        expr("sum(if(complete, 0, rows)) AS null_keys"),
        expr("sum(if(complete, rows - 1, 0)) AS repeats"),
    )
    known_drivers = (
        drop_null_keys(drivers, ["driverId"])
        .selectExpr("driverId", "true AS known")
        .distinct()
    )
    checks = (
        per_driver.join(known_drivers, "driverId", "left")
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("source_rows"),
            F.sum("null_keys").alias("null_key_rows"),
            F.sum("repeats").alias("repeated_key_rows"),
            expr(
                "sum(if(driverId IS NOT NULL AND known IS NULL, rows, 0)) AS unknown_driver_rows"
            ),
        )
    )
    return checks.withColumn(
        "published",
        col("null_key_rows") * 100 <= col("source_rows") * max_null_key_percent,
    )


def publish_passing_batches(
    results: DataFrame,
    drivers: DataFrame,
    warehouse: Warehouse,
    max_null_key_percent: float = 2,
    run_at: datetime | None = None,
) -> Table:
    """Validate each batch in ``results``, merge those that pass, and quarantine the rest in full in ``results_held``.

    Returns the table of check results. A batch that is redelivered and passes is removed from quarantine.
    """
    with sized_for(results):
        checks = materialize(
            check_result_batches(results, drivers, max_null_key_percent)
        )
    batch_status = dict(checks.select("batch_id", "published").collect())
    passed_ids = [batch_id for batch_id, published in batch_status.items() if published]
    failed_ids = [
        batch_id for batch_id, published in batch_status.items() if not published
    ]
    report = warehouse.table("silver", "results_checks", "batch_id", presorted=True)
    quarantine = warehouse.table("bronze", "results_held", "batch_id", presorted=True)
    with JobPool(warehouse.spark) as jobs:
        jobs.submit(report.replace_partitions, checks, list(batch_status))
        jobs.submit(
            quarantine.replace_partitions,
            filter_batches(results, failed_ids),
            list(batch_status),
        )
        jobs.submit(merge_batches, results, warehouse, RESULTS, passed_ids, run_at)
    return report


def sprint_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the sprints and return each rejected row with its rejection reason."""
    bronze = Archive(spark, data_dir).read(SPRINTS.source)
    rejected = rebuild_with_quarantine(
        bronze, Warehouse.temporary(spark), SPRINTS
    ).read()
    output_cols = (
        *SPRINTS.source.key,
        "position",
        "points",
        "batch_id",
        "file_name",
        "reason",
    )
    return rejected.selectExpr(
        *(f"{name} AS {SPRINTS.silver_name(name)}" for name in output_cols)
    )


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each results batch through the quality gate and report its check results and final silver row count."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    report = publish_passing_batches(
        archive.read(RESULTS.source), archive.raw(DRIVERS.source), warehouse
    )
    row_counts = (
        warehouse.read("silver", RESULTS.name)
        .groupBy("batch_id")
        .agg(count("*").alias("silver_rows"))
    )
    return report.read().join(row_counts, "batch_id", "left").fillna({"silver_rows": 0})
