"""Point-in-time snapshots, change feeds and batch rollback."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from pitlake.operators.columns import drop_null_keys, union_by_name
from pitlake.operators.conform import TableSpec, conform, standardize
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.operators.joins import enrich
from pitlake.operators.lineage import (
    filter_batches,
    require_batch_ids,
    resolve_run_timestamp,
)
from pitlake.operators.merge import partition_values
from pitlake.operators.prefilter import prefilter_by_keys
from pitlake.operators.versions import detect_changes, build_scd2_history
from pitlake.plans.bronze import bronze_table, load_snapshot
from pitlake.plans.silver import get_merge_target, rebuild_silver
from pitlake.racing import CIRCUITS, ENTRY_KEY, OUTCOME_COLUMNS, RESULTS, SPRINTS
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.storage.warehouse import Warehouse


def state_as_of(bronze_df: DataFrame, spec: TableSpec, batch_id: str) -> DataFrame:
    """Return the conformed row for each non-null key as of ``batch_id``, inclusive."""
    require_batch_ids(batch_id)
    return conform(bronze_df.filter(col("batch_id") <= batch_id), spec.keyed())


def deduplicate_per_batch(bronze_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Keep the highest-precedence raw row per key and batch, dropping rows with a null key column."""
    return deduplicate_by_precedence(
        drop_null_keys(bronze_df, spec.sort_key),
        [*spec.sort_key, "batch_id"],
        spec.precedence,
    )


def version_history(bronze_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the conformed SCD Type 2 history of each key, with a batch validity range per version."""
    attribute_cols = [name for name in spec.columns if name not in spec.key]
    return build_scd2_history(
        standardize(deduplicate_per_batch(bronze_df, spec), spec),
        spec.key,
        attribute_cols,
    )


def outcome_changes(bronze_df: DataFrame, spec: TableSpec = RESULTS) -> DataFrame:
    """Return inserted and updated session results per batch, with old and new values and the changed source fields."""
    tracked_cols = [
        name for name in spec.source.fields if spec.silver_name(name) in OUTCOME_COLUMNS
    ]
    return detect_changes(
        deduplicate_per_batch(bronze_df, spec), spec.sort_key, tracked_cols
    ).selectExpr(
        *(f"{name} AS {spec.silver_name(name)}" for name in spec.source.key),
        "batch_id",
        "if(previous IS NULL, 'insert', 'update') AS change_type",
        "array_join(changed_columns, ',') AS changed_columns",
        "previous.position AS old_position",
        "position AS new_position",
        "previous.points AS old_points",
        "points AS new_points",
    )


def batch_difference(bronze_df: DataFrame, spec: TableSpec, batch_id: str) -> DataFrame:
    """Return the rows upserted by a batch (``change`` = 1) and the rows they replaced (``change`` = -1)."""
    upserted = conform(filter_batches(bronze_df, batch_id), spec.keyed())
    replaced = conform(
        _filter_by_keys(bronze_df.filter(col("batch_id") < batch_id), upserted, spec),
        spec.keyed(),
    )
    return union_by_name(
        df.withColumn("change", expr(sign))
        for df, sign in ((upserted, "1L"), (replaced, "-1L"))
    )


def _filter_by_keys(
    bronze_df: DataFrame, conformed_df: DataFrame, spec: TableSpec
) -> DataFrame:
    keys = conformed_df.select(*spec.key).toDF(*spec.source.key)
    return enrich(
        prefilter_by_keys(bronze_df, keys, spec.source.key),
        keys,
        spec.source.key,
        "semi",
    )


def get_current_rows_for_keys(
    bronze_df: DataFrame, affected_keys: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the current row for each key in ``affected_keys``, joined with that DataFrame's other columns.

    Bronze is filtered first, so rows for other keys are never sorted.
    """
    return conform(_filter_by_keys(bronze_df, affected_keys, spec), spec).join(
        affected_keys, spec.key
    )


def rollback_batch(
    warehouse: Warehouse, spec: TableSpec, batch_id: str, run_at: datetime | None = None
) -> DataFrame:
    """Roll back a batch from bronze and a merged silver table, and return the removed silver rows.

    Each affected key reverts to its latest remaining batch, or is deleted if there is none. Silver is rewritten
    first, so a failed write changes neither table and a rollback interrupted between the two steps can be rerun.
    """
    spec = spec.keyed()
    bronze = bronze_table(warehouse, spec.source)
    silver = get_merge_target(warehouse, spec)
    in_batch = col("batch_id").isin(require_batch_ids(batch_id))
    removed = silver.read().filter(in_batch)
    partitions = (
        partition_values(removed, silver.partition_by) if silver.partition_by else None
    )

    def revert_rows(silver_df: DataFrame) -> DataFrame:
        remaining = bronze.read().filter(~in_batch)
        if partitions is not None:
            remaining = remaining.filter(col(spec.partition_by).isin(partitions))
        affected_keys = silver_df.filter(in_batch).select(
            *spec.key, "created_timestamp"
        )
        restored = get_current_rows_for_keys(remaining, affected_keys, spec).withColumn(
            "updated_timestamp", lit(resolve_run_timestamp(run_at))
        )
        return silver_df.filter(~in_batch).unionByName(silver.gathered(restored))

    if partitions or (partitions is None and not removed.isEmpty()):
        silver.rewrite(revert_rows, partitions)
    if batch_id in bronze.partitions():
        bronze.drop_partitions([batch_id])
    return removed


def results_as_of_batch(
    spark: SparkSession, data_dir: str, batch_id: str = "2025-08"
) -> DataFrame:
    """Return the results as of a batch, for debugging a load or reproducing an old report."""
    snapshot = state_as_of(
        Archive(spark, data_dir).raw(RESULTS.source),
        RESULTS.narrowed(*OUTCOME_COLUMNS),
        batch_id,
    )
    return snapshot.select(*ENTRY_KEY, *OUTCOME_COLUMNS, "batch_id")


def rollback_bad_batch(
    spark: SparkSession, data_dir: str, batch_id: str = "2025-06"
) -> DataFrame:
    """Load all results, roll back one batch, and report each silver row that was restored or deleted."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    spec = RESULTS.keyed()
    with JobPool(spark) as pool:
        pool.submit(load_snapshot, archive, warehouse, spec.source)
        pool.submit(rebuild_silver, archive.read(spec.source), warehouse, spec)
    removed = rollback_batch(warehouse, spec, batch_id).selectExpr(
        *ENTRY_KEY, "final_position AS withdrawn_position", "points AS withdrawn_points"
    )
    restored = prefilter_by_keys(
        warehouse.read("silver", spec.name), removed, ENTRY_KEY
    )
    return removed.join(restored, list(ENTRY_KEY), "left").selectExpr(
        *ENTRY_KEY,
        "if(batch_id IS NULL, 'deleted', 'restored') AS action",
        "withdrawn_position",
        "withdrawn_points",
        "batch_id",
        "final_position",
        "points",
    )


def sprints_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sprint rows upserted by the latest batch and the previous versions they replaced."""
    archive = Archive(spark, data_dir)
    latest_batch_id = max(archive.batch_ids([SPRINTS.source]), default="none")
    diff = batch_difference(
        archive.raw(SPRINTS.source), SPRINTS.narrowed(*OUTCOME_COLUMNS), latest_batch_id
    )
    return diff.select(*ENTRY_KEY, *OUTCOME_COLUMNS, "batch_id", "change")


def results_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed of inserted and updated results, partitioned so that consumers can read a single batch."""
    table = Warehouse.temporary(spark).table("silver", "results_changes", "batch_id")
    table.overwrite(outcome_changes(Archive(spark, data_dir).raw(RESULTS.source)))
    return table.read()


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each circuit, with a batch validity range per version."""
    table = Warehouse.temporary(spark).table("silver", "circuits_history")
    table.overwrite(
        version_history(Archive(spark, data_dir).raw(CIRCUITS.source), CIRCUITS)
    )
    return table.read()
