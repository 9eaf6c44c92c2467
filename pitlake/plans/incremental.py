"""Incremental loads: process new batches through bronze, silver and gold without rebuilding unaffected data."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from datetime import datetime
from queue import SimpleQueue

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from pitlake.functions.outcomes import total_points
from pitlake.operators.columns import drop_null_keys, union_by_name, union_tagged
from pitlake.operators.conform import TableSpec, conform
from pitlake.operators.lineage import (
    filter_batches,
    require_batch_ids,
    resolve_run_timestamp,
)
from pitlake.operators.merge import partition_values
from pitlake.plans.bronze import load_batches
from pitlake.plans.gold import fact_table, session_fact, submit_gold_jobs
from pitlake.plans.silver import merge_batches
from pitlake.racing import KEYED_TABLES, RESULTS, SESSION_TYPES, SOURCES
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.sources.screening import ScreenedFeed
from pitlake.sources.spec import Feed
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse


def load_and_merge(
    feed: Feed,
    warehouse: Warehouse,
    spec: TableSpec,
    batch_ids: str | Iterable[str],
    run_at: datetime | None = None,
) -> Table:
    """Overwrite the given batches of one source in bronze, then merge them into silver."""
    batch_ids = require_batch_ids(batch_ids)
    run_at = resolve_run_timestamp(run_at)
    bronze = load_batches(feed, warehouse, spec.source, batch_ids, run_at)
    non_empty_ids = sorted(bronze.partitions().intersection(batch_ids))
    return merge_batches(
        bronze.read(partitions=non_empty_ids), warehouse, spec, non_empty_ids, run_at
    )


def run_batches(
    feed: Feed,
    warehouse: Warehouse,
    batch_ids: str | Iterable[str],
    specs: Iterable[TableSpec] = KEYED_TABLES,
    regions: DataFrame | None = None,
    run_at: datetime | None = None,
) -> None:
    """Process one or more batches of every source through to gold.

    Each step is idempotent and commits atomically, so an interrupted run can be completed by calling this
    again with the same arguments.
    """
    batch_ids, run_at = require_batch_ids(batch_ids), resolve_run_timestamp(run_at)
    warehouse.create_layers()
    with JobPool(warehouse.spark) as jobs:
        silver_jobs = {
            spec.name: jobs.submit(
                load_and_merge, feed, warehouse, spec, batch_ids, run_at
            )
            for spec in specs
        }
        submit_gold_jobs(jobs, warehouse, silver_jobs, regions)


def backfill(
    feed: Feed,
    warehouse: Warehouse,
    spec: TableSpec,
    batch_ids: Iterable[str],
    writers: int = 8,
) -> None:
    """Load batches of one source concurrently, committing each atomically and independently.

    A failed batch does not block the others. Batches that reach bronze while a merge is running are combined
    into the next merge, so silver is rewritten a few times rather than once per batch.
    """
    batch_ids = require_batch_ids(batch_ids)
    run_at = resolve_run_timestamp()
    merge_queue: SimpleQueue[str] = SimpleQueue()
    merge_lock = threading.Lock()

    def load_batch(batch_id: str) -> None:
        bronze = load_batches(feed, warehouse, spec.source, batch_id, run_at)
        merge_queue.put(batch_id)
        with merge_lock:
            pending_ids = [merge_queue.get() for _ in range(merge_queue.qsize())]
            if pending_ids:
                merge_batches(
                    bronze.read(partitions=pending_ids),
                    warehouse,
                    spec,
                    pending_ids,
                    run_at,
                )

    if not batch_ids:
        load_and_merge(feed, warehouse, spec, [], run_at)
    with JobPool(warehouse.spark, writers) as jobs:
        for batch_id in batch_ids:
            jobs.submit(load_batch, batch_id)


def build_current_fact(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build the fact table directly from each session type's bronze data, with one row per session type and key."""
    return session_fact(
        {
            kind: conform(df, SESSION_TYPES[kind].keyed())
            for kind, df in bronze_dfs.items()
        }
    )


def refresh_seasons(
    bronze_dfs: Mapping[str, DataFrame], fact: Table, batch_ids: str | Iterable[str]
) -> list[int]:
    """Rebuild the seasons affected by the given batches in a ``build_current_fact`` table, and return those seasons."""
    batch_ids = require_batch_ids(batch_ids)
    season_dfs = (
        drop_null_keys(
            filter_batches(df, batch_ids), SESSION_TYPES[kind].source.key
        ).select("season")
        for kind, df in bronze_dfs.items()
    )
    seasons = partition_values(union_by_name(season_dfs), "season")
    if seasons:
        affected_dfs = {
            kind: df.filter(col("season").isin(seasons))
            for kind, df in bronze_dfs.items()
        }
        fact.replace_partitions(build_current_fact(affected_dfs), seasons)
    return seasons


def season_totals(
    warehouse: Warehouse, spec: TableSpec, batch_ids: Iterable[str]
) -> DataFrame:
    """Return bronze, silver and fact totals per season, plus the number of silver rows from the given batches."""
    bronze = warehouse.read("bronze", spec.name).selectExpr(
        "season", "'bronze' AS layer"
    )
    silver = warehouse.read("silver", spec.name).selectExpr(
        "season", "'silver' AS layer", "batch_id"
    )
    fact = (
        fact_table(warehouse)
        .read()
        .selectExpr("season", "'gold' AS layer", "points", "is_win")
    )
    combined_df = bronze.unionByName(silver, allowMissingColumns=True).unionByName(
        fact, allowMissingColumns=True
    )
    return combined_df.groupBy("season").agg(
        expr("count_if(layer = 'bronze') AS bronze_rows"),
        expr("count_if(layer = 'silver') AS silver_rows"),
        count_if(col("batch_id").isin(list(batch_ids))).alias("newest_rows"),
        expr("count_if(layer = 'gold') AS fact_rows"),
        total_points().alias("fact_points"),
        count_if("is_win").alias("fact_wins"),
    )


def incremental_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest batch on top of the earlier ones, and return each table's row count before and after."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    batch_ids = archive.batch_ids(SOURCES)
    run_batches(
        archive, warehouse, batch_ids[:-1], regions=archive.nationality_regions()
    )
    before_df = warehouse.row_counts().withColumnRenamed("row_count", "rows_before")
    run_batches(archive, warehouse, batch_ids[-1:])
    return before_df.join(
        warehouse.row_counts().withColumnRenamed("row_count", "rows_after"),
        ["layer", "table_name"],
    )


def screened_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the pending landing files that pass screening through to gold, and return each table's row count."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed = ScreenedFeed(archive.landed_files(), warehouse)
    run_batches(
        feed,
        warehouse,
        partition_values(feed.landed, "batch_id"),
        regions=archive.nationality_regions(),
    )
    return warehouse.row_counts()


def concurrent_batch_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all results batches concurrently, and count each batch's bronze rows and current silver rows."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    backfill(archive, warehouse, RESULTS, archive.batch_ids([RESULTS.source]))
    layer_dfs = {
        layer: warehouse.read(layer, RESULTS.name).select("batch_id")
        for layer in ("bronze", "silver")
    }
    count_exprs = (
        expr(f"count_if(layer = '{layer}') AS {layer}_rows") for layer in layer_dfs
    )
    return union_tagged(layer_dfs, "layer").groupBy("batch_id").agg(*count_exprs)


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from earlier batches, refresh it with the latest, and compare seasons before and after."""
    archive = Archive(spark, data_dir)
    fact = fact_table(Warehouse.temporary(spark))
    bronze_dfs = {
        kind: archive.raw(spec.source) for kind, spec in SESSION_TYPES.items()
    }
    batch_ids = archive.batch_ids(spec.source for spec in SESSION_TYPES.values())
    fact.overwrite(
        build_current_fact(
            {
                kind: filter_batches(df, batch_ids[:-1])
                for kind, df in bronze_dfs.items()
            }
        )
    )
    before_df = fact.read()
    seasons = refresh_seasons(bronze_dfs, fact, batch_ids[-1:])
    snapshots_df = union_tagged({"before": before_df, "after": fact.read()}, "state")
    return snapshots_df.groupBy("season", "session_type").agg(
        expr("count_if(state = 'before') AS rows_before"),
        expr("count_if(state = 'after') AS rows_after"),
        total_points("if(state = 'before', points, NULL)").alias("points_before"),
        total_points("if(state = 'after', points, NULL)").alias("points_after"),
        expr("count_if(state = 'after' AND is_win) AS wins_after"),
        col("season").isin(seasons).alias("refreshed"),
    )
