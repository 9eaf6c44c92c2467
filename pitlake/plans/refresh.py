"""Full refresh: rebuild every table, from the landing files to the star schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitlake.operators.conform import TableSpec
from pitlake.operators.lineage import resolve_run_timestamp
from pitlake.plans.bronze import load_snapshot
from pitlake.plans.gold import submit_gold_jobs
from pitlake.plans.silver import rebuild_silver, report_dropped_rows, silver_table
from pitlake.racing import SOURCES, TABLES
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.sources.delivery import deliver_archive
from pitlake.sources.spec import Feed
from pitlake.storage.warehouse import Warehouse


def refresh_all_layers(
    feed: Feed,
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = TABLES,
    regions: DataFrame | None = None,
    run_at: datetime | None = None,
) -> None:
    """Rebuild bronze from the feed, silver from stored bronze, and gold from stored silver.

    Sources load concurrently. If a table fails, it keeps its existing rows and its downstream tables are skipped;
    the remaining tables finish before the error is raised.
    """
    run_at = resolve_run_timestamp(run_at)

    def rebuild_source(spec: TableSpec) -> None:
        rebuild_silver(
            load_snapshot(feed, warehouse, spec.source, run_at).read(),
            warehouse,
            spec,
            run_at,
        )

    def log_dropped_rows(spec: TableSpec) -> None:
        report_dropped_rows(
            warehouse.read("bronze", spec.name), silver_table(warehouse, spec)
        )

    warehouse.create_layers()
    specs = list(specs)
    with JobPool(warehouse.spark) as jobs:
        silver_jobs = {spec.name: jobs.submit(rebuild_source, spec) for spec in specs}
        submit_gold_jobs(jobs, warehouse, silver_jobs, regions)
        for spec in specs:
            if spec.require_key:
                jobs.submit(log_dropped_rows, spec, after=[silver_jobs[spec.name]])


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full archive as landing files, build all 17 tables from them, and return their row counts."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    refresh_all_layers(
        deliver_archive(archive, SOURCES),
        warehouse,
        regions=archive.nationality_regions(),
    )
    return warehouse.row_counts()
