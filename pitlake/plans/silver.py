"""Silver layer: conformed tables, fully rebuilt from bronze or merged incrementally by batch."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterable
from contextlib import ExitStack, closing
from datetime import datetime
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from pitlake.errors import SchemaMismatchError
from pitlake.operators.columns import quoted, drop_null_keys
from pitlake.operators.conform import LoadMode, TableSpec, conform
from pitlake.operators.lineage import (
    AUDIT,
    filter_batches,
    require_batch_ids,
    with_audit_timestamps,
)
from pitlake.operators.merge import MergeMetrics, upsert_into_table
from pitlake.racing import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    ENTRY_KEY,
    OUTCOME_COLUMNS,
    RACES,
    RESULTS,
    SPRINTS,
)
from pitlake.session import JobPool
from pitlake.sources.archive import Archive, Run
from pitlake.sources.spec import Feed
from pitlake.storage.scratch import LatestCheckpoint, save_with_metrics
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

MERGE_COLUMNS = ("batch_id", *AUDIT)

_RUN_LOG_SCHEMA = (
    "run_id bigint, batch_id string, refused boolean, source_rows bigint, rejected_rows bigint, "
    "inserted bigint, updated bigint, skipped_older bigint, rows_after bigint"
)


def silver_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the silver table for a spec. Only merge-mode tables are partitioned, so merges rewrite less data."""
    is_partitioned = spec.partition_by is not None and spec.load is LoadMode.MERGE
    return warehouse.table(
        "silver",
        spec.name,
        spec.silver_name(spec.partition_by) if is_partitioned else None,
    )


def get_merge_target(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the silver table to merge into. Raise if its last rebuild allowed duplicate or null keys."""
    table = silver_table(warehouse, spec.keyed())
    snapshot = table.latest()
    if snapshot and not set(AUDIT) <= set(snapshot.schema.names):
        raise SchemaMismatchError(
            f"{table.path} was not built for merging; rebuild it from its keyed specification first"
        )
    return table


def rebuild_silver(
    bronze: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    run_at: datetime | None = None,
) -> Table:
    """Overwrite the silver table with the conformed rows of all batches."""
    conformed_df = conform(bronze, spec)
    if spec.load is LoadMode.MERGE:
        conformed_df = with_audit_timestamps(conformed_df, run_at)
    table = silver_table(warehouse, spec)
    snapshot = table.latest()
    # Switching between merge and replace modes only adds or removes the audit timestamp columns.
    mode_changed = snapshot is not None and set(snapshot.schema.names) ^ set(
        conformed_df.columns
    ) == set(AUDIT)
    table.overwrite(
        conformed_df,
        replace_schema=mode_changed or spec.load is LoadMode.REPLACE_SCHEMA,
    )
    return table


def report_dropped_rows(bronze: DataFrame, silver: Table) -> int:
    """Log and return the total number of bronze rows a rebuild dropped for null keys or as duplicates."""
    deltas_df = bronze.select(lit(1).alias("rows")).union(silver.read().select(lit(-1)))
    dropped_count = deltas_df.agg(F.sum("rows")).first()[0] or 0
    logger.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%s lost %d rows to null keys and repeats",
        silver.path,
        dropped_count,
    )
    return dropped_count


def merge_batches(
    bronze: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    batch_ids: str | Iterable[str],
    run_at: datetime | None = None,
    tally: MergeMetrics | None = None,
) -> Table:
    """Conform and upsert one or more batches. An older batch never overwrites a newer one.

    The first run creates the table. Run order affects only the created and updated timestamps.
    """
    spec = spec.keyed()
    batch_ids = require_batch_ids(batch_ids)
    batch = filter_batches(bronze, batch_ids)
    table = get_merge_target(warehouse, spec)
    updates_df = with_audit_timestamps(conform(batch, spec), run_at)
    if batch_ids:
        keys_df = (
            drop_null_keys(batch, spec.source.key)
            .select(*spec.source.key, "batch_id")
            .toDF(*spec.key, "batch_id")
        )
        upsert_into_table(
            table,
            updates_df,
            spec.key,
            ["batch_id"],
            ["created_timestamp"],
            keys_df.distinct(),
            tally,
        )
    else:
        table.create(updates_df.schema)
    return table


def merge_runs(
    feed: Feed,
    warehouse: Warehouse,
    spec: TableSpec,
    runs: Iterable[Run],
    ahead: int = 2,
) -> Table:
    """Merge each run's batch in order, with ``merge_batches`` semantics. Runs without a batch ID are logged and skipped.

    Conforming is independent of the target table, so the next ``ahead`` batches are staged in scratch storage during
    each merge. A failed batch raises only when it is due to be merged, after all earlier runs have been committed.
    """
    spec, valid_runs = spec.keyed(), []
    for run in runs:
        if run.batch_id:
            valid_runs.append(run)
        else:
            logger.warning("run %s was refused: it has no batch id", run.run_id)
    if not valid_runs:
        return merge_batches(feed.read(spec.source, []), warehouse, spec, [])
    table = get_merge_target(warehouse, spec)

    def stage_batch(
        run: Run, checkpoint: LatestCheckpoint
    ) -> tuple[DataFrame, list | None]:
        df = with_audit_timestamps(
            conform(feed.read(spec.source, [run.batch_id], run.run_at), spec),
            run.run_at,
        )
        if table.partition_by is None:
            return checkpoint.save(df), None
        df, (partitions,) = save_with_metrics(
            df, f"collect_set({quoted(table.partition_by)})", save=checkpoint.save
        )
        return df, partitions

    with ExitStack() as stack, JobPool(warehouse.spark) as jobs:
        checkpoints = [
            stack.enter_context(closing(LatestCheckpoint())) for _ in range(ahead + 1)
        ]
        staging_jobs = (
            jobs.submit(stage_batch, run, checkpoint)
            for run, checkpoint in zip(valid_runs, cycle(checkpoints))
        )
        prefetch_queue = deque(islice(staging_jobs, len(checkpoints)))
        while prefetch_queue:
            updates_df, partitions = prefetch_queue.popleft().result()
            upsert_into_table(
                table,
                updates_df,
                spec.key,
                ["batch_id"],
                ["created_timestamp"],
                partitions=partitions,
            )
            prefetch_queue.extend(islice(staging_jobs, 1))
    return table


def merge_and_log(
    feed: Feed, warehouse: Warehouse, spec: TableSpec, runs: Iterable[Run]
) -> Table:
    """Merge each run's batch in order, and return the audit log table of per-run merge metrics.

    A run without a batch ID is logged as ``refused``. A rerun overwrites its previous log entry.
    """
    log = warehouse.table("silver", f"{spec.name}_runs", "run_id", presorted=True)
    log.create(StructType.fromDDL(_RUN_LOG_SCHEMA))
    stored_rows = (
        merge_batches(feed.read(spec.source, []), warehouse, spec, []).read().count()
    )
    with JobPool(warehouse.spark) as jobs:
        for run in runs:
            batch_ids, metrics = [run.batch_id] if run.batch_id else [], MergeMetrics()
            batch = feed.read(spec.source, batch_ids, run.run_at)
            merge_batches(batch, warehouse, spec, batch_ids, run.run_at, metrics)
            stored_rows += metrics.inserted
            jobs.submit(_log_run, log, run, batch, metrics, stored_rows)
    return log


def _log_run(
    log: Table, run: Run, batch: DataFrame, tally: MergeMetrics, stored_rows: int
) -> None:
    metadata = {
        "run_id": run.run_id,
        "batch_id": run.batch_id,
        "refused": not run.batch_id,
        "rows_after": stored_rows,
    }
    entry_df = batch.agg(
        count("*").alias("source_rows"),
        (count("*") - sum(vars(tally).values())).alias("rejected_rows"),
        *(lit(value).alias(name) for name, value in (metadata | vars(tally)).items()),
    )
    log.replace_partitions(entry_df, [run.run_id])


def merge_requested_runs(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Merge the batch of each requested run in the archive into a new table, and return its contents."""
    archive = Archive(spark, data_dir)
    return merge_runs(archive, Warehouse.temporary(spark), spec, archive.runs()).read()


def _rebuild_and_read(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return rebuild_silver(
        Archive(spark, data_dir).read(spec.source), Warehouse.temporary(spark), spec
    ).read()


def silver_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the circuits table after merging all requested runs."""
    return merge_requested_runs(spark, data_dir, CIRCUITS).select(
        *CIRCUITS.columns, *MERGE_COLUMNS
    )


def silver_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race calendar with one row per season and round, and title-cased race names."""
    return _rebuild_and_read(spark, data_dir, RACES).select(*RACES.columns)


def silver_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per constructor, with a title-cased nationality."""
    return _rebuild_and_read(spark, data_dir, CONSTRUCTORS).select(
        *CONSTRUCTORS.columns
    )


def silver_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver, with a flattened name and a title-cased nationality."""
    return _rebuild_and_read(spark, data_dir, DRIVERS).select(
        "driver_id", "date_of_birth", "nationality", "driver_name"
    )


def silver_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results without null keys or exact duplicates. A record delivered in two files is kept twice."""
    return _rebuild_and_read(spark, data_dir, RESULTS).select(
        *RESULTS.columns, "batch_id", "file_name"
    )


def silver_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one sprint row per non-null key, and log the number of dropped rows."""
    bronze = Archive(spark, data_dir).read(SPRINTS.source)
    table = rebuild_silver(bronze, Warehouse.temporary(spark), SPRINTS)
    report_dropped_rows(bronze, table)
    return table.read().select(*ENTRY_KEY, "race_date", "race_name", *OUTCOME_COLUMNS)


def results_upsert_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results after merging all requested runs. Replaying an older batch cannot revert a correction."""
    return merge_requested_runs(spark, data_dir, RESULTS).select(
        *ENTRY_KEY, *OUTCOME_COLUMNS, *MERGE_COLUMNS
    )


def merge_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers merge audit log: rows read, rejected, inserted, updated and skipped per requested run."""
    archive = Archive(spark, data_dir)
    return merge_and_log(
        archive, Warehouse.temporary(spark), DRIVERS, archive.runs()
    ).read()
