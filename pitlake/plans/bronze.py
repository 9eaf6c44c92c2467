"""Bronze layer: unmodified source records with lineage columns, partitioned by batch."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitlake.errors import BatchIdError
from pitlake.operators.lineage import LINEAGE, require_batch_ids
from pitlake.racing import CIRCUITS, CONSTRUCTORS, DRIVERS, RACES, RESULTS, SPRINTS
from pitlake.sources.archive import Archive, Run
from pitlake.sources.delivery import deliver_archive
from pitlake.sources.spec import Feed, Source
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def bronze_table(warehouse: Warehouse, source: Source) -> Table:
    """Return the source's bronze table. Input is already grouped by batch, so writes need no shuffle."""
    return warehouse.table("bronze", source.name, "batch_id", presorted=True)


def load_snapshot(
    feed: Feed, warehouse: Warehouse, source: Source, run_at: datetime | None = None
) -> Table:
    """Overwrite the bronze table with all data delivered by the source."""
    table = bronze_table(warehouse, source)
    table.overwrite(feed.read(source, None, run_at))
    return table


def load_batches(
    feed: Feed,
    warehouse: Warehouse,
    source: Source,
    batch_ids: str | Iterable[str],
    run_at: datetime | None = None,
) -> Table:
    """Load one or more batches. A rerun overwrites only the partitions of those batches.

    An empty delivery clears its batch, whereas a batch with no delivery is left unchanged.
    """
    batch_ids = require_batch_ids(batch_ids)
    delivered_ids = feed.delivered(source, batch_ids)
    for batch_id in sorted(set(batch_ids) - set(delivered_ids)):
        logger.warning("%s has no delivery for batch %s", source.name, batch_id)
    return replace_batches(
        feed.read(source, delivered_ids, run_at), warehouse, source, delivered_ids
    )


def replace_batches(
    df: DataFrame, warehouse: Warehouse, source: Source, batch_ids: str | Iterable[str]
) -> Table:
    """Overwrite the given batch partitions of the bronze table with ``df``."""
    batch_ids = require_batch_ids(batch_ids)
    table = bronze_table(warehouse, source)
    if batch_ids:
        table.replace_partitions(df, batch_ids)
    else:
        table.create(df.schema)
    return table


def replay_runs(
    runs: Iterable[Run], job: Callable[[str | list[str], datetime | None], Table]
) -> Table:
    """Call ``job(batch_id, run_at)`` for each run and return its table. Log and skip runs with an invalid batch ID."""
    table = None
    for run in runs:
        try:
            table = job(run.batch_id, run.run_at)
        except BatchIdError as error:
            logger.warning("run %s was refused: %s", run.run_id, error)
    return table or job([], None)


def bronze_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land circuits as one CSV directory per batch, then load a batch for each requested run."""
    archive = Archive(spark, data_dir)
    source = CIRCUITS.source
    warehouse = Warehouse.temporary(spark)
    landing = deliver_archive(archive, [source])
    table = replay_runs(
        archive.runs(),
        lambda batch, run_at: load_batches(landing, warehouse, source, batch, run_at),
    )
    return table.read().select(*source.fields, *LINEAGE, "batch_id")


def _load_bronze_snapshot(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    landing = deliver_archive(Archive(spark, data_dir), [source])
    return load_snapshot(landing, Warehouse.temporary(spark), source).read()


def bronze_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the race calendar as a CSV snapshot and load it."""
    return _load_bronze_snapshot(spark, data_dir, RACES.source)


def bronze_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land constructors as a JSON Lines snapshot and load it with strict parsing."""
    return _load_bronze_snapshot(spark, data_dir, CONSTRUCTORS.source)


def bronze_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land drivers as a JSON Lines snapshot with nested names and load it with strict parsing."""
    return _load_bronze_snapshot(spark, data_dir, DRIVERS.source)


def bronze_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land results as separate JSON Lines files and load the whole directory with strict parsing."""
    return _load_bronze_snapshot(spark, data_dir, RESULTS.source)


def bronze_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land sprints as separate multiline JSON array files and load the whole directory with strict parsing."""
    return _load_bronze_snapshot(spark, data_dir, SPRINTS.source)
