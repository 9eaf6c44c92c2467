"""Incremental catch-up from a landing root: load only batches that are new or contain new files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnull,
    lit,
    split_part,
    substring_index,
    when,
)

from pitlake.functions.text import percent_decode
from pitlake.operators.columns import union_tagged
from pitlake.operators.conform import TableSpec
from pitlake.operators.lineage import filter_batches, resolve_run_timestamp
from pitlake.plans.incremental import load_and_merge
from pitlake.racing import KEYED_TABLES
from pitlake.session import JobPool
from pitlake.sources.inventory import list_files
from pitlake.sources.landing import Landing
from pitlake.sources.literal import literal_table
from pitlake.sources.spec import Source
from pitlake.storage.warehouse import Warehouse


def select_batch_files(listed: DataFrame, source: Source) -> DataFrame:
    """Return the ``file_path`` and ``batch_id`` of each listed file that a batch load of ``source`` would read."""
    first_part, second_part = (
        split_part("file_path", lit("/"), lit(index)) for index in (1, 2)
    )
    is_hive_layout = (first_part == source.name) & second_part.startswith("batch_id=")
    is_batch_dir_layout = second_part.isin(
        source.name, f"{source.name}.{source.format.extension}"
    )
    batch_id = when(
        is_hive_layout, percent_decode(substring_index(second_part, "=", -1))
    ).when(is_batch_dir_layout, first_part)
    visible_files = listed.filter(~col("file_path").rlike(r"/(\.|_[^/=]*(/|$))"))
    return visible_files.select("file_path", batch_id.alias("batch_id")).filter(
        "batch_id != ''"
    )


def catch_up(
    landing: Landing,
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = KEYED_TABLES,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load every landed batch that contains unprocessed files into bronze and silver.

    Pending batches are found by comparing a file listing with the ``<source>_loaded_files`` log; files in other
    batches are not opened. Files are logged only after the silver merge, so the next run retries an interrupted load.

    Returns one row per ``dataset`` and ``batch_id`` with its ``action`` (``new``, ``reloaded`` or ``skipped``) and
    its ``bronze_rows`` and ``silver_rows`` counts after this run.
    """
    listed, run_at = list_files(landing.spark, landing.root), resolve_run_timestamp(
        run_at
    )
    with JobPool(warehouse.spark) as pool:
        futures = {
            spec.name: pool.submit(
                _catch_up_source, landing, warehouse, spec, listed, run_at
            )
            for spec in specs
        }
    return union_tagged(
        {name: future.result() for name, future in futures.items()}, "dataset"
    )


def _catch_up_source(
    landing: Landing,
    warehouse: Warehouse,
    spec: TableSpec,
    listed: DataFrame,
    run_at: datetime,
) -> DataFrame:
    landed_files = select_batch_files(listed, spec.source)
    file_log = warehouse.table("silver", f"{spec.name}_loaded_files", "batch_id")
    file_log.create(landed_files.schema)
    file_status = landed_files.join(
        file_log.read().select("file_path", lit(True).alias("logged")),
        "file_path",
        "left",
    )
    has_new_files = dict(
        file_status.groupBy("batch_id").agg(bool_or(isnull("logged"))).collect()
    )
    pending_ids = sorted(
        batch_id for batch_id in has_new_files if has_new_files[batch_id]
    )
    loaded_ids = file_log.partitions()
    load_and_merge(landing, warehouse, spec, pending_ids, run_at)
    if pending_ids:
        file_log.replace_partitions(
            filter_batches(landed_files, pending_ids), pending_ids
        )

    actions = dict.fromkeys(has_new_files, "skipped") | {
        batch_id: "reloaded" if batch_id in loaded_ids else "new"
        for batch_id in pending_ids
    }
    layer_dfs = {
        layer: warehouse.read(layer, spec.name).select("batch_id")
        for layer in ("bronze", "silver")
    }
    counts = (
        expr(f"count_if(layer = '{layer}') AS {layer}_rows") for layer in layer_dfs
    )
    report = literal_table(
        warehouse.spark, actions.items(), "batch_id string, action string"
    )
    return report.join(
        union_tagged(layer_dfs, "layer").groupBy("batch_id").agg(*counts),
        "batch_id",
        "left",
    ).fillna(0)
