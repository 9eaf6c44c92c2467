"""Onboard a source from another domain using only a table spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.operators.conform import TableSpec
from pitlake.plans.incremental import load_and_merge
from pitlake.sources.archive import Archive
from pitlake.sources.spec import Format, Source
from pitlake.storage.warehouse import Warehouse

# Latest event per user, loaded in daily batches.
USER_EVENTS = TableSpec(
    Source(
        "events",
        Format.JSON_LINES,
        fields={
            "event_id": "bigint",
            "ts": "timestamp_ntz",
            "user_id": "bigint",
            "event_type": "string",
            "value": "double",
            "props": "string",
        },
        key=["user_id"],
        folders=["batch_id"],
        tie_break=["ts", "event_id", "event_type", "value"],
        archive_table="events",
        batch_from="string(date(ts))",
    ),
    drop=["props"],
    rename={"ts": "event_time", "value": "event_value"},
    title_case=["event_type"],
)


def onboard_source_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user events with the same pipeline as the racing tables: historical batches first, then the latest day."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    batch_ids = archive.batch_ids([USER_EVENTS.source])
    load_and_merge(archive, warehouse, USER_EVENTS, batch_ids[:-1])
    silver = load_and_merge(archive, warehouse, USER_EVENTS, batch_ids[-1:])
    return silver.read().select(
        "user_id", "event_id", "event_time", "event_type", "event_value", "batch_id"
    )
