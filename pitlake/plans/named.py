"""Query warehouse tables by name through the Spark catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from pitlake.functions.outcomes import total_points
from pitlake.operators.columns import quoted, union_tagged
from pitlake.plans.incremental import run_batches
from pitlake.racing import FACT_TABLE, RACE_KEY, SOURCES
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import IterationResults
from pitlake.storage.warehouse import LAYERS, Warehouse

_SESSION_GROUP_COLUMNS = ("season", "session_type")
_DIMENSION_KEYS = {
    "race": RACE_KEY,
    "driver": ("driver_id",),
    "constructor": ("constructor_id",),
}


def dimension_coverage(spark: SparkSession, gold_schema: str = "gold") -> DataFrame:
    """Count the fact rows in ``gold_schema`` and their matches in each dimension, per season and session type."""
    fact = spark.table(f"{quoted(gold_schema)}.{FACT_TABLE}")
    match_counts = {}
    for dimension, join_key in _DIMENSION_KEYS.items():
        dim_keys_df = spark.table(f"{quoted(gold_schema)}.dim_{dimension}s").select(
            *join_key
        )
        # Pre-aggregate by join key to avoid shuffling the full fact table.
        counts_df = fact.groupBy(
            *dict.fromkeys([*_SESSION_GROUP_COLUMNS, *join_key])
        ).agg(count("*").alias("rows"))
        match_counts[dimension] = counts_df.join(
            dim_keys_df, list(join_key)
        ).selectExpr(*_SESSION_GROUP_COLUMNS, "rows", "NULL AS points")
    combined_df = union_tagged(
        {
            "fact": fact.selectExpr(*_SESSION_GROUP_COLUMNS, "1L AS rows", "points"),
            **match_counts,
        },
        "part",
    )
    return combined_df.groupBy(*_SESSION_GROUP_COLUMNS).agg(
        expr("sum(if(part = 'fact', rows, 0)) AS entries"),
        total_points().alias("total_points"),
        *(
            expr(f"sum(if(part = '{dimension}', rows, 0)) AS with_{dimension}")
            for dimension in _DIMENSION_KEYS
        ),
    )


def catalog_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier batches, then the latest, querying gold totals by name from a separate session after each run."""
    archive = Archive(spark, data_dir)
    suffix = uuid.uuid4().hex
    warehouse = Warehouse.temporary(spark).in_catalog(
        *(f"{layer}_{suffix}" for layer in LAYERS)
    )
    batch_ids = archive.batch_ids(SOURCES)
    reader_session = spark.newSession()
    reports = IterationResults(spark)
    try:
        for run, batches in enumerate((batch_ids[:-1], batch_ids[-1:]), start=1):
            run_batches(
                archive, warehouse, batches, regions=archive.nationality_regions()
            )
            reports.save(
                dimension_coverage(reader_session, warehouse.schemas["gold"]).select(
                    lit(run).alias("run"), "*"
                )
            )
    finally:
        for schema in warehouse.schemas.values():
            spark.sql(f"DROP SCHEMA {quoted(schema)} CASCADE")
    return reports.all()
