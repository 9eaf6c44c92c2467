"""Incrementally loaded star schema with stable integer surrogate keys.

A late-arriving dimension member gets a placeholder row, which its record later updates under the same surrogate key.
Every step is a conditional upsert, so batches can be rerun safely. Only one application may load at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
)

from pitlake.functions.outcomes import total_points
from pitlake.operators.columns import union_by_name, union_tagged
from pitlake.operators.conform import TableSpec, conform
from pitlake.operators.joins import enrich, enrich_all
from pitlake.operators.lineage import require_batch_ids
from pitlake.operators.merge import upsert_into_table
from pitlake.racing import (
    CONSTRUCTORS,
    DRIVERS,
    ENTRY_KEY,
    OUTCOME_COLUMNS,
    RACE_KEY,
    SESSION_TYPES,
)
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.sources.spec import Feed
from pitlake.storage.scratch import materialized
from pitlake.storage.sizing import is_large, sized_for
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension whose source has the silver columns ``<member>_id`` and ``<member>_name``."""

    spec: TableSpec
    member: str

    @property
    def foreign_key(self) -> str:
        """The fact table column that references this dimension."""
        return f"{self.member}_key"

    def table(self, warehouse: Warehouse) -> Table:
        """Return the gold table for this dimension."""
        return warehouse.table("gold", f"star_{self.spec.name}")


DIMENSIONS = (Dimension(DRIVERS, "driver"), Dimension(CONSTRUCTORS, "constructor"))
_FACT_KEY = (
    "session_type",
    *RACE_KEY,
    *(dimension.foreign_key for dimension in DIMENSIONS),
)


def star_fact(warehouse: Warehouse) -> Table:
    """Return the fact table of current results and sprints, with surrogate keys in place of natural keys."""
    return warehouse.table("gold", "star_session_results", "season")


def load_star(feed: Feed, warehouse: Warehouse, batch_ids: str | list[str]) -> None:
    """Upsert the given batches into both dimensions, then into the fact table, and validate referential integrity."""
    batch_ids = require_batch_ids(batch_ids)

    def read_conformed(spec: TableSpec, *columns: str) -> DataFrame:
        return conform(
            feed.read(spec.source, batch_ids).select(*spec.source.columns),
            spec.narrowed(*columns),
        )

    session_dfs = {
        kind: read_conformed(spec, *OUTCOME_COLUMNS)
        for kind, spec in SESSION_TYPES.items()
    }
    combined_df = union_tagged(session_dfs, "session_type").select(
        "session_type", *ENTRY_KEY, *OUTCOME_COLUMNS, "batch_id"
    )
    with sized_for(combined_df), materialized(combined_df) as sessions:
        with JobPool(warehouse.spark) as jobs:
            for dimension in DIMENSIONS:
                records = read_conformed(dimension.spec, f"{dimension.member}_name")
                jobs.submit(
                    _merge_members,
                    dimension.table(warehouse),
                    dimension.member,
                    records,
                    sessions,
                )
        key_lookups = {}
        for dimension in DIMENSIONS:
            natural_key = f"{dimension.member}_id"
            keys_df = (
                dimension.table(warehouse).read().select("member_id", "member_key")
            )
            key_lookups[natural_key] = keys_df.toDF(natural_key, dimension.foreign_key)
        with materialized(
            enrich_all(sessions, key_lookups, is_large(combined_df)).drop(*key_lookups)
        ) as updates_df:
            upsert_into_table(star_fact(warehouse), updates_df, _FACT_KEY, ["batch_id"])
    if violation := find_unresolved_keys(warehouse).first():
        raise RuntimeError(
            f"key {violation.member_key} of the fact finds {violation.members} {violation.dimension}"
        )


def _merge_members(
    table: Table, member: str, records: DataFrame, sessions: DataFrame
) -> None:
    """Upsert dimension members. Placeholders have a null ``record_batch``, so source records always take precedence."""
    source_df = records.selectExpr(
        f"{member}_id AS member_id",
        "batch_id",
        "batch_id AS own",
        f"{member}_name AS name",
    )
    referenced_df = sessions.groupBy(col(f"{member}_id").alias("member_id")).agg(
        F.min("batch_id").alias("batch_id")
    )
    members_df = (
        source_df.unionByName(referenced_df, allowMissingColumns=True)
        .groupBy("member_id")
        .agg(
            F.min("batch_id").alias("first_batch"),
            isnull(F.max("own")).alias("is_placeholder"),
            F.max("name").alias("member_name"),
            F.max("own").alias("record_batch"),
        )
    )
    max_key = (
        table.read().agg(F.max("member_key")).first()[0] if table.exists() else None
    )
    # Surrogate keys are assigned by the write tasks, so a retry cannot change a key that has already been read.
    members_df = members_df.withColumn(
        "member_key", monotonically_increasing_id() + (max_key or 0) + 1
    )
    with materialized(members_df) as updates_df:
        upsert_into_table(
            table,
            updates_df,
            ["member_id"],
            ["record_batch"],
            keep=["member_key", "first_batch"],
        )


def find_unresolved_keys(warehouse: Warehouse) -> DataFrame:
    """Return each ``dimension`` and ``member_key`` in the fact table whose match count (``members``) is not one."""
    fact, key_dfs = star_fact(warehouse).read(), []
    for dimension in DIMENSIONS:
        name_col = lit(dimension.spec.name).alias("dimension")
        key_dfs.append(
            fact.select(
                name_col,
                col(dimension.foreign_key).alias("member_key"),
                lit(True).alias("used"),
            )
        )
        key_dfs.append(
            dimension.table(warehouse)
            .read()
            .select(name_col, "member_key", lit(False).alias("used"))
        )
    by_key = union_by_name(key_dfs).groupBy("dimension", "member_key")
    counts_df = by_key.agg(
        count_if(~col("used")).alias("members"), bool_or("used").alias("used")
    )
    return counts_df.filter("used AND members != 1").drop("used")


def star_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema batch by batch, and return every dimension member with its fact row count and points."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    specs = [*SESSION_TYPES.values(), *(dimension.spec for dimension in DIMENSIONS)]
    for batch_id in archive.batch_ids(spec.source for spec in specs) or [[]]:
        load_star(archive, warehouse, batch_id)

    def summarize_members(dimension: Dimension) -> DataFrame:
        by_member = (
            star_fact(warehouse)
            .read()
            .groupBy(col(dimension.foreign_key).alias("member_key"))
        )
        totals_df = by_member.agg(
            count("*").alias("fact_rows"), total_points().alias("fact_points")
        )
        members_df = enrich(
            dimension.table(warehouse).read(), totals_df, "member_key"
        ).fillna(0)
        attributes = (
            "member_id",
            "member_key",
            "first_batch",
            "is_placeholder",
            "member_name",
        )
        return members_df.select(*attributes, "fact_rows", "fact_points")

    return union_tagged(
        {dimension.spec.name: summarize_members(dimension) for dimension in DIMENSIONS},
        "dimension",
    )
