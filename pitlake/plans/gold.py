"""Gold layer: a star schema with one lookup table, three dimensions and the session results fact table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from pitlake.functions.outcomes import has_points, is_podium, is_win
from pitlake.operators.columns import union_tagged
from pitlake.operators.conform import TableSpec, conform, current_rows
from pitlake.operators.joins import enrich, enrich_all
from pitlake.operators.lineage import AUDIT, LINEAGE
from pitlake.plans.regions import default_regions
from pitlake.racing import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    FACT_TABLE,
    REGION_LOOKUP_TABLE,
    OUTCOME_COLUMNS,
    RACE_KEY,
    RACES,
    SESSION_TYPES,
)
from pitlake.session import JobPool
from pitlake.sources.archive import Archive
from pitlake.storage.derived import refresh_derived
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse


def build_region_lookup(pairs: DataFrame) -> DataFrame:
    """Deduplicate nationality-region pairs so that repeated pairs do not cause join fan-out."""
    return pairs.select("nationality", "region").distinct()


def with_region(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``nationality_region`` of each row's nationality, or null if the lookup lacks it."""
    return enrich(
        df,
        lookup.selectExpr("nationality", "region AS nationality_region"),
        "nationality",
    )


def with_outcome_flags(df: DataFrame) -> DataFrame:
    """Add ``is_win``, ``is_podium`` and ``has_points``."""
    return df.withColumns(
        {"is_win": is_win(), "is_podium": is_podium(), "has_points": has_points()}
    )


def races_dimension(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Build the races dimension with circuit name and location. Races with no matching circuit are dropped."""
    locations = circuits.select("circuit_id", "circuit_name", "locality", "country")
    enriched = enrich(races, locations, "circuit_id", "inner")
    return enriched.select(
        *RACE_KEY, "race_name", "race_date", "circuit_name", "locality", "country"
    )


def constructors_dimension(constructors: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the constructors dimension, including the nationality region."""
    columns = (
        "constructor_id",
        "constructor_name",
        "nationality",
        "nationality_region",
    )
    return with_region(constructors, lookup).select(*columns)


def drivers_dimension(drivers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build the drivers dimension, including the nationality region."""
    columns = (
        "driver_id",
        "driver_name",
        "date_of_birth",
        "nationality",
        "nationality_region",
    )
    return with_region(drivers, lookup).select(*columns)


def session_fact(sessions: Mapping[str, DataFrame]) -> DataFrame:
    """Union the conformed rows of all session types and add outcome flags. The inputs must have matching columns."""
    metadata_cols = ("batch_id", "file_name", *LINEAGE, *AUDIT)
    unioned = union_tagged(
        {
            session_type: df.drop(*metadata_cols)
            for session_type, df in sessions.items()
        },
        "session_type",
    )
    columns = (
        "round",
        "season",
        "constructor_id",
        "driver_id",
        *OUTCOME_COLUMNS,
        "session_type",
    )
    return with_outcome_flags(unioned.select(*columns))


def join_session_dimensions(
    sessions: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Left join session rows to all three dimensions, keeping rows that have no match."""
    race_cols = ("race_name", "race_date", "circuit_name", "country")
    constructor_attrs = constructors.selectExpr(
        "constructor_id", "constructor_name", "nationality_region AS constructor_region"
    )
    driver_attrs = drivers.selectExpr(
        "driver_id", "driver_name", "nationality_region AS driver_region"
    )
    # Join races last because their columns add the most bytes per row.
    wide_df = enrich_all(
        sessions, {"constructor_id": constructor_attrs, "driver_id": driver_attrs}
    )
    wide_df = enrich(wide_df, races.select(*RACE_KEY, *race_cols), RACE_KEY)
    return wide_df.select(
        *sessions.columns,
        *race_cols,
        *driver_attrs.columns[1:],
        *constructor_attrs.columns[1:],
    )


def fact_table(warehouse: Warehouse, presorted: bool = False) -> Table:
    """Return the fact table, partitioned by season to match how it is queried and refreshed."""
    return warehouse.table("gold", FACT_TABLE, "season", presorted=presorted)


def refresh_fact(warehouse: Warehouse) -> None:
    """Refresh the fact table from the silver session tables, rewriting only the seasons that changed."""
    silver_tables = {
        session_type: warehouse.table("silver", spec.name)
        for session_type, spec in SESSION_TYPES.items()
    }
    silver_tables = {
        session_type: table
        for session_type, table in silver_tables.items()
        if table.exists()
    }
    if silver_tables:
        partitioned_by_season = all(
            table.version().partition_by == "season" for table in silver_tables.values()
        )
        refresh_derived(
            fact_table(warehouse, presorted=partitioned_by_season),
            silver_tables,
            session_fact,
        )


def publish_lookup(warehouse: Warehouse, pairs: DataFrame | None = None) -> Table:
    """Publish ``pairs`` as the region lookup. If omitted, keep the existing table or create it from the defaults."""
    table = warehouse.table("gold", REGION_LOOKUP_TABLE)
    if pairs is not None or not table.exists():
        table.overwrite(
            build_region_lookup(
                default_regions(warehouse.spark) if pairs is None else pairs
            )
        )
    return table


# Maps each dimension to its builder function and the (layer, name) of its input tables.
_DIMENSIONS = {
    "dim_races": (races_dimension, (("silver", RACES.name), ("silver", CIRCUITS.name))),
    "dim_constructors": (
        constructors_dimension,
        (("silver", CONSTRUCTORS.name), ("gold", REGION_LOOKUP_TABLE)),
    ),
    "dim_drivers": (
        drivers_dimension,
        (("silver", DRIVERS.name), ("gold", REGION_LOOKUP_TABLE)),
    ),
}


def refresh_dimension(warehouse: Warehouse, name: str) -> None:
    """Rebuild a dimension if all of its input tables exist and any of them has changed."""
    build, dependencies = _DIMENSIONS[name]
    inputs = {table: warehouse.table(layer, table) for layer, table in dependencies}
    if all(table.exists() for table in inputs.values()):
        refresh_derived(
            warehouse.table("gold", name), inputs, lambda dfs: build(*dfs.values())
        )


def submit_gold_jobs(
    pool: JobPool,
    warehouse: Warehouse,
    silver_jobs: Mapping[str, Future],
    regions: DataFrame | None,
) -> None:
    """Schedule each gold table to build once its upstream ``silver_jobs``, keyed by table name, have succeeded."""
    futures = {
        **silver_jobs,
        REGION_LOOKUP_TABLE: pool.submit(publish_lookup, warehouse, regions),
    }

    def get_upstream_jobs(tables: Iterable[str]) -> list[Future]:
        return [futures[table] for table in tables if table in futures]

    for name, (_, dependencies) in _DIMENSIONS.items():
        pool.submit(
            refresh_dimension,
            warehouse,
            name,
            after=get_upstream_jobs(table for _, table in dependencies),
        )
    pool.submit(
        refresh_fact,
        warehouse,
        after=get_upstream_jobs(spec.name for spec in SESSION_TYPES.values()),
    )


def refresh_gold(warehouse: Warehouse, regions: DataFrame | None = None) -> None:
    """Refresh all gold tables from the stored silver tables."""
    with JobPool(warehouse.spark) as pool:
        submit_gold_jobs(pool, warehouse, {}, regions)


def _read_conformed(archive: Archive, spec: TableSpec) -> DataFrame:
    return conform(archive.raw(spec.source), spec)


def _publish_and_read(
    warehouse: Warehouse, name: str, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    table = warehouse.table("gold", name, partition_by)
    table.overwrite(df)
    return table.read()


def _warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    sessions = {
        session_type: _read_conformed(archive, spec)
        for session_type, spec in SESSION_TYPES.items()
    }
    fact_table(warehouse).overwrite(session_fact(sessions))
    return warehouse


def ref_nationality_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's nationality-to-region lookup."""
    return publish_lookup(
        Warehouse.temporary(spark), Archive(spark, data_dir).nationality_regions()
    ).read()


def dim_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the races dimension."""
    archive = Archive(spark, data_dir)
    races = races_dimension(
        _read_conformed(archive, RACES), _read_conformed(archive, CIRCUITS)
    )
    return _publish_and_read(Warehouse.temporary(spark), "dim_races", races)


def dim_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region lookup and the constructors dimension."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    lookup = publish_lookup(warehouse, archive.nationality_regions()).read()
    return _publish_and_read(
        warehouse,
        "dim_constructors",
        constructors_dimension(_read_conformed(archive, CONSTRUCTORS), lookup),
    )


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the region lookup and the drivers dimension."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    lookup = publish_lookup(warehouse, archive.nationality_regions()).read()
    return _publish_and_read(
        warehouse,
        "dim_drivers",
        drivers_dimension(_read_conformed(archive, DRIVERS), lookup),
    )


def fact_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table of race and sprint results."""
    return _warehouse_with_fact(spark, data_dir).read("gold", FACT_TABLE)


def sql_season_slice(
    spark: SparkSession, data_dir: str, predicate: str = "season = 2025"
) -> DataFrame:
    """Publish the full fact table, then query it by name for rows matching a SQL predicate."""
    return _warehouse_with_fact(spark, data_dir).sql(
        f"SELECT * FROM gold_{FACT_TABLE} WHERE {predicate}"
    )


def session_results_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current results of all sessions with their race, circuit, driver and constructor attributes."""
    archive = Archive(spark, data_dir)
    lookup = build_region_lookup(archive.nationality_regions())
    circuits, races, drivers, constructors = (
        _read_conformed(archive, spec.keyed())
        for spec in (CIRCUITS, RACES, DRIVERS, CONSTRUCTORS)
    )
    sessions = {
        session_type: current_rows(
            archive.raw(spec.source), spec, "points", "final_position"
        )
        for session_type, spec in SESSION_TYPES.items()
    }
    wide_df = join_session_dimensions(
        union_tagged(sessions, "session_type"),
        races_dimension(races, circuits),
        drivers_dimension(drivers, lookup),
        constructors_dimension(constructors, lookup),
    )
    return _publish_and_read(
        Warehouse.temporary(spark), "session_results_wide", wide_df, "season"
    )
