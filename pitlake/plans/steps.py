"""Individual pipeline steps, each run in isolation over a full source.

Use these to debug a table by inspecting the effect of a single read, transformation or write on real data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pitlake.functions import outcomes, text
from pitlake.operators import columns, dedup, lineage
from pitlake.operators.conform import conform
from pitlake.operators.joins import enrich
from pitlake.plans.bronze import load_batches, load_snapshot, replay_runs
from pitlake.plans.gold import build_region_lookup, with_region
from pitlake.plans.history import state_as_of
from pitlake.plans.silver import MERGE_COLUMNS, merge_batches, merge_requested_runs
from pitlake.racing import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    RACES,
    RESULTS,
    SESSION_TYPES,
    SPRINTS,
)
from pitlake.sources.archive import Archive
from pitlake.sources.delivery import deliver_archive
from pitlake.sources.literal import literal_table
from pitlake.storage.warehouse import Warehouse

# Position codes for unclassified cars, with their descriptions.
UNCLASSIFIED_CODES = (("R", "retired"), ("D", "disqualified"), ("W", "withdrew"))


def read_results_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write results to the landing zone as JSON Lines and read the folder into one typed DataFrame."""
    landing = deliver_archive(Archive(spark, data_dir), [RESULTS.source])
    return landing.read(RESULTS.source).drop(*lineage.LINEAGE)


def read_newest_circuits_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all circuit batches to the landing zone and read only the latest batch folder."""
    archive = Archive(spark, data_dir)
    source = CIRCUITS.source
    return (
        deliver_archive(archive, [source])
        .read(source, archive.batch_ids([source])[-1:])
        .drop(*lineage.LINEAGE)
    )


def read_stored_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load races into bronze and read the table back by layer and name."""
    warehouse = Warehouse.temporary(spark)
    load_snapshot(Archive(spark, data_dir), warehouse, RACES.source)
    return warehouse.read("bronze", RACES.name).drop(*lineage.LINEAGE)


def query_stored_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load circuits into bronze and query the table by name in SQL."""
    warehouse = Warehouse.temporary(spark)
    load_snapshot(Archive(spark, data_dir), warehouse, CIRCUITS.source)
    return warehouse.sql(
        "SELECT * EXCEPT (ingestion_timestamp, source_file) FROM bronze_circuits"
    )


def decode_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unclassified cars by season and cause using an inline lookup table."""
    codes = literal_table(
        spark, UNCLASSIFIED_CODES, "final_position_text string, cause string"
    )
    results = Archive(spark, data_dir).current(RESULTS, "final_position_text")
    return (
        results.join(codes, "final_position_text")
        .groupBy("season", "cause")
        .agg(count("*").alias("cars"))
    )


def overwrite_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw races, then overwrite the table with its own distinct rows."""
    table = Warehouse.temporary(spark).table("bronze", RACES.name)
    table.overwrite(Archive(spark, data_dir).raw(RACES.source))
    table.overwrite(table.read().distinct())
    return table.read()


def overwrite_drivers_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw drivers, then overwrite the table's data and schema with the conformed version."""
    table = Warehouse.temporary(spark).table("silver", DRIVERS.name)
    table.overwrite(Archive(spark, data_dir).raw(DRIVERS.source))
    table.overwrite(conform(table.read(), DRIVERS), replace_schema=True)
    return table.read()


def reload_sprint_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a sprint batch into bronze for each requested run. Reruns change only the ingestion timestamp."""
    archive = Archive(spark, data_dir)
    source = SPRINTS.source
    warehouse = Warehouse.temporary(spark)
    table = replay_runs(
        archive.runs(),
        lambda batch, run_at: load_batches(archive, warehouse, source, batch, run_at),
    )
    return table.read().drop("source_file")


def first_merge_of_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all constructors into a table that does not exist yet."""
    archive = Archive(spark, data_dir)
    source = CONSTRUCTORS.source
    table = merge_batches(
        archive.read(source),
        Warehouse.temporary(spark),
        CONSTRUCTORS,
        archive.batch_ids([source]),
    )
    return table.read().select(*CONSTRUCTORS.columns, "batch_id")


def merge_race_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of races for each requested run without overwriting rows from newer batches."""
    return merge_requested_runs(spark, data_dir, RACES).select(
        *RACES.columns, *MERGE_COLUMNS
    )


def drivers_as_of_batch(
    spark: SparkSession, data_dir: str, batch_id: str = "2025-08"
) -> DataFrame:
    """Return a snapshot of the drivers as of the given batch."""
    return state_as_of(Archive(spark, data_dir).raw(DRIVERS.source), DRIVERS, batch_id)


def trace_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lineage columns to raw constructors: the last requested run's timestamp and the source file."""
    archive = Archive(spark, data_dir)
    return lineage.with_lineage(archive.raw(CONSTRUCTORS.source), archive.last_run_at())


def restamp_circuits(
    spark: SparkSession, data_dir: str, batch_id: str = "2026-01"
) -> DataFrame:
    """Assign the current circuits to a single new batch, e.g. for the initial load of another warehouse."""
    return lineage.with_batch_id(
        conform(Archive(spark, data_dir).raw(CIRCUITS.source), CIRCUITS), batch_id
    )


def audit_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conformed circuits with created and updated timestamps from the last requested run."""
    archive = Archive(spark, data_dir)
    return lineage.with_audit_timestamps(
        conform(archive.raw(CIRCUITS.source), CIRCUITS), archive.last_run_at()
    )


def select_race_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw race columns that are retained in silver."""
    return (
        Archive(spark, data_dir)
        .raw(RACES.source)
        .select("season", "round", "raceName", "date", "circuitId")
    )


def drop_constructor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the raw constructor columns that are excluded from silver."""
    return Archive(spark, data_dir).raw(CONSTRUCTORS.source).drop(*CONSTRUCTORS.drop)


def rename_sprint_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw sprint columns to their silver names."""
    return columns.rename_columns(
        Archive(spark, data_dir).raw(SPRINTS.source), SPRINTS.rename
    )


def tag_session_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the keys of all raw race and sprint rows, tagged with their session type."""
    archive = Archive(spark, data_dir)
    keys = {
        name: archive.raw(spec.source).select(*spec.source.key)
        for name, spec in SESSION_TYPES.items()
    }
    return columns.union_tagged(keys, "session_type")


def newest_results_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw results from the latest batch."""
    archive = Archive(spark, data_dir)
    return lineage.filter_batches(
        archive.raw(RESULTS.source), archive.batch_ids([RESULTS.source])[-1:]
    )


def sprints_with_complete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sprint rows with no null key columns."""
    return columns.drop_null_keys(
        Archive(spark, data_dir).raw(SPRINTS.source), SPRINTS.source.key
    )


def results_matching(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "points > 0 AND grid > position",
) -> DataFrame:
    """Filter raw results by a SQL predicate. The default selects cars that gained positions and scored points."""
    return Archive(spark, data_dir).raw(RESULTS.source).filter(predicate)


def locate_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current races with circuit coordinates, dropping races with no matching circuit."""
    archive = Archive(spark, data_dir)
    circuits = archive.current(CIRCUITS, "latitude", "longitude")
    return enrich(archive.current(RACES, "circuit_id"), circuits, "circuit_id", "inner")


def look_up_driver_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each current driver's region by nationality. Unmapped nationalities get a null region."""
    archive = Archive(spark, data_dir)
    return with_region(
        archive.current(DRIVERS, "nationality"),
        build_region_lookup(archive.nationality_regions()),
    )


def newest_raw_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw races, keeping the highest-precedence row for each season and round."""
    source = RACES.source
    return dedup.deduplicate_by_precedence(
        Archive(spark, data_dir).raw(source), source.key, source.precedence
    )


def distinct_raw_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw sprints."""
    return Archive(spark, data_dir).raw(SPRINTS.source).distinct()


def stack_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw drivers and constructors by column name, since their column order differs."""
    archive = Archive(spark, data_dir)
    drivers = archive.raw(DRIVERS.source).selectExpr(
        "driverId AS id", "name.familyName AS name", "url", "nationality"
    )
    constructors = archive.raw(CONSTRUCTORS.source).selectExpr(
        "constructorId AS id", "url", "name", "nationality"
    )
    return columns.union_by_name([drivers, constructors])


def title_case_race_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw race name alongside its title-cased form."""
    races = Archive(spark, data_dir).raw(RACES.source)
    return races.select(
        "season", "round", "raceName", text.title_case("raceName").alias("race_name")
    )


def split_driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw driver's name struct into separate columns."""
    drivers = Archive(spark, data_dir).raw(DRIVERS.source)
    return drivers.select("driverId", *columns.nested_paths(drivers.schema, ["name"]))


def join_driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each raw driver's given and family names."""
    full_name = text.join_fields(col("name"), "givenName", "familyName")
    return (
        Archive(spark, data_dir)
        .raw(DRIVERS.source)
        .select("driverId", full_name.alias("driver_name"))
    )


def flag_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw result is a win."""
    results = Archive(spark, data_dir).raw(RESULTS.source)
    return results.select(
        *RESULTS.source.key, "position", outcomes.is_win("position").alias("is_win")
    )


def flag_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw result is a podium finish."""
    results = Archive(spark, data_dir).raw(RESULTS.source)
    return results.select(
        *RESULTS.source.key,
        "position",
        outcomes.is_podium("position").alias("is_podium"),
    )


def flag_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw result scored points."""
    results = Archive(spark, data_dir).raw(RESULTS.source)
    return results.select(
        *RESULTS.source.key, "points", outcomes.has_points().alias("has_points")
    )
