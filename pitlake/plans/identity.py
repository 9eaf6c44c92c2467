"""Driver entity resolution: map each person's IDs to one master ID and re-key their results to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    replace,
    sha1,
    struct,
    unhex,
)

from pitlake.functions.values import parse_day
from pitlake.operators.components import component_roots
from pitlake.operators.conform import conform
from pitlake.operators.dedup import deduplicate_by_precedence
from pitlake.operators.joins import enrich
from pitlake.operators.prefilter import KeyBloomFilter
from pitlake.racing import DRIVERS, RESULTS
from pitlake.sources.archive import Archive
from pitlake.storage.scratch import intermediates, materialize, materialized
from pitlake.storage.sizing import is_large, sized_for
from pitlake.storage.table import Table
from pitlake.storage.warehouse import Warehouse


def _normalize_text(column: str) -> Column:
    return replace(lower(column), lit(" "))


def _build_match_keys(ids: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return hashed match keys (``trait``) per ``driver_id``. Two IDs match if and only if they share a key.

    Name keys combine the birth date with every pattern formed by substituting or inserting one wildcard character.
    Names that share a pattern have an edit distance of at most one.
    """
    normalized_ids = ids.select(
        "driver_id", _normalize_text("driver_id").alias("text")
    ).filter("text != ''")
    birth_date = parse_day(col("date_of_birth"))
    name = _normalize_text("driver_name")
    normalized_drivers = drivers.select(
        "driver_id", birth_date.alias("born"), name.alias("name")
    )
    name_patterns = (
        normalized_drivers.filter("born IS NOT NULL AND name != ''")
        .selectExpr("*", "explode(sequence(0, 2 * length(name))) AS slot")
        .selectExpr(
            "driver_id",
            "concat_ws(' ', born, left(name, slot DIV 2), substr(name, (slot + 1) DIV 2 + 1))",
        )
    )
    return normalized_ids.union(name_patterns).select(
        "driver_id", unhex(sha1("text")).alias("trait")
    )


def resolve_master_ids(drivers: DataFrame, referenced_ids: DataFrame) -> DataFrame:
    """Map each ``driver_id`` in the current ``drivers`` or in ``referenced_ids`` to its ``master_id``.

    IDs match if they are equal ignoring case and spaces, or if their drivers share a valid birth date and their
    names, normalized the same way, are at most one edit apart. Each connected component is one person, whose master
    ID is their smallest ID, preferring IDs with a driver record. IDs are linked only to the smallest ID for each
    match key, which avoids enumerating all pairs.
    """
    with intermediates(drivers.sparkSession) as save:
        all_ids = drivers.selectExpr("driver_id", "false AS unknown").union(
            referenced_ids.selectExpr("driver_id", "true")
        )
        ids = save(all_ids.groupBy("driver_id").agg(F.min("unknown").alias("unknown")))
        match_keys = save(_build_match_keys(ids, drivers))
        match_groups = match_keys.groupBy("trait").agg(
            F.min("driver_id").alias("first"), count("*").alias("ids")
        )
        edges = (
            match_keys.join(save(match_groups.filter("ids > 1")), "trait")
            .select("first", "driver_id")
            .distinct()
        )
        components = ids.join(
            component_roots(edges).toDF("driver_id", "root"), "driver_id", "left"
        )
        components = materialize(
            components.withColumn("root", coalesce("root", "driver_id"))
        )
    master_ids = components.groupBy("root").agg(
        F.min(struct("unknown", "driver_id"))["driver_id"].alias("master_id")
    )
    return enrich(components, master_ids, "root").select("driver_id", "master_id")


def _with_master_ids(results: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Add ``master_id`` from a mapping that covers every driver ID in ``results``.

    For large inputs, a Bloom filter limits the join to rows whose ID may change.
    """
    if not is_large(results):
        return results.join(id_mapping, "driver_id")
    unchanged, candidates = KeyBloomFilter.of(
        id_mapping.filter("master_id != driver_id"), ["driver_id"]
    ).split(results, ["driver_id"])
    unchanged = unchanged.filter("driver_id IS NOT NULL").withColumn(
        "master_id", col("driver_id")
    )
    return candidates.join(id_mapping, "driver_id").unionByName(unchanged)


def publish_identities(
    drivers: DataFrame, results: DataFrame, warehouse: Warehouse
) -> tuple[Table, Table]:
    """Publish the ID mapping and the current ``results`` re-keyed by master ID, keeping ``original_driver_id``.

    Results that share a business key after re-keying are deduplicated, keeping the row with the highest batch ID.
    """
    mapping_table = warehouse.table("gold", "driver_masters")
    results_table = warehouse.table("gold", "results_by_master", "season")
    mapping_table.overwrite(resolve_master_ids(drivers, results))
    renames = {"driver_id": "original_driver_id", "master_id": "driver_id"}
    rekeyed = _with_master_ids(results, mapping_table.read()).withColumnsRenamed(
        renames
    )
    key_cols = [RESULTS.silver_name(name) for name in RESULTS.sort_key]
    precedence = [
        "batch_id",
        *(name for name in rekeyed.columns if name not in (*key_cols, "batch_id")),
    ]
    results_table.overwrite(deduplicate_by_precedence(rekeyed, key_cols, precedence))
    return mapping_table, results_table


def driver_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each driver ID to its master ID, and count results per driver ID and per master ID."""
    archive = Archive(spark, data_dir)
    drivers = archive.current(DRIVERS, "driver_name", "date_of_birth")
    current_results = conform(archive.raw(RESULTS.source), RESULTS.keyed())
    with sized_for(current_results), materialized(current_results) as results:
        mapping_table, results_table = publish_identities(
            drivers, results, Warehouse.temporary(spark)
        )
        driver_counts = materialize(
            results.groupBy("driver_id").agg(count("*").alias("own_entries"))
        )
    master_counts = (
        results_table.read()
        .groupBy(col("driver_id").alias("master_id"))
        .agg(count("*").alias("person_entries"))
    )
    report = enrich(
        enrich(mapping_table.read(), driver_counts, "driver_id"),
        master_counts,
        "master_id",
    ).fillna(0)
    return report.select("driver_id", "master_id", "own_entries", "person_entries")
