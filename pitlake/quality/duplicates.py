"""Fuzzy matching for drivers and circuits recorded under multiple IDs, which key-based deduplication misses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, replace

from pitlake.functions.geo import is_valid_coordinate
from pitlake.functions.values import parse_day
from pitlake.operators.pairs import find_pairs_within_km, find_pairs_within_one_edit
from pitlake.racing import CIRCUITS, DRIVERS
from pitlake.sources.archive import Archive


def find_similar_drivers(drivers: DataFrame) -> DataFrame:
    """Find driver pairs with the same birth date and names within edit distance 1, ignoring case and spaces."""
    normalized = drivers.withColumn(
        "match_name", replace(lower("driver_name"), lit(" "))
    )
    candidates = normalized.filter(
        (col("match_name") != "") & parse_day(col("date_of_birth")).isNotNull()
    )
    pairs = find_pairs_within_one_edit(
        candidates, "driver_id", "match_name", "date_of_birth"
    )
    return pairs.toDF("driver_id_a", "driver_id_b", "date_of_birth", "name_distance")


def find_nearby_circuits(circuits: DataFrame, radius_km: float = 2.0) -> DataFrame:
    """Find pairs of circuits with valid coordinates that are at most ``radius_km`` apart."""
    candidates = circuits.filter(is_valid_coordinate(col("latitude"), col("longitude")))
    pairs = find_pairs_within_km(
        candidates, "circuit_id", "latitude", "longitude", radius_km
    )
    return pairs.toDF("circuit_id_a", "circuit_id_b", "distance_km")


def duplicate_driver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of driver IDs that likely refer to the same person."""
    return find_similar_drivers(
        Archive(spark, data_dir).current(DRIVERS, "driver_name", "date_of_birth")
    )


def duplicate_circuit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of circuit IDs that likely refer to the same location."""
    return find_nearby_circuits(
        Archive(spark, data_dir).current(CIRCUITS, "latitude", "longitude")
    )
