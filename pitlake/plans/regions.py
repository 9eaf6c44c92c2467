"""Default nationality-to-region lookup, used when a warehouse has no custom mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.sources.literal import literal_table

# Nationalities found in motor-racing records, grouped by region. Spellings match the title-cased values.
NATIONALITIES_BY_REGION = {
    "Europe": (
        "British",
        "Italian",
        "French",
        "German",
        "Swiss",
        "Dutch",
        "Belgium",
        "Belgian",
        "Irish",
        "Spanish",
        "Austrian",
        "East German",
        "Russian",
        "Finnish",
        "Polish",
        "Portuguese",
        "Hungarian",
        "Danish",
        "Czech",
        "Liechtensteiner",
        "Monegasque",
        "Swedish",
        "Argentine-italian",
        "American-italian",
    ),
    "North America": ("American", "Canadian", "Mexican"),
    "South America": (
        "Brazilian",
        "Chilean",
        "Argentine",
        "Uruguayan",
        "Venezuelan",
        "Colombian",
    ),
    "Africa": ("South African", "Rhodesian"),
    "Asia": (
        "Indian",
        "Chinese",
        "Japanese",
        "Malaysian",
        "Hong Kong",
        "Indonesian",
        "Thai",
    ),
    "Oceania": ("Australian", "New Zealand", "New Zealander"),
}


def default_regions(spark: SparkSession) -> DataFrame:
    """Return the built-in lookup table mapping ``nationality`` to ``region``."""
    pairs = [
        (nationality, region)
        for region, names in NATIONALITIES_BY_REGION.items()
        for nationality in names
    ]
    return literal_table(spark, pairs, "nationality string, region string")
