"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, struct, xxhash64

from pitlake.storage.sizing import is_large


def enrich(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` to ``df``. Unmatched rows get nulls, or are dropped if ``how`` is ``inner``.

    No broadcast is forced: Spark broadcasts ``lookup`` only if its size is under the broadcast threshold.
    Otherwise, adaptive query execution splits a skewed key across tasks.
    """
    key_cols = [on] if isinstance(on, str) else list(on)
    # A skewed key is split only if both sides come directly from a shuffle. A lookup that was just deduplicated or
    # grouped on the join key would skip its shuffle, so recompute the key to hide its partitioning from the planner.
    return df.join(
        lookup.withColumns({name: greatest(name, name) for name in key_cols}),
        key_cols,
        how,
    )


def enrich_all(
    df: DataFrame, lookups: Mapping[str, DataFrame], prejoin: bool | None = None
) -> DataFrame:
    """Left-join several ``lookups``, given as a mapping of join key to DataFrame. Unmatched rows get nulls.

    With ``prejoin``, the default for a large ``df``, the lookups are first joined to the distinct key combinations
    in ``df``, so that it is shuffled once rather than once per lookup.
    """
    prejoin = is_large(df) if prejoin is None else prejoin
    enriched = df.select(*lookups).distinct() if prejoin else df
    for key_col, lookup in lookups.items():
        enriched = enrich(enriched, lookup, key_col)
    added_cols = [name for name in enriched.columns if name not in df.columns]
    if prejoin:
        # Join on a struct because structs match even when one of their fields is null.
        key_struct = struct(*lookups).alias("_keys")
        enriched = enrich(
            df.select("*", key_struct).drop(*lookups),
            enriched.select("*", key_struct),
            "_keys",
        )
    return enriched.select(*df.columns, *added_cols)


def find_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    Only key hashes are counted, which makes this a cheap filter when most keys are unique.
    """
    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return enrich(hashed, duplicate_hashes, "_hash", "semi").drop("_hash")
