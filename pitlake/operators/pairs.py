"""Self-joins and similarity joins for jobs that output pairs of rows.

Rows are joined on keys that produce few false candidates, so the cost scales with the output size. No pair is
ever dropped: a skewed key is salted into tiles that different tasks process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pitlake.functions.geo import great_circle_km, to_cartesian_km
from pitlake.operators.joins import find_duplicate_candidates
from pitlake.storage.scratch import materialize, save_with_metrics

TILE_ROWS = 256


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    Adaptive query execution detects skew from a task's input size, so it misses keys with a huge output. Here the
    distinct right rows of a skewed key are salted into tiles of about ``tile_rows`` rows, and its left rows are
    replicated to every tile. ``right`` is read twice, so it should be materialised.
    """
    on = list(on)
    tiles_per_key = right.groupBy(*on).agg(ceil(count("*") / tile_rows).alias("_tiles"))
    skewed_keys, (skewed_key_count,) = save_with_metrics(
        tiles_per_key.filter("_tiles > 1"), "count(*)"
    )
    if not skewed_key_count:
        return left.join(right, on)
    tile_count = coalesce("_tiles", lit(1))
    salted = right.join(skewed_keys, on, "left").withColumn(
        "_tile", pmod(xxhash64(*right.columns), tile_count)
    )
    replicated = left.join(skewed_keys, on, "left").hint("rebalance")
    replicated = replicated.withColumn(
        "_tile", explode(sequence(lit(0), tile_count - 1))
    )
    return (
        replicated.drop("_tiles")
        .join(salted.drop("_tiles").hint("merge"), [*on, "_tile"])
        .drop("_tile")
    )


def find_pairs_by_key(
    df: DataFrame, key_cols: Sequence[str], id_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of rows sharing a key once, as the key and structs ``a`` and ``b``; ``a`` has the smaller ID."""
    payload = struct(*(name for name in df.columns if name not in key_cols))
    joined = tiled_join(
        df.select(*key_cols, payload.alias("a")),
        df.select(*key_cols, payload.alias("b")),
        key_cols,
        tile_rows,
    )
    return joined.filter(f"a.{id_col} < b.{id_col}")


def find_pairs_within_one_edit(
    df: DataFrame, id_col: str, text_col: str, block_col: str
) -> DataFrame:
    """Find pairs of rows with the same blocking key whose texts have a Levenshtein distance of at most one.

    Returns ``id_a``, ``id_b``, the column named by ``block_col``, and ``distance``. Each distinct text is expanded
    into patterns with a wildcard replacing a character or inserted between two. Two texts share a pattern only if
    they are at most one edit apart, so even a block that contains most rows produces no false candidates.
    """
    records = materialize(
        df.select(id_col, block_col, text_col).toDF("id", "block", "text")
    )
    patterns = (
        records.select("block", "text")
        .distinct()
        .selectExpr("*", "explode(sequence(0, 2 * length(text))) AS slot")
        .selectExpr(
            "block",
            "text",
            "xxhash64(block, left(text, slot DIV 2), substr(text, (slot + 1) DIV 2 + 1)) AS pattern",
        )
    )
    similar_texts = (
        find_pairs_by_key(
            materialize(find_duplicate_candidates(patterns, ["pattern"])),
            ["block", "pattern"],
            "text",
        )
        .selectExpr("block", "a.text", "b.text AS other_text")
        .distinct()
        .filter("levenshtein(text, other_text, 1) = 1")
    )
    other_records = records.selectExpr("id AS other_id", "block", "text AS other_text")
    fuzzy_matches = tiled_join(
        similar_texts.join(records, ["block", "text"]),
        other_records,
        ["block", "other_text"],
    )
    exact_matches = find_pairs_by_key(records, ["block", "text"], "id")
    return (
        exact_matches.selectExpr(
            "a.id AS id_a", "b.id AS id_b", "block", "0 AS distance"
        )
        .union(
            fuzzy_matches.selectExpr(
                "least(id, other_id)", "greatest(id, other_id)", "block", "1"
            )
        )
        .withColumnRenamed("block", block_col)
    )


def find_pairs_within_km(
    df: DataFrame, id_col: str, lat_col: str, lon_col: str, radius_km: float
) -> DataFrame:
    """Find pairs of points at most ``radius_km`` apart, as ``id_a``, ``id_b`` and ``distance_km``.

    Each point is assigned to every 3D grid cell that intersects its bounding box, which is one radius wide. The boxes
    of a nearby pair overlap, and only the cell where the overlap begins emits the pair, which avoids duplicates.
    """
    # Pad by one metre so that rounding errors cannot exclude a pair that is exactly one radius apart.
    half_width = radius_km / 2 + 0.001
    cell_size = 4 * half_width
    coords = dict(zip("xyz", to_cartesian_km(col(lat_col), col(lon_col))))
    points = df.select(
        col(id_col).alias("id"),
        col(lat_col).alias("north"),
        col(lon_col).alias("east"),
        *(
            floor((coord - half_width) / cell_size).alias(f"first_{axis}")
            for axis, coord in coords.items()
        ),
        *(
            floor((coord + half_width) / cell_size).alias(f"last_{axis}")
            for axis, coord in coords.items()
        ),
    )
    for axis in coords:
        points = points.withColumn(
            axis, explode(sequence(f"first_{axis}", f"last_{axis}"))
        ).drop(f"last_{axis}")
    distance = great_circle_km(*map(col, ("a.north", "a.east", "b.north", "b.east")))
    return (
        find_pairs_by_key(materialize(points), list(coords), "id")
        .filter(
            " AND ".join(
                f"{axis} = greatest(a.first_{axis}, b.first_{axis})" for axis in coords
            )
        )
        .select(
            col("a.id").alias("id_a"),
            col("b.id").alias("id_b"),
            distance.alias("distance_km"),
        )
        .filter(col("distance_km") <= radius_km)
    )
