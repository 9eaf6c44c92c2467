"""Deterministic deduplication that does not depend on input row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from pitlake.operators.columns import nested_paths, quoted
from pitlake.operators.prefilter import apply_to_duplicate_candidates


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order``, with a 1-based row number in ``rank_col``.

    Spark applies this limit in every task before the shuffle, so a skewed group shuffles at most ``n`` rows per
    task. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    window = Window.partitionBy(*map(quoted, group_cols)).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{quoted(rank_col)} <= {n:d}"
    )


def deduplicate_by_precedence(
    df: DataFrame, key_cols: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest row per key by ``precedence``. Nulls rank lowest and structs compare field by field.

    Null is treated as a key value. If ``precedence`` is empty, an arbitrary row is kept for each key. For large
    tables, only rows with potentially duplicate keys are sorted and shuffled.
    """
    order = [desc(path) for path in nested_paths(df.schema, precedence)] or [lit(0)]
    return apply_to_duplicate_candidates(
        df,
        key_cols,
        lambda candidates: top_per_group(candidates, key_cols, order, 1, "_place").drop(
            "_place"
        ),
    )
