"""Change detection and SCD Type 2 history across batches.

The operators expect one row per key and batch, so the size of each key's window is bounded by the number of batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from pitlake.operators.columns import quoted
from pitlake.operators.prefilter import apply_to_duplicate_candidates


def detect_changes(
    versions: DataFrame, key_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's first version and every later version in which a tracked column changed.

    Adds ``previous``, a struct of the previous tracked values, and ``changed_columns``, an array of the changed
    column names. Both are null for a first version. Comparisons are null-safe.
    """
    window = Window.partitionBy(*key_cols).orderBy("batch_id")
    changed_names = [
        when(expr(f"NOT {quoted(name)} <=> previous.{quoted(name)}"), name)
        for name in tracked_cols
    ]
    values = struct(*map(quoted, tracked_cols))
    return (
        apply_to_duplicate_candidates(
            versions,
            key_cols,
            lambda df: df.withColumn("previous", lag(values).over(window)),
        )
        .filter(~values.eqNullSafe(col("previous")))
        .withColumn(
            "changed_columns",
            when(isnotnull("previous"), array_compact(array(*changed_names))),
        )
    )


def build_scd2_history(
    versions: DataFrame, key_cols: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with a version number and batch validity range for each state of a key."""
    window = Window.partitionBy(*key_cols).orderBy("batch_id")
    history = detect_changes(versions, key_cols, tracked_cols).select(
        *key_cols,
        row_number().over(window).alias("version"),
        *tracked_cols,
        col("batch_id").alias("valid_from_batch"),
        lead("batch_id").over(window).alias("valid_to_batch"),
    )
    return history.withColumn("is_current", isnull("valid_to_batch"))
