"""Skew-safe window calculations for groups that may be too large for one task.

A standard window sends an entire group to one task. Here each group is split into ordered blocks. One window runs
within each block, a second runs over one summary row per block, and the carry-in from preceding blocks is then
joined back to each block. The results are identical to those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    flatten,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    row_number,
    struct,
    when,
    xxhash64,
)

from pitlake.storage.scratch import materialize
from pitlake.storage.sizing import is_large, sized_for

ROWS_PER_WINDOW = 200_000


def with_skew_flag(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add a ``_crowded`` flag to mark rows whose group is too large for a standard window.

    Only a few groups can be that large, so their keys are safe to broadcast.
    """
    group_sizes = df.groupBy(xxhash64(lit(0), *group_cols).alias("_group")).count()
    skewed_groups = group_sizes.filter(col("count") > ROWS_PER_WINDOW).select("_group")
    joined = df.join(
        broadcast(skewed_groups), xxhash64(lit(0), *group_cols) == col("_group"), "left"
    )
    return joined.withColumn("_crowded", isnotnull("_group")).drop("_group")


@dataclass(frozen=True)
class Ordering:
    """A strict row ordering, defined by the ``order`` columns within each ``group``.

    ``block`` lists SQL expressions that bucket the order columns, such as ``day DIV 7`` for ``day``. They must
    preserve the sort order but may introduce ties. Group, order and block values must not be null.
    """

    group: Sequence[str]
    order: Sequence[str]
    block: Sequence[str]
    descending: bool = False

    def running_sum(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the running sum of the non-null ``value_col`` within each group, including the current row."""
        return self._running(
            df,
            value_col,
            output_col,
            F.sum,
            lambda local, carry: coalesce(carry + local, local),
        )

    def running_max(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add the running maximum of ``value_col`` within each group, including the current row."""
        return self._running(df, value_col, output_col, F.max, greatest)

    def runs(
        self, df: DataFrame, value_col: str, summed: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per run of consecutive equal ``value_col`` values in each group (gaps and islands).

        Each row has the 1-based ``run`` number, its ``length``, ``opening`` and ``closing`` structs with the order
        columns of its first and last rows, and the totals of the ``summed`` columns.
        """
        block_window = self._within_block()
        summary_window = self._across_blocks()
        value_struct = struct(value_col)
        position = struct(*self.order)
        earliest, latest = (F.max, F.min) if self.descending else (F.min, F.max)
        aggregations = [
            F.sum("length").alias("length"),
            earliest("opening").alias("opening"),
        ]
        aggregations += [
            latest("closing").alias("closing"),
            *(F.sum(name).alias(name) for name in summed),
        ]
        blocked = self._blocked_where_crowded(df) if is_large(df) else self._blocked(df)
        flagged = blocked.withColumn(
            "_starts", ~value_struct.eqNullSafe(lag(value_struct).over(block_window))
        )
        with sized_for(df):
            partial_runs = materialize(
                flagged.withColumn(
                    "run", count_if("_starts").over(_cumulative_window(block_window, 0))
                )
                .withColumns(
                    {"length": lit(1), "opening": position, "closing": position}
                )
                .groupBy(*self._block_key, "run", value_col)
                .agg(*aggregations)
            )
        summaries = partial_runs.groupBy(*self._block_key).agg(
            min_by(value_struct, "run").alias("_first"),
            max_by(value_struct, "run").alias("_last"),
            F.max("run").alias("_runs"),
        )
        continues_run = (
            col("_first").eqNullSafe(lag("_last").over(summary_window)).cast("bigint")
        )
        summaries = summaries.withColumn("_new_runs", col("_runs") - continues_run)
        offset = F.sum("_new_runs").over(_cumulative_window(summary_window, 0)) - col(
            "_runs"
        )
        numbered = self._carry(
            partial_runs,
            summaries,
            {"_offset": offset},
            {"run": expr("run + coalesce(_offset, 0)")},
        )
        return numbered.groupBy(*self.group, "run", value_col).agg(*aggregations)

    def trailing(
        self,
        df: DataFrame,
        value_col: str,
        length: int,
        recent_col: str,
        count_col: str,
    ) -> DataFrame:
        """Add lookback columns that exclude the current row.

        ``count_col`` is the number of preceding rows in the group, and ``recent_col`` is an array of the values
        from the last ``length`` of those rows, most recent first.
        """
        block_window = self._within_block()
        summary_window = self._across_blocks()
        prior_count = row_number().over(block_window) - 1
        lags = array(
            *(
                lag(value_col, offset).over(block_window)
                for offset in range(1, length + 1)
            )
        )
        partial_df = self._blocked(df).withColumns(
            {
                count_col: prior_count.cast("bigint"),
                recent_col: F.slice(lags, 1, prior_count),
            }
        )
        # Only the last row of each block is needed, and reusing the block window finds it without another shuffle.
        summaries = partial_df.withColumn(
            "_is_last", lead(lit(True)).over(block_window).isNull()
        ).filter("_is_last")
        summaries = summaries.withColumn(
            "_tail", F.slice(concat(array(value_col), recent_col), 1, length)
        )
        tails = reverse(
            collect_list("_tail").over(summary_window.rowsBetween(-length, -1))
        )
        carry_exprs = {
            "_rows": coalesce(
                F.sum(col(count_col) + 1).over(_cumulative_window(summary_window, -1)),
                lit(0),
            ),
            "_values": F.slice(flatten(tails), 1, length),
        }
        result_exprs = {
            count_col: col(count_col) + col("_rows"),
            recent_col: F.slice(concat(recent_col, "_values"), 1, length),
        }
        return self._carry(partial_df, summaries, carry_exprs, result_exprs)

    def _running(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        aggregate: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        block_window = self._within_block()
        partial_df = self._blocked(df).withColumn(
            output_col, aggregate(value_col).over(_cumulative_window(block_window, 0))
        )
        summaries = partial_df.withColumn(
            "_is_last", lead(lit(True)).over(block_window).isNull()
        ).filter("_is_last")
        carry_exprs = {
            "_carried": aggregate(output_col).over(
                _cumulative_window(self._across_blocks(), -1)
            )
        }
        return self._carry(
            partial_df,
            summaries,
            carry_exprs,
            {output_col: combine(col(output_col), col("_carried"))},
        )

    @property
    def _block_columns(self) -> list[str]:
        return [f"_block_{index}" for index in range(len(self.block))]

    @property
    def _block_key(self) -> list[str]:
        return [*self.group, *self._block_columns]

    def _blocked(self, df: DataFrame) -> DataFrame:
        return df.withColumns(dict(zip(self._block_columns, map(expr, self.block))))

    def _blocked_where_crowded(self, df: DataFrame) -> DataFrame:
        """Split only skewed groups into blocks.

        Every other group gets a single null block, so it has one summary row however sparse its order values are.
        """
        block_exprs = (when(col("_crowded"), expr(block)) for block in self.block)
        return (
            with_skew_flag(df, self.group)
            .withColumns(dict(zip(self._block_columns, block_exprs)))
            .drop("_crowded")
        )

    def _sorted(self, columns: Sequence[str]) -> list[Column | str]:
        return [desc(name) if self.descending else name for name in columns]

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self._block_key).orderBy(*self._sorted(self.order))

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(
            *self._sorted(self._block_columns)
        )

    def _carry(
        self,
        partial_df: DataFrame,
        summaries: DataFrame,
        carry_exprs: dict[str, Column],
        result_exprs: dict[str, Column],
    ) -> DataFrame:
        """Evaluate ``carry_exprs`` on the block summaries, join them to each block, and apply ``result_exprs``."""
        carry_in = summaries.withColumns(carry_exprs).select(
            *self._block_key, *carry_exprs
        )
        result_df = partial_df.join(carry_in, self._block_key, "left").withColumns(
            result_exprs
        )
        return result_df.select(
            *(name for name in partial_df.columns if name not in self._block_columns)
        )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def rank_by_score(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return each distinct score per group with its rank: 1 plus the number of rows with a higher score.

    Rows are counted per score first to avoid sorting the input. Join the result back on ``group_cols`` and
    ``score_cols``. Score columns must not be null, and the first must be numeric.
    """
    counts = df.groupBy(*group_cols, *score_cols).agg(count("*").alias("_tied"))
    ordering = Ordering(
        group_cols, score_cols, block=[f"rint({score_cols[0]})"], descending=True
    )
    cumulative_counts = ordering.running_sum(counts, "_tied", "_at_least")
    return cumulative_counts.select(
        *group_cols, *score_cols, expr("_at_least - _tied + 1").alias(output_col)
    )
