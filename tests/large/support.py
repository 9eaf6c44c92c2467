"""Spark configuration and shuffle metrics for large-input tests."""

from __future__ import annotations

from pyspark.sql import DataFrame

LARGE_INPUT_CONF = {
    "pitlake.largeInputBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and sum the records written by all shuffles whose schema includes ``column``."""

    def count_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_subtree(node.plan())
        shuffles_column = node_type == "ShuffleExchangeExec" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())
