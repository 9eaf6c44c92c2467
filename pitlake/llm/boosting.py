"""Gradient-boosted trees for binary classification, trained and applied using only DataFrame operations.

Features are binned by quantile and identical rows are aggregated into counts. Each tree level then takes one
aggregation of gradients by node, feature and value, and the trained model is a single SQL expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    percentile,
    posexplode,
)

from pitlake.storage.scratch import intermediates, save_with_metrics

_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters: tree count and depth, learning rate, L2 penalty on leaf values and quantile bins per feature."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    l2: float = 1.0
    bins: int = 32


@dataclass
class Tree:
    """A decision tree. Node ``n`` has children ``2n`` and ``2n + 1``; rows at or below the threshold go to ``2n``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, numbered: bool = False, node: int = 1) -> str:
        """Return a SQL expression for a row's leaf value, or for the leaf's node id if ``numbered`` is set."""
        if node not in self.splits:
            return str(node) if numbered else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        return f"if(`{feature}` <= {threshold!r}D, {self.sql(numbered, 2 * node)}, {self.sql(numbered, 2 * node + 1)})"


@dataclass(frozen=True)
class Forest:
    """An additive tree ensemble on the log-odds scale."""

    base: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability. Feature columns must have the same names as in training."""
        return expr(
            f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *(tree.sql() for tree in self.trees)])})))"
        )


def train_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Minimise the log loss of a boolean ``label`` by Newton boosting. ``train_df`` is a bounded sample without nulls.

    Ties between splits are broken by feature order, then lowest threshold. An empty training set gives a model that
    always predicts 0.5.
    """
    with intermediates(train_df.sparkSession) as save:
        feature_columns = [col(name).cast("double") for name in features]
        train_df, (num_rows, num_positive) = save_with_metrics(
            train_df.select(*feature_columns, col(label).alias("_yes")),
            "count(*)",
            "count_if(_yes)",
            save=save,
        )
        forest = Forest(
            math.log((num_positive + 0.5) / (num_rows - num_positive + 0.5))
        )
        if num_positive in (0, num_rows):
            return forest
        quantile_levels = [i / params.bins for i in range(params.bins)]
        quantiles = train_df.agg(
            *(percentile(name, quantile_levels) for name in features)
        ).first()
        binned_columns = [
            _round_up_to_bin_edge(name, edges).alias(name)
            for name, edges in zip(features, quantiles)
        ]
        counts_df = train_df.groupBy(*binned_columns).agg(
            count("*").alias("_rows"), count_if("_yes").alias("_yes")
        )
        counts_df = save(counts_df.coalesce(num_rows // _ROWS_PER_TASK + 1)).coalesce(
            num_rows // _ROWS_PER_TASK + 1
        )
        for _ in range(params.trees):
            forest = Forest(
                forest.base,
                (*forest.trees, _grow_tree(counts_df, features, forest, params)),
            )
    return forest


def _round_up_to_bin_edge(name: str, edges: Sequence[float]) -> Column:
    cases = " ".join(
        f"WHEN `{name}` <= {edge!r}D THEN {edge!r}D" for edge in sorted(set(edges))
    )
    return expr(f"CASE {cases} ELSE double('inf') END")


def _grow_tree(
    counts_df: DataFrame,
    features: Sequence[str],
    forest: Forest,
    params: BoostingParams,
) -> Tree:
    predictions_df = counts_df.withColumn("_p", forest.probability())
    tree = Tree()
    for level in range(params.depth):
        histogram_df = (
            predictions_df.select(
                expr(tree.sql(numbered=True)).alias("node"),
                expr("_rows * _p - _yes").alias("slope"),
                expr("_rows * _p * (1 - _p)").alias("curvature"),
                array(*features).alias("values"),
            )
            .select(
                "node",
                "slope",
                "curvature",
                posexplode("values").alias("feature", "value"),
            )
            .groupBy("node", "feature", "value")
            .sum("slope", "curvature")
        )
        node_histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, *bin_stats in sorted(histogram_df.collect()):
            if node >= 2**level:
                node_histograms[node][features[feature_index]].append(bin_stats)
        for node, feature_histograms in node_histograms.items():
            _split(tree, node, feature_histograms, params)
    return tree


def _split(
    tree: Tree, node: int, feature_histograms: dict[str, list], params: BoostingParams
) -> None:
    """Apply the highest-gain split to a leaf, if any split reduces the loss."""
    best_gain = 1e-6
    for feature, bins in feature_histograms.items():
        gradient = sum(bin_stats[1] for bin_stats in bins)
        hessian = sum(bin_stats[2] for bin_stats in bins)
        left_gradient = left_hessian = 0.0
        for threshold, bin_gradient, bin_hessian in bins[:-1]:
            left_gradient = left_gradient + bin_gradient
            left_hessian = left_hessian + bin_hessian
            child_stats = (left_gradient, left_hessian), (
                gradient - left_gradient,
                hessian - left_hessian,
            )
            gain = sum(
                g * g / (h + params.l2) for g, h in child_stats
            ) - gradient * gradient / (hessian + params.l2)
            # The tolerance stops floating-point error in the sums from breaking ties between equal splits.
            if gain > best_gain * (1 + 1e-9):
                best_gain, tree.splits[node] = gain, (feature, threshold)
                for child, (g, h) in enumerate(child_stats, 2 * node):
                    tree.values[child] = -params.learning_rate * g / (h + params.l2)
