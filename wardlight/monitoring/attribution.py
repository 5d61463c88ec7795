"""Exact SHAP values for a tree ensemble's log-odds.

Features outside a coalition are marginalized along each path, weighting branches by the fraction of training rows
that took them (Lundberg et al., 2020). Each leaf is then a product with one factor per feature on its path. The
Shapley value of a product is the integral of a polynomial, which a few quadrature points evaluate exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.values import literal
from wardlight.models.risk_model import RiskModel
from wardlight.models.trees import TreeEnsemble

# For one feature on a leaf's path: the interval (low, high] that satisfies its splits, and the fraction of
# training rows that followed them (cover).
PathCondition = tuple[float, float, float]
Leaf = tuple[float, dict[int, PathCondition]]


def extract_leaves(
    trees: TreeEnsemble, load_nodes: Callable[[int], DataFrame]
) -> list[Leaf]:
    """Extract each leaf's log-odds contribution and path conditions, keyed by feature index, from the saved nodes."""
    leaves = []
    for stage_index, stage in enumerate(trees.stages):
        rows = load_nodes(stage_index).collect()
        for tree_index in range(len(stage)):
            nodes = {
                row.nodeData.id: row.nodeData
                for row in rows
                if row.treeID == tree_index
            }
            for leaf_index, (prediction, path) in enumerate(_iter_leaves(nodes)):
                leaves.append(
                    (
                        trees.link.slope
                        * stage.value_of(tree_index, leaf_index, prediction),
                        path,
                    )
                )
    return leaves


def _iter_leaves(nodes: Mapping[int, Row]) -> Iterator[Leaf]:
    stack = [(nodes[0], {})]
    while stack:
        node, path = stack.pop()
        if node.leftChild < 0:
            yield node.prediction, path
            continue
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high, cover = path.get(feature, (-math.inf, math.inf, 1.0))
        left = nodes[node.leftChild]
        right = nodes[node.rightChild]
        left_fraction = left.rawCount / (left.rawCount + right.rawCount)
        stack.append(
            (
                right,
                path
                | {feature: (max(low, threshold), high, cover * (1 - left_fraction))},
            )
        )
        stack.append(
            (left, path | {feature: (low, min(high, threshold), cover * left_fraction)})
        )


def shap_values(
    feature_values: Column, leaves: list[Leaf], num_features: int
) -> Column:
    """Compute per-feature SHAP values for an array column of `num_features` encoded feature values."""

    @F.arrow_udf("array<double>")
    def shapley(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        points, weights = np.polynomial.legendre.leggauss(
            max(len(path) for _, path in leaves) // 2 + 1
        )
        inclusion_probs = (points[:, None] + 1) / 2
        weights = weights[:, None] / 2
        for batch in batches:
            columns = batch.flatten().to_numpy().reshape(-1, num_features).T
            contributions = np.zeros(columns.shape)
            for leaf_value, path in leaves:
                deltas = {
                    feature: ((low < columns[feature]) & (columns[feature] <= high))
                    - cover
                    for feature, (low, high, cover) in path.items()
                }
                for feature, delta in deltas.items():
                    other_factors = (
                        path[other][2] + inclusion_probs * deltas[other]
                        for other in path
                        if other != feature
                    )
                    contributions[feature] += (
                        leaf_value
                        * delta
                        * math.prod(other_factors, start=weights).sum(axis=0)
                    )
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * num_features,
                contributions.T.ravel(),
            )

    return shapley(feature_values)


def with_top_contributors(
    features_df: DataFrame, model: RiskModel, leaves: list[Leaf], top_k: int
) -> DataFrame:
    """Add uncalibrated `log_odds`, split into a base value, the `top_k` positive contributions and the remainder."""
    feature_names = model.encoding.features
    link = model.trees.link
    base_value = link.intercept + sum(
        value * math.prod(cover for _, _, cover in path.values())
        for value, path in leaves
    )
    used_features = sorted({feature for _, path in leaves for feature in path}) or [0]
    struct_exprs = ", ".join(
        f"struct(-_shares[{feature}] AS lowering, {literal(feature_names[feature])} AS name, double(`{feature_names[feature]}`) AS value)"
        for feature in used_features
    )
    shap_col = shap_values(
        model.encoding.values(features_df), leaves, len(feature_names)
    ).alias("_shares")
    return (
        model.trees.with_margin(
            features_df.select("*", model.encoding.vector(features_df), shap_col)
        )
        .selectExpr(
            "*",
            f"slice(sort_array(filter(array({struct_exprs}), each -> each.lowering < 0)), 1, {top_k}) AS _top",
        )
        .selectExpr(
            *features_df.columns,
            f"{link.log_odds('_margin')} AS log_odds",
            f"{literal(base_value)} AS base_log_odds",
            "_top.name AS driver_features",
            "_top.value AS driver_values",
            "transform(_top, entry -> -entry.lowering) AS driver_contributions",
            "aggregate(concat(_shares, _top.lowering), 0D, (total, share) -> total + share) AS other_contribution",
        )
    )
