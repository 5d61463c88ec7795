"""Histogram-based gradient boosting that trains many large folds in shared passes over the data.

Folds overlap, so fitting them separately bins, copies and reads the same rows many times. Here the rows are indexed
once, in a cached table with a column per feature. One Spark job per tree level reads only the columns that it needs
and builds the residual histograms of all folds; only those histograms are collected to the driver.

The loss, step sizes and split selection match Spark ML's `GBTClassifier`, and the result is a model of that class.
Each fold's bins are computed from its own rows, and sums are exact. A fit therefore depends neither on the other folds
nor on row order or partitioning.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.values import is_in, literal, map_lookup
from wardlight.models.histograms import (
    BINS,
    RESIDUAL_STEP,
    BoostingState,
    Split,
    column_of,
    index_blocks,
    sum_bins,
)
from wardlight.models.training_set import VECTOR, TrainingSet, get_num_features
from wardlight.models.trees import GradientStage, TreeEnsemble, TreeSettings
from wardlight.operators.folds import SEED, FoldSize
from wardlight.operators.frames import create_local_frame
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.scratch import new_scratch_folder

# Spark ML fits this many rows in two tasks, so joint training gains little at or below this size.
_FEWEST_ROWS = 50_000
# Each pass re-applies the earlier trees and scans all rows per node, which only pays off for a few shallow trees.
_MOST_TREES, _GREATEST_DEPTH = 100, 3
# Sample size for the bin thresholds, matching Spark ML. Training itself uses every row.
_ROWS_FOR_THRESHOLDS = 10_000
_TASKS_PER_CORE = 2

_ENSEMBLE_CLASS = "classification.GBTClassificationModel"
_TREE_CLASS = "regression.DecisionTreeRegressionModel"
_SAVED_WEIGHTS = "treeID int, metadata string, weights double"
_SAVED_NODES = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """A tree node, with the number of `rows` that reach it and the sum of their `residuals`."""

    rows: int
    residuals: float
    split: Split | None = None
    gain: float = -1.0


# The root is node 1, and the children of node n are 2n and 2n + 1.
_Tree = dict[int, _Node]


def can_fit_jointly(size: FoldSize, settings: TreeSettings) -> bool:
    """Return whether `fit_jointly` supports a fold. Other folds are ignored, so the same rows give the same trees."""
    is_standard_gbt = (
        not settings.l2_penalty and not settings.rescale and settings.row_fraction == 1
    )
    is_small_model = (
        0 < settings.n_trees <= _MOST_TREES and 0 < settings.depth <= _GREATEST_DEPTH
    )
    return (
        is_standard_gbt
        and is_small_model
        and size.has_both_classes
        and size.train_size > _FEWEST_ROWS
    )


def fit_jointly(
    training_set: TrainingSet,
    target: str,
    folds: Sequence[FoldSize],
    settings: TreeSettings,
) -> list[TreeEnsemble]:
    """Fit one tree ensemble per fold, using all of that fold's training rows."""
    if not folds:
        return []
    spark = training_set.rows.sparkSession
    width = get_num_features(training_set.rows)
    fold_parts = [frozenset(training_set.parts[size.fold.trains]) for size in folds]
    train_df = training_set.rows.filter(
        is_in("_part", sorted(frozenset.union(*fold_parts)))
    )
    thresholds = _thresholds(
        train_df, training_set.key, fold_parts, [size.train_size for size in folds]
    )
    schema = ", ".join(
        [
            "part int, labels binary",
            *(f"{column_of(feature)} binary" for feature in range(width)),
        ]
    )
    values_df = train_df.select("_part", target, vector_to_array(VECTOR)).toDF(
        "part", "label", "values"
    )
    blocks_df = values_df.mapInArrow(
        partial(index_blocks, thresholds=thresholds), schema
    ).persist()
    try:
        blocks_df.count()
        ensembles = _boost(blocks_df, fold_parts, thresholds, settings)
    finally:
        blocks_df.unpersist()
    models = run_concurrently(
        spark,
        [
            partial(_to_spark_model, spark, trees, settings, width)
            for trees in ensembles
        ],
    )
    return [TreeEnsemble((GradientStage(model),)) for model in models]


def _thresholds(
    rows: DataFrame,
    key: Sequence[str],
    fold_parts: Sequence[frozenset],
    sizes: Sequence[int],
) -> np.ndarray:
    """Compute bin upper bounds by fold and feature. Sampling is by key hash, so the folds' samples mostly overlap."""
    fractions = [_ROWS_FOR_THRESHOLDS / size for size in sizes]
    max_fractions = {
        part: fraction
        for fraction, parts in sorted(
            zip(fractions, map(sorted, fold_parts), strict=True)
        )
        for part in parts
    }
    hash_expr = f"shiftrightunsigned(xxhash64({', '.join(key)}), 11) / {literal(2.0**53)} AS _draw"
    sample_df = rows.selectExpr("_part", hash_expr, VECTOR).filter(
        f"_draw < {map_lookup('_part', max_fractions)}"
    )
    part_ids, hashes, values = (
        sample_df.select("_part", "_draw", vector_to_array(VECTOR)).toArrow().columns
    )
    values = (
        values.combine_chunks().flatten().to_numpy().reshape(-1, get_num_features(rows))
    )
    return np.array(
        [
            [
                _bin_upper_bounds(column)
                for column in values[
                    np.isin(part_ids, list(parts)) & (hashes.to_numpy() < fraction)
                ].T
            ]
            for parts, fraction in zip(fold_parts, fractions, strict=True)
        ]
    )


def _bin_upper_bounds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values, only at quantiles if there are many. Unused bins end at infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    bounds = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) > BINS:
        # A frequent value cannot be split across bins, so cap its count to stop it from using up several of them.
        cumulative_counts = np.cumsum(np.minimum(counts, len(values) / BINS))
        quantile_idx = np.unique(
            np.searchsorted(
                cumulative_counts, cumulative_counts[-1] * np.arange(1, BINS) / BINS
            )
        )
        bounds = bounds[np.unique(np.minimum(quantile_idx, len(bounds) - 1))]
    return np.pad(bounds, (0, BINS - 1 - len(bounds)), constant_values=np.inf)


def _boost(
    blocks: DataFrame,
    fold_parts: Sequence[frozenset],
    thresholds: np.ndarray,
    settings: TreeSettings,
) -> list[list[_Tree]]:
    width = thresholds.shape[1]
    num_tasks = _TASKS_PER_CORE * blocks.sparkSession.sparkContext.defaultParallelism
    ensembles = [[] for _ in fold_parts]
    decision_tables = [[] for _ in fold_parts]
    used_features = set()
    for tree_index in range(settings.n_trees):
        trees, paths = [{} for _ in fold_parts], [{1: ()} for _ in fold_parts]
        for _ in range(settings.depth):
            node_features = {
                node: _draw(tree_index, node, width, settings)
                for fold_paths in paths
                for node in fold_paths
            }
            if not node_features:
                break
            projected_df = blocks.select(
                "part",
                "labels",
                *map(column_of, sorted(used_features.union(*node_features.values()))),
            )
            build_histograms = partial(
                sum_bins,
                folds=list(map(BoostingState, fold_parts, decision_tables, paths)),
                drawn=node_features,
            )
            # Coalesce so that the data collected to the driver scales with the cluster size, not the row count.
            histograms_df = projected_df.coalesce(num_tasks).mapInArrow(
                build_histograms, "fold bigint, node bigint, sums binary"
            )
            histograms = {}
            for fold, node, sums in histograms_df.collect():
                histograms[fold, node] = histograms.get(
                    (fold, node), 0
                ) + np.frombuffer(sums, np.int64).reshape(2, -1)
            parent_paths, paths = paths, [{} for _ in fold_parts]
            for (fold, node), sums in histograms.items():
                if split := _split_node(
                    trees[fold],
                    node,
                    sums,
                    node_features[node],
                    thresholds[fold],
                    settings.min_leaf_rows,
                ):
                    used_features.add(split.feature)
                    for is_right in (False, True):
                        paths[fold][2 * node + is_right] = (
                            *parent_paths[fold][node],
                            (split, is_right),
                        )
        for fold, tree in enumerate(trees):
            ensembles[fold].append(tree)
            decision_tables[fold].append(
                _to_decision_table(tree, _weight(tree_index, settings))
            )
    return ensembles


def _weight(tree_index: int, settings: TreeSettings) -> float:
    return float(settings.learning_rate) if tree_index else 1.0


def _draw(
    tree_index: int, node: int, width: int, settings: TreeSettings
) -> tuple[int, ...]:
    """Sample the candidate split features for a node."""
    shuffled = np.random.default_rng([SEED, tree_index, node]).permutation(width)
    return tuple(
        sorted(shuffled[: math.ceil(settings.column_fraction * width)].tolist())
    )


def _split_node(
    tree: _Tree,
    node: int,
    sums: np.ndarray,
    features: Sequence[int],
    thresholds: np.ndarray,
    min_rows: int,
) -> Split | None:
    """Add a node to the tree and, if any split reduces residual variance, apply the best one and add its children."""
    totals = sums[:, -1, None, None]
    cumulative = sums[:, :-1].reshape(2, -1, BINS).cumsum(axis=2)
    bounds = thresholds[list(features)]
    left = cumulative[:, :, :-1] + (totals - cumulative[:, :, -1:]) * (bounds >= 0)
    right = totals - left
    means = [side[1] / np.maximum(side[0], 1) * RESIDUAL_STEP for side in (left, right)]
    gains = (left[0] / totals[0]) * (right[0] / totals[0]) * (means[0] - means[1]) ** 2
    gains[np.minimum(left[0], right[0]) < min_rows] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    tree[node] = _Node(int(sums[0, -1]), float(sums[1, -1] * RESIDUAL_STEP))
    if gains[best] > 0:
        tree[node].split = Split(features[best[0]], int(best[1]), float(bounds[best]))
        tree[node].gain = float(gains[best])
        for child, (counts, residuals) in enumerate((left, right), 2 * node):
            tree[child] = _Node(
                int(counts[best]), float(residuals[best] * RESIDUAL_STEP)
            )
    return tree[node].split


def _to_decision_table(tree: _Tree, weight: float) -> tuple[list[Split], np.ndarray]:
    """Convert a tree to the format used by `BoostingState.finished`."""
    internal_nodes = [node for node in sorted(tree) if tree[node].split]

    def get_leaf_value(bitmask: int) -> float:
        node = 1
        while node in internal_nodes:
            node = 2 * node + (bitmask >> internal_nodes.index(node) & 1)
        return weight * (tree[node].residuals / tree[node].rows)

    return [tree[node].split for node in internal_nodes], np.array(
        [get_leaf_value(bitmask) for bitmask in range(1 << len(internal_nodes))]
    )


def _to_spark_nodes(tree: _Tree) -> list[dict]:
    """Convert a tree's nodes to Spark ML's saved format. Impurity is NaN, as split selection does not need it."""
    spark_ids = {node_id: spark_id for spark_id, node_id in enumerate(sorted(tree))}
    return [
        {
            "id": spark_ids[node_id],
            "prediction": node.residuals / node.rows,
            "impurity": math.nan,
            "impurityStats": [float(node.rows), node.residuals, math.nan],
            "rawCount": node.rows,
            "gain": node.gain,
            "leftChild": spark_ids.get(2 * node_id, -1),
            "rightChild": spark_ids.get(2 * node_id + 1, -1),
            "split": {
                "featureIndex": node.split.feature if node.split else -1,
                "leftCategoriesOrThreshold": (
                    [node.split.threshold] if node.split else []
                ),
                "numCategories": -1,
            },
        }
        for node_id, node in sorted(tree.items())
    ]


def _to_spark_model(
    spark: SparkSession, trees: list[_Tree], settings: TreeSettings, width: int
) -> GBTClassificationModel:
    """Write trees in Spark ML's saved format and load them, so they score, save and explain like a native model."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": uuid.uuid4().hex,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    model_path = partial(files.join, new_scratch_folder(spark))
    params = {
        param.name: value
        for param, value in settings.estimator().extractParamMap().items()
    }
    ensemble_metadata = build_metadata(
        _ENSEMBLE_CLASS, params, numFeatures=width, numTrees=len(trees)
    )
    create_local_frame(spark, [[ensemble_metadata]], "card string").write.text(
        model_path("metadata")
    )
    weights = [
        (tree_id, build_metadata(_TREE_CLASS, {}), _weight(tree_id, settings))
        for tree_id in range(len(trees))
    ]
    create_local_frame(spark, weights, _SAVED_WEIGHTS).coalesce(1).write.parquet(
        model_path("treesMetadata")
    )
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _to_spark_nodes(tree)
    ]
    spark.createDataFrame(pa.Table.from_pylist(nodes), _SAVED_NODES).coalesce(
        1
    ).write.parquet(model_path("data"))
    return GBTClassificationModel.load(model_path())
