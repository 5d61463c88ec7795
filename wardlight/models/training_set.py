"""Feature vector encoding and training data, partitioned so that each fold reads only its own rows."""

from __future__ import annotations

import math
import threading
import weakref
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.values import finite_or_null, is_in, literal, map_lookup, named
from wardlight.operators.folds import EMPTY_FOLD, Fold, FoldSize
from wardlight.operators.frames import require_columns
from wardlight.sources.scratch import stored

VECTOR = "_features"

_BELOW_EVERY_COUNT = -1e30
# Each tree level runs as a Spark job, so scheduling overhead dominates on small partitions. Large
# partitions must still fit in an executor's cache once binned.
_FEWEST_ROWS_PER_TASK = 25_000
_MOST_ROWS_PER_TASK = 250_000
# Encoding more rows than this saturates a cluster, and the shuffle files are three times the stored size.
# The lock serializes these writes so that only one training set's shuffle files are on disk at a time.
_LARGE_SET_ROWS = 500_000
_LARGE_SET_TURN = threading.Lock()


def get_num_features(encoded_df: DataFrame) -> int:
    """Return the length of the feature vector."""
    return encoded_df.schema[VECTOR].metadata["ml_attr"]["num_attrs"]


def _choose_num_partitions(rows: int) -> int:
    """Return a partition count of 1, 2, 6, 24, 96, etc. The steps are coarse so that most folds get the same count."""
    if rows <= 2 * _FEWEST_ROWS_PER_TASK:
        return max(1, math.ceil(rows / _FEWEST_ROWS_PER_TASK))
    num_partitions = 6
    while rows > num_partitions * _MOST_ROWS_PER_TASK:
        num_partitions *= 4
    return num_partitions


@dataclass(frozen=True)
class FeatureEncoding:
    """Encodes feature columns as a vector while keeping missing values distinguishable to a tree.

    Each column's typical value is encoded as 0 to keep vectors sparse. `measurements` are mostly null,
    so null maps to 0 and non-negative values are shifted up by one. Counts are mostly 0, so null maps to
    a sentinel below all valid values. The encoding is not fitted to the data, so it cannot cause leakage.
    """

    features: tuple[str, ...]
    measurements: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> FeatureEncoding:
        require_columns(df, features, "features")
        dtypes = dict(df.dtypes)
        return cls(
            tuple(features),
            tuple(name for name in features if dtypes[name] in ("double", "float")),
        )

    def values(self, df: DataFrame) -> Column:
        require_columns(df, self.features, "features")
        return F.expr(f"array({', '.join(map(self._encode, self.features))})")

    @property
    def metadata(self) -> dict:
        return {"ml_attr": {"num_attrs": len(self.features)}}

    def vector(self, df: DataFrame, name: str = VECTOR) -> Column:
        return array_to_vector(self.values(df)).alias(name, metadata=self.metadata)

    def _encode(self, name: str) -> str:
        value = f"double(`{name}`)"
        if name in self.measurements:
            return f"coalesce({finite_or_null(value)} + double({value} >= 0), 0D)"
        return f"coalesce({value}, {literal(_BELOW_EVERY_COUNT)})"


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Encoded `rows`, materialized once and shared by all targets, `folds` and trials.

    Rows with the same train/test membership in every fold share a `_part` value: a period for time-based folds, or a
    bucket for k-fold splits. The table is partitioned by `_part`, so partition pruning limits each read to the fold's
    training or test rows. Fits that need more than one partition read a copy persisted on executor disks, which is
    shared by all folds and targets with the same partition count.
    """

    rows: DataFrame
    key: Sequence[str]
    targets: Sequence[str]
    encoding: FeatureEncoding
    folds: Sequence[Fold]
    counts: Sequence[Row]
    parts: Mapping[str, Sequence[int]]
    _copies: dict[int, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _copying: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False
    )

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        targets: Sequence[str],
        key: Sequence[str],
        folds: Sequence[Fold],
        keep: Sequence[str] = (),
    ) -> TrainingSet:
        """Encode a materialized DataFrame, retaining its unique `key`, its `targets` and the `keep` columns."""
        encoding = FeatureEncoding.of(df, features)
        conditions = list(
            dict.fromkeys(
                condition
                for fold in (EMPTY_FOLD, *folds)
                for condition in (fold.trains, fold.tests)
            )
        )
        membership_expr = (
            "concat("
            + ", ".join(f"if({condition}, 'y', 'n')" for condition in conditions)
            + ")"
        )
        df = df.selectExpr("*", f"{membership_expr} AS _roles")
        positive_count_exprs = {target: f"count_if({target} = 1)" for target in targets}
        counts = sorted(
            df.groupBy("_roles")
            .agg(*named(_rows="count(*)", **positive_count_exprs))
            .collect()
        )
        part_id_by_membership = {
            row["_roles"]: part_id for part_id, row in enumerate(counts)
        }
        part_ids_by_condition = {
            condition: [
                part_id
                for membership, part_id in part_id_by_membership.items()
                if membership[index] == "y"
            ]
            for index, condition in enumerate(conditions)
        }

        partition_cols = named(
            _part=f"int({map_lookup('_roles', part_id_by_membership)})"
        )
        dense_df = df.select(
            *key, *keep, *targets, encoding.vector(df, "_dense"), *partition_cols
        )
        sparse_df = (
            VectorAssembler(inputCols=["_dense"], outputCol=VECTOR)
            .transform(dense_df)
            .drop("_dense")
        )
        rebalanced_df = sparse_df.withMetadata(VECTOR, encoding.metadata).hint(
            "rebalance", "_part"
        )
        if sum(row["_rows"] for row in counts) > _LARGE_SET_ROWS:
            with _LARGE_SET_TURN:
                encoded_df = stored(rebalanced_df, partition="_part", large=True)
        else:
            encoded_df = stored(rebalanced_df, partition="_part")
        return cls(
            encoded_df, key, targets, encoding, folds, counts, part_ids_by_condition
        )

    def sizes(self, target: str, folds: Sequence[Fold] | None = None) -> list[FoldSize]:
        """Return the row and positive counts for the given folds, defaulting to all folds."""

        def get_counts(condition: str) -> list[int]:
            return [
                sum(self.counts[part_id][name] for part_id in self.parts[condition])
                for name in ("_rows", target)
            ]

        return [
            FoldSize(fold, *get_counts(fold.trains), *get_counts(fold.tests))
            for fold in folds or self.folds
        ]

    @cached_property
    def _hash_sums(self) -> dict[int, Row]:
        """Exact sum of row hashes per `_part` and target, independent of row order and physical layout."""
        hashed_df = self.rows.selectExpr(
            "*", f"xxhash64({', '.join(self.key)}, {VECTOR}) AS _row"
        )
        sum_exprs = {
            target: f"sum(CAST(xxhash64(_row, {target}) AS DECIMAL(28, 0)))"
            for target in self.targets
        }
        return {
            row["_part"]: row
            for row in hashed_df.groupBy("_part").agg(*named(**sum_exprs)).collect()
        }

    def fingerprint(self, condition: str, target: str) -> str:
        """Fingerprint the keys, features and labels of a fold's train or test split, independent of other folds."""
        part_ids = self.parts[condition]
        row_count = sum(self.counts[part_id]["_rows"] for part_id in part_ids)
        return f"{self.encoding} {row_count} {sum(int(self._hash_sums[part_id][target]) for part_id in part_ids)}"

    def matching(self, condition: str, target: str) -> DataFrame:
        """Return a fold's train or test split, with the target column renamed to `label`."""
        return self._side(self.rows, condition, target)

    def for_fitting(
        self, size: FoldSize, target: str, often: bool = False
    ) -> DataFrame:
        """Return a fold's training rows, partitioned and sorted by key. Set `often` to persist even small folds.

        Seeded fits depend on this layout, so it is determined only by the rows, never by the storage layout or
        cluster size. Folds are not shuffled individually: expanding folds overlap, so their shuffle files would
        duplicate the same rows many times.
        """
        num_partitions = _choose_num_partitions(size.train_size)
        if num_partitions == 1 and not often:
            return (
                self.matching(size.fold.trains, target)
                .coalesce(1)
                .sortWithinPartitions(*self.key)
            )
        with self._copying:
            if num_partitions not in self._copies:
                matching_folds = (
                    other.fold
                    for other in self.sizes(target)
                    if _choose_num_partitions(other.train_size) == num_partitions
                )
                part_ids = sorted(
                    {
                        part_id
                        for fold in matching_folds
                        for part_id in self.parts[fold.trains]
                    }
                )
                self._copies[num_partitions] = self._copy(part_ids, num_partitions)
        return self._side(self._copies[num_partitions], size.fold.trains, target)

    def _copy(self, part_ids: Sequence[int], num_partitions: int) -> DataFrame:
        """Repartition the rows in `part_ids` by key and persist them for the lifetime of this training set.

        The copy is disk-only to leave memory free for model fitting.
        """
        repartitioned_df = (
            self.rows.filter(is_in("_part", part_ids))
            .repartition(num_partitions, *self.key)
            .sortWithinPartitions(*self.key)
        )
        repartitioned_df.persist(StorageLevel.DISK_ONLY)
        # Unpersist on a separate thread: GC can run during another Spark call, and that thread cannot make a nested one.
        weakref.finalize(
            self, threading.Thread(target=repartitioned_df.unpersist, daemon=True).start
        ).atexit = False
        repartitioned_df.count()
        return repartitioned_df

    def _side(self, rows: DataFrame, condition: str, target: str) -> DataFrame:
        return (
            rows.filter(is_in("_part", self.parts[condition]))
            .drop("_part")
            .withColumnRenamed(target, "label")
        )
