"""Seeded hyperparameter search over tree settings, scored by pooled out-of-fold log loss."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.models.trees import TreeSettings, fit_trees
from wardlight.models.validation import CrossValidationTask
from wardlight.operators.folds import SEED, FoldSize
from wardlight.operators.frames import create_local_frame
from wardlight.operators.metrics import log_loss_sum_expr
from wardlight.session import run_concurrently

# Search space; the learning rate and the L2 penalty are sampled on a log scale.
LEARNING_RATE_RANGE = (0.001, 0.1)
DEPTH_RANGE = (2, 7)
FRACTION_RANGE = (0.1, 1.0)
LEAF_ROWS_RANGE = (1, 100)
PENALTY_RANGE = (1.0, 20.0)


def _clip_to_ranges(settings: TreeSettings) -> TreeSettings:
    ranges = {
        "learning_rate": LEARNING_RATE_RANGE,
        "depth": DEPTH_RANGE,
        "row_fraction": FRACTION_RANGE,
        "column_fraction": FRACTION_RANGE,
        "min_leaf_rows": LEAF_ROWS_RANGE,
        "l2_penalty": PENALTY_RANGE,
    }
    clipped = {
        name: min(max(getattr(settings, name), low), high)
        for name, (low, high) in ranges.items()
    }
    return replace(settings, **clipped)


def _perturb_settings(settings: TreeSettings, rng: random.Random) -> TreeSettings:
    def jitter(value: float) -> float:
        return value * math.exp(rng.gauss(0, 0.3))

    return _clip_to_ranges(
        replace(
            settings,
            learning_rate=jitter(settings.learning_rate),
            depth=settings.depth + rng.randint(-1, 1),
            row_fraction=jitter(settings.row_fraction),
            column_fraction=jitter(settings.column_fraction),
            min_leaf_rows=round(jitter(settings.min_leaf_rows)),
            l2_penalty=jitter(settings.l2_penalty),
        )
    )


@dataclass(frozen=True)
class HyperparameterSearch:
    """Random search with local refinement, over `trials` candidates of `n_trees` trees each.

    The first trial uses the task's defaults, clipped to the search space. The rest of the first half is sampled
    at random, and the second half perturbs the best trial so far. Every ensemble is rescaled, without which
    the searched learning rates would need several times as many trees for the same loss. A search runs about
    2 x trials x folds x trees Spark jobs.
    """

    trials: int = 10
    n_trees: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trials < 1 or self.n_trees < 1:
            raise ValueError("a search needs at least one trial and one tree")

    def _anywhere(self, rng: random.Random) -> TreeSettings:
        return TreeSettings(
            n_trees=self.n_trees,
            learning_rate=math.exp(rng.uniform(*map(math.log, LEARNING_RATE_RANGE))),
            depth=rng.randint(*DEPTH_RANGE),
            row_fraction=rng.uniform(*FRACTION_RANGE),
            column_fraction=rng.uniform(*FRACTION_RANGE),
            min_leaf_rows=rng.randint(*LEAF_ROWS_RANGE),
            rescale=True,
            l2_penalty=math.exp(rng.uniform(*map(math.log, PENALTY_RANGE))),
        )

    def run(self, task: CrossValidationTask, folds: Sequence[FoldSize]) -> list[Trial]:
        """Evaluate every candidate on every fold. Each fold's data is prepared once and reused across candidates."""
        splits = [
            (task.training_rows(size, often=True), task.test_rows(size.fold), size)
            for size in folds
        ]
        oof_size = sum(size.test_size for size in folds)
        rng = random.Random(self.seed)

        def run_trials(candidates: Sequence[TreeSettings], start: int) -> list[Trial]:
            jobs = [
                partial(_test_loss, *split, settings)
                for settings in candidates
                for split in splits
            ]
            losses = iter(run_concurrently(task.spark, jobs))
            return [
                Trial(
                    number,
                    settings,
                    oof_size,
                    (
                        math.fsum(next(losses) for _ in folds) / oof_size
                        if oof_size
                        else math.inf
                    ),
                )
                for number, settings in enumerate(candidates, start)
            ]

        baseline = _clip_to_ranges(
            replace(task.default_settings, n_trees=self.n_trees, rescale=True)
        )
        candidates = [
            baseline,
            *(self._anywhere(rng) for _ in range((self.trials - 1) // 2)),
        ]
        trials = run_trials(candidates, 0)
        while len(candidates) < self.trials:
            if (
                candidate := _perturb_settings(best_trial(trials).settings, rng)
            ) not in candidates:
                candidates.append(candidate)
        return trials + run_trials(candidates[len(trials) :], len(trials))


@dataclass(frozen=True)
class Trial:
    number: int
    settings: TreeSettings
    oof_size: int
    log_loss: float


def _test_loss(
    training: DataFrame, test: DataFrame, size: FoldSize, settings: TreeSettings
) -> float:
    predictions = fit_trees(training, size, settings).score(test)
    return predictions.selectExpr(
        f"coalesce(sum({log_loss_sum_expr('label', '(1 - label)')}), 0D)"
    ).first()[0]


def best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest log loss, breaking ties by trial number."""
    return min(trials, key=lambda trial: (trial.log_loss, trial.number))


def trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    best = best_trial(trials)
    return create_local_frame(
        spark,
        [
            {
                "trial": trial.number,
                **vars(trial.settings),
                **vars(trial),
                "is_best": trial is best,
            }
            for trial in trials
        ],
        """trial int, n_trees int, learning_rate double, depth int, row_fraction double, column_fraction double,
           min_leaf_rows int, oof_size bigint, log_loss double, is_best boolean, l2_penalty double""",
    )
