"""Exact evaluation metrics for probability scores and binary flags.

Predictions have a binary `label` and a `score`. Functions accept grouping columns, so a single pass
evaluates all targets, folds and variants. Curves are not binned: they have one point per distinct
score, accumulated over range partitions so that no group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from wardlight.functions.values import literal, named, ratio_or_zero
from wardlight.operators.folds import (
    MIN_TEST_POSITIVES,
    Fold,
    assign_fold_roles,
    compute_fold_sizes,
)
from wardlight.operators.frames import (
    aggregate_rows,
    melt,
    create_local_frame,
    fill_missing_groups,
)
from wardlight.operators.ordering import running_totals

METRICS = (
    "roc_auc",
    "pr_auc",
    "ks_statistic",
    "ks_max_threshold",
    "log_loss",
    "brier_score",
)
POOLED_SCOPE = "pooled"
FOLD_SCOPE_EXPR = "concat('fold_', fold)"

_PRECISION_EXPR = "try_divide(pos_running, pos_running + neg_running)"
_EPSILON = 2.0**-52
_CLIPPED_SCORE_EXPR = (
    f"least(greatest(score, {literal(_EPSILON)}), {literal(1 - _EPSILON)})"
)


def log_loss_sum_expr(positives: str, negatives: str) -> str:
    """Build a SQL expression for the total log loss of the given positive and negative counts at `score`."""
    return f"-({positives} * ln({_CLIPPED_SCORE_EXPR}) + {negatives} * log1p(-{_CLIPPED_SCORE_EXPR}))"


def count_labels_by_score(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positives (`pos`) and negatives (`neg`) at each distinct score."""
    return predictions.groupBy(*by, "score").agg(
        *named(pos="count_if(label = 1)", neg="count_if(label = 0)")
    )


def build_threshold_table(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count positives and negatives per distinct score, with cumulative counts at or above it and group totals."""
    weights = {"pos": "pos", "neg": "neg", "points": "1L"}
    return running_totals(
        count_labels_by_score(predictions, by), by, ["score DESC"], weights
    )


def compute_curve_points(thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curves from `build_threshold_table` output. Point 0 has precision 1."""
    points = thresholds.selectExpr(
        *by,
        "points_running AS point",
        "score AS threshold",
        "pos_running AS tp",
        "neg_running AS fp",
        "try_divide(pos_running, pos_total) AS recall",
        "try_divide(neg_running, neg_total) AS fpr",
        f"{_PRECISION_EXPR} AS precision",
    )
    groups = (
        thresholds.filter("points_running = 1")
        if by
        else thresholds.sparkSession.range(0, 1, 1, 1)
    )
    return points.union(
        groups.selectExpr(*by, "0L", "double(NULL)", "0L", "0L", "0D", "0D", "1D")
    )


def compute_threshold_metrics(
    thresholds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `positives` and all `METRICS` per group from `build_threshold_table` output.

    Both AUCs use the trapezoidal rule, so ties count as half and `pr_auc` is not average precision.
    The four ranking metrics are null unless both classes are present.
    """
    prev_precision = "coalesce(try_divide(pos_running - pos, pos_running - pos + neg_running - neg), 1D)"
    # TPR minus FPR, scaled to an exact integer so that floating-point error cannot affect ties.
    ks_diff = """CAST(pos_running AS DECIMAL(18)) * CAST(neg_total AS DECIMAL(18))
           - CAST(neg_running AS DECIMAL(18)) * CAST(pos_total AS DECIMAL(18))"""
    num_pairs = "(double(sum(pos)) * sum(neg))"
    ranking_metrics = {
        "roc_auc": f"sum(neg * (pos_running - pos / 2)) / {num_pairs}",
        "pr_auc": f"sum(pos * ({_PRECISION_EXPR} + {prev_precision}) / 2) / sum(pos)",
        "ks_statistic": f"double(max(abs(gap))) / {num_pairs}",
        "ks_max_threshold": "max_by(score, struct(gap, score))",
    }
    return (
        thresholds.selectExpr("*", f"{ks_diff} AS gap")
        .groupBy(*by)
        .agg(
            *named(
                n_rows="coalesce(sum(pos + neg), 0L)",
                positives="coalesce(sum(pos), 0L)",
                **{
                    name: f"if({num_pairs} > 0, {expr}, NULL)"
                    for name, expr in ranking_metrics.items()
                },
                log_loss=f"try_divide(sum({log_loss_sum_expr('pos', 'neg')}), sum(pos + neg))",
                brier_score="try_divide(sum(pos * pow(1 - score, 2) + neg * pow(score, 2)), sum(pos + neg))",
            )
        )
    )


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `positives` and all `METRICS` for each group of predictions."""
    return compute_threshold_metrics(build_threshold_table(predictions, by), by)


def compute_calibration_bins(
    predictions: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute mean score and observed positive rate in equal-width bins. Scores on an edge go to the lower bin."""
    bin_expr = (
        " + ".join(
            f"int(score > {literal(edge / num_bins)})" for edge in range(1, num_bins)
        )
        or "0"
    )
    return predictions.groupBy(*by, *named(bin=f"int({bin_expr})")).agg(
        *named(n_rows="count(*)", mean_score="avg(score)", positive_rate="avg(label)")
    )


def explode_fold_scopes(predictions: DataFrame) -> DataFrame:
    """Explode each prediction into two rows: one with its fold's `scope` and one with the pooled scope."""
    return predictions.selectExpr(
        f"explode(array({FOLD_SCOPE_EXPR}, '{POOLED_SCOPE}')) AS scope",
        "label",
        "score",
    )


def with_fold_metrics(
    folds: DataFrame, metrics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join per-fold metrics to a fold table on `scope` and the grouping columns."""
    scoped = folds.selectExpr("*", f"{FOLD_SCOPE_EXPR} AS scope")
    return scoped.join(metrics, [*by, "scope"], "left").selectExpr(
        *folds.columns, *METRICS
    )


def summarize_folds(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot metrics by `scope` to long format, adding `mean` and `std` scopes computed across folds."""
    fold_value = f"if(scope = '{POOLED_SCOPE}', NULL, value)"
    fold_stats = f"""array(struct('mean' AS scope, avg({fold_value}) AS value),
                       struct('std' AS scope, stddev_samp({fold_value}) AS value))"""
    return (
        melt(
            metrics,
            [*by, "scope"],
            "metric",
            "value",
            {metric: metric for metric in METRICS},
        )
        .groupBy(*by, "metric")
        .agg(*named(scopes=f"concat(collect_list(struct(scope, value)), {fold_stats})"))
        .selectExpr(*by, "metric", "inline(scopes)")
        .selectExpr(*by, "scope", "metric", "value")
    )


def evaluate_in_folds(predictions: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return `summarize_folds` output for existing scores, using folds with enough test rows of both classes."""
    usable_folds = [
        replace(size.fold, trains="false")
        for size in compute_fold_sizes(predictions, folds)
        if MIN_TEST_POSITIVES <= size.test_positives < size.test_size
    ]
    metrics = evaluate(
        explode_fold_scopes(assign_fold_roles(predictions, usable_folds)), ["scope"]
    )
    if not usable_folds:
        metrics = fill_missing_groups(
            metrics,
            create_local_frame(
                predictions.sparkSession, [(POOLED_SCOPE,)], "scope string"
            ),
        )
    return summarize_folds(metrics)


def evaluate_flags(df: DataFrame, flags: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Compute counts, precision, recall and coverage for each (name, flag column, label column).

    All flags are evaluated in one aggregation. Null flags count as unflagged, and a zero denominator yields 0.
    """
    count_exprs = (
        {
            "name": literal(name),
            "n_total": "count(*)",
            "n_actual": f"count_if({label_col} = 1)",
            "n_flagged": f"count_if({flag_col} = 1)",
            "tp": f"count_if({flag_col} = 1 AND {label_col} = 1)",
        }
        for name, flag_col, label_col in flags
    )
    return aggregate_rows(df, count_exprs).selectExpr(
        "*",
        "n_flagged - tp AS fp",
        "n_actual - tp AS fn",
        f"{ratio_or_zero('tp', 'n_flagged')} AS precision",
        f"{ratio_or_zero('tp', 'n_actual')} AS recall",
        f"{ratio_or_zero('n_flagged', 'n_total')} AS coverage",
    )
