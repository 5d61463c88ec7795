"""Sanity checks to run on a training matrix before fitting a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlight.functions.values import named
from wardlight.operators.frames import melt, create_local_frame, fill_missing_groups


def profile_columns(
    matrix: DataFrame, features: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Compute null counts and the mean of every feature and label. `null_rank` ranks features by most nulls first."""
    column_names = [*features, *labels]
    array_df = matrix.selectExpr(
        f"array({', '.join(f'double({name})' for name in column_names)}) AS cells"
    )
    exploded_df = array_df.selectExpr("posexplode_outer(cells) AS (position, value)")
    summary = exploded_df.groupBy("position").agg(
        *named(
            n_rows="count(*)",
            null_count="count(*) - count(value)",
            mean_value="avg(value)",
        )
    )
    column_metadata = create_local_frame(
        matrix.sparkSession,
        [
            (position, name, name in labels)
            for position, name in enumerate(column_names)
        ],
        "position int, column_name string, is_label boolean",
    )
    rank_expr = "row_number() OVER (PARTITION BY is_label ORDER BY null_count DESC, column_name)"
    return (
        column_metadata.join(summary, "position", "left")
        .fillna(0, ["n_rows", "null_count"])
        .selectExpr(
            "column_name",
            "is_label",
            "n_rows",
            "null_count",
            "try_divide(null_count, n_rows) AS null_rate",
            "mean_value",
            f"if(is_label, NULL, {rank_expr}) AS null_rank",
        )
    )


def summarize_splits(
    windows: DataFrame, labels: Sequence[str], splits: Sequence[str] = ()
) -> DataFrame:
    """Count windows, residents and positives per label and `split`. The given `splits` are included even if empty."""
    long_df = melt(
        windows,
        ["split", "resident_id"],
        "target",
        "label",
        {label: label for label in labels},
    )
    count_exprs = {
        "n_windows": "count(*)",
        "n_residents": "count(DISTINCT resident_id)",
        "positives": "count_if(label = 1)",
    }
    split_counts = long_df.groupBy("target", "split").agg(*named(**count_exprs))
    if splits:
        group_keys = [(label, split) for label in labels for split in splits]
        expected_groups = create_local_frame(
            windows.sparkSession, group_keys, "target string, split string"
        )
        split_counts = fill_missing_groups(
            split_counts, expected_groups, zero=list(count_exprs)
        )
    return split_counts.selectExpr(
        "*", "try_divide(positives, n_windows) AS positive_rate"
    )


def compute_feature_lift(
    windows: DataFrame, labels: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute lift per label and feature: the positive rate where the feature is above 0, divided by the base rate."""
    presence_df = melt(
        windows,
        labels,
        "feature",
        "present",
        {feature: f"{feature} > 0" for feature in features},
    )
    long_df = melt(
        presence_df,
        ["feature", "present"],
        "target",
        "label",
        {label: label for label in labels},
    )
    rates = long_df.groupBy("target", "feature").agg(
        *named(
            n_windows="count(*)",
            n_present="count_if(present)",
            base_rate="avg(label)",
            present_rate="avg(label) FILTER (WHERE present)",
        )
    )
    group_keys = [(label, feature) for label in labels for feature in features]
    expected_groups = create_local_frame(
        windows.sparkSession, group_keys, "target string, feature string"
    )
    return fill_missing_groups(
        rates, expected_groups, ["n_windows", "n_present"]
    ).selectExpr("*", "try_divide(present_rate, base_rate) AS lift")
