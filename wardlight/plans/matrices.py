"""Build and incrementally refresh the training matrices."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import HISTORY_END, HISTORY_START, HOLDOUT_START, TEST_START
from wardlight.exploration.matrix import profile_columns, summarize_splits
from wardlight.features.matrices import MatrixSpec, study
from wardlight.functions.times import plus_days
from wardlight.functions.values import literal, named
from wardlight.operators.folds import date_split_expr
from wardlight.operators.frames import repartition_if_needed, union_all
from wardlight.operators.windows import WINDOW_KEY, WindowGrid
from wardlight.session import (
    MAX_CONCURRENT_JOBS,
    run_concurrently,
    with_shuffle_cleanup,
    clone_session,
)
from wardlight.sources.buckets import read_folder
from wardlight.sources.records import Records
from wardlight.sources.schemas import TABLES
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import (
    read_table,
    write_bucketed,
    write_report,
    write_table,
)
from wardlight.sources.versions import KeyedTable
from wardlight.sources.workspace import Workspace

log = logging.getLogger(__name__)

SPARSEST_FEATURES = 10
# Each resident has a bounded number of windows, so buckets stay balanced even when the source records are skewed.
BY_RESIDENT = ("resident_id",)
# Force one task per bucket. By default, a copy reads many buckets in one task and sorts all their wide rows there.
_TASK_PER_BUCKET = {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}


def build_matrix(
    records: Records,
    matrix: MatrixSpec,
    matrix_path: str,
    feature_path: str | None = None,
) -> DataFrame:
    """Store the labelled matrix, and the same rows without labels as the feature store.

    Both replace what was there, and are bucketed by resident as the build leaves them. Returns the stored matrix.
    """
    records.check(matrix.tables)
    grid = matrix.grid(records)
    matrix_df = matrix.build(records, grid)
    # Clean up the shuffle files: they are ten times the size of the matrix and would stay on disk throughout training.
    write_bucketed(
        with_shuffle_cleanup(matrix_df) if grid.tasks else matrix_df,
        matrix_path,
        BY_RESIDENT,
        grid.tasks,
    )
    stored_df = read_folder(records.spark, matrix_path, matrix_df.schema)
    if feature_path:
        bucketed_df = read_table(
            clone_session(records.spark, _TASK_PER_BUCKET), matrix_path
        )
        write_bucketed(
            bucketed_df.drop(*matrix.label_names), feature_path, BY_RESIDENT, grid.tasks
        )
    rate_exprs = (f"avg({label}) AS {label}_rate" for label in matrix.label_names)
    log.info(
        "built the %s matrix: %s",
        matrix.name,
        stored_df.selectExpr("count(*) AS windows", *rate_exprs).first().asDict(),
    )
    return stored_df


def build_matrices(
    records: Records,
    workspace: Workspace,
    *matrices: MatrixSpec,
    feature_stores: bool = True,
) -> list[DataFrame]:
    """Run `build_matrix` for several matrices, writing each to its workspace path.

    Small matrices are built concurrently. A matrix with more tasks than cores saturates the cluster on its own, so
    in that case the builds run sequentially and only one build's shuffle files are on disk at a time.
    """

    def build(matrix: MatrixSpec) -> DataFrame:
        feature_path = workspace.feature_store(matrix.name) if feature_stores else None
        return build_matrix(
            records, matrix, workspace.matrix(matrix.name), feature_path
        )

    records.check(table for matrix in matrices for table in matrix.tables)
    num_cores = records.spark.sparkContext.defaultParallelism
    run_sequentially = len(matrices) > 1 and any(
        (matrix.grid(records).tasks or 0) > num_cores for matrix in matrices
    )
    jobs = [partial(build, matrix) for matrix in matrices]
    return run_concurrently(
        records.spark, jobs, limit=1 if run_sequentially else MAX_CONCURRENT_JOBS
    )


def open_stored_matrix(spark: SparkSession, path: str) -> KeyedTable:
    """A stored matrix or feature store, including whatever `refresh_matrix` has merged into it."""
    return KeyedTable(spark, path, WINDOW_KEY, bucket_by=BY_RESIDENT)


def build_study_matrix(
    records: Records,
    workspace: Workspace,
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
    test_start: datetime = TEST_START,
    holdout_start: datetime = HOLDOUT_START,
) -> DataFrame:
    """Write the study matrix with a `split` column, plus reports on its splits and sparsest features."""
    matrix = study(start, end)
    records.check(matrix.tables)
    matrix_df = matrix.build(records).selectExpr(
        "*", f"{date_split_expr(test_start, holdout_start)} AS split"
    )
    stored_df = write_table(matrix_df, workspace.matrix(matrix.name))
    sparsest_df = profile_columns(stored_df, matrix.feature_names).filter(
        f"null_rank <= {SPARSEST_FEATURES}"
    )
    splits_df = summarize_splits(stored_df, matrix.label_names)
    report_jobs = [
        partial(
            write_report,
            splits_df,
            workspace.report("study", "splits"),
            "target",
            "split",
        ),
        partial(
            write_report,
            sparsest_df,
            workspace.report("study", "sparsest_features"),
            "null_rank",
        ),
    ]
    run_concurrently(records.spark, report_jobs)
    return stored_df


def refresh_matrix(
    records: Records,
    arrived: Records,
    matrix: MatrixSpec,
    matrix_path: str,
    feature_path: str | None = None,
) -> DataFrame:
    """Upsert a batch into a stored matrix, recomputing only the windows it can affect.

    `records` is the full dataset. `arrived` is the subset of rows added or retracted since the last run
    and may omit unchanged tables. Newly matured windows are inserted, windows from a resident's earliest
    arrived row onward are recomputed, and windows outside a corrected stay are deleted.

    The commit is atomic and idempotent. Returns the full matrix with `is_new` and `label_changed` flags.
    The features of unaffected windows are neither rewritten nor shuffled.
    """
    records.check(matrix.tables)
    table = open_stored_matrix(records.spark, matrix_path)
    existing_df = table.read()
    if feature_path and not open_stored_matrix(records.spark, feature_path).exists():
        raise FileNotFoundError(
            f"no complete feature store is stored at {feature_path}"
        )
    unmatched_df = checkpoint(
        _find_unmatched_windows(matrix.grid(records).windows(), existing_df)
    )
    stale_grid = _find_stale_windows(
        records, arrived, matrix, missing=unmatched_df.filter("is_due")
    )
    rebuilt_df = checkpoint(matrix.build(records, stale_grid))
    deleted_df = unmatched_df.filter("NOT is_due")
    unchanged_df = table.read(
        without=rebuilt_df.select(*WINDOW_KEY).union(deleted_df.select(*WINDOW_KEY))
    )
    if feature_path:
        # Upsert the matrix last, because a restarted run recomputes the windows that are missing from it.
        open_stored_matrix(records.spark, feature_path).upsert(
            rebuilt_df.drop(*matrix.label_names), deleted_df
        )
    table.upsert(rebuilt_df, deleted_df)

    label_struct = f"struct({', '.join(matrix.label_names)})"
    repartitioned_df = repartition_if_needed(rebuilt_df, stale_grid.tasks, *WINDOW_KEY)
    merged_df = repartitioned_df.join(
        existing_df.selectExpr(*WINDOW_KEY, f"{label_struct} AS _earlier"),
        list(WINDOW_KEY),
        "left",
    ).selectExpr(
        *existing_df.columns,
        "_earlier IS NULL AS is_new",
        f"(_earlier != {label_struct}) IS TRUE AS label_changed",
    )
    return merged_df.unionByName(
        unchanged_df.selectExpr("*", "false AS is_new", "false AS label_changed")
    )


def _find_unmatched_windows(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the windows that are expected but not stored (`is_due`), or stored but no longer expected."""
    expected_keys = expected_df.selectExpr(*WINDOW_KEY, "true AS is_due")
    stored_keys = stored_df.selectExpr(*WINDOW_KEY, "false AS is_due")
    key_counts = (
        expected_keys.union(stored_keys)
        .groupBy(*WINDOW_KEY)
        .agg(*named(is_due="bool_or(is_due)", sides="count(*)"))
    )
    return key_counts.filter("sides = 1").drop("sides")


def _find_stale_windows(
    records: Records, arrived: Records, matrix: MatrixSpec, missing: DataFrame
) -> WindowGrid:
    """Return each resident's windows, starting at the first that is missing or may be affected by an arrived row."""
    stale_from_dfs = [missing.selectExpr("resident_id", "window_start AS _stale_from")]
    for name in filter(arrived.has, matrix.tables):
        # A row can affect the label of the window it falls in and the features of all later windows.
        stale_from_expr = (
            literal(matrix.start)
            if name == "residents"
            else plus_days(TABLES[name].time, -matrix.days)
        )
        stale_from_dfs.append(
            arrived.raw(name).selectExpr(
                "resident_id", f"{stale_from_expr} AS _stale_from"
            )
        )
    stale_df = (
        union_all(stale_from_dfs)
        .groupBy("resident_id")
        .agg(*named(_stale_from="min(_stale_from)"))
    )
    residents_df = checkpoint(
        records.residents.join(
            stale_df.filter("_stale_from IS NOT NULL"), "resident_id"
        )
    )
    # Bound the scans by the earliest stale window, so month partitions outside every lookback are pruned.
    min_stale_from = (
        residents_df.selectExpr("min(_stale_from)").first()[0] or matrix.end
    )
    grid = matrix.grid(records.replacing({"residents": residents_df}))
    return grid.starting_from(min(min_stale_from, grid.latest)).starting_from_each(
        "_stale_from"
    )
