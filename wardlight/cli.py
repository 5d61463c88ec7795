"""Command-line interface with one subcommand per job. Jobs read from `--data` and write under `--workspace`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wardlight.domain import (
    HISTORY_END,
    HISTORY_START,
    HOLDOUT_START,
    VALIDATION_START,
    Assumptions,
)
from wardlight.features import ledger, matrices, residents
from wardlight.features.escalation import EscalationThresholds
from wardlight.functions.times import parse_day
from wardlight.models.resident_model import ResidentTask
from wardlight.models.search import HyperparameterSearch
from wardlight.models.sizing import PENALISED, Sizing
from wardlight.models.store import FINAL, PHASES, ModelStore
from wardlight.models.trees import TreeSettings
from wardlight.models.window_models import WindowTask
from wardlight.operators.alerts import capacity_policy, select_alerts
from wardlight.operators.backtest import ALERT_COLUMNS, ScoredPeriod
from wardlight.operators.pricing import STAFF_ADVICE
from wardlight.plans import monitoring, scoring, training
from wardlight.plans.backtest import run_backtest
from wardlight.plans.cleaning import clean_delivery
from wardlight.plans.daily import run_daily
from wardlight.plans.daily_state import (
    DailyState,
    follow_scoring_features,
    update_scoring_features,
)
from wardlight.plans.escalations import alert_escalations
from wardlight.plans.exploration import audit_delivery, explore_delivery
from wardlight.plans.matrices import (
    build_matrix,
    build_study_matrix,
    refresh_matrix,
    open_stored_matrix,
)
from wardlight.plans.partitioning import slice_records, partition_delivery, update_store
from wardlight.plans.queues import QUEUE_POLICIES, queue_policy
from wardlight.plans.replay import replay_retraining
from wardlight.plans.rule_validation import validate_rules
from wardlight.plans.scoring_features import (
    backfill_scoring_features,
    build_scoring_features,
)
from wardlight.plans.tasks import ALL_TARGETS, WINDOW_TARGETS
from wardlight.session import get_session
from wardlight.sources import files
from wardlight.sources.records import Records
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import read_table
from wardlight.sources.workspace import Workspace
from wardlight.streaming.events import maintain_label_table, track_captures
from wardlight.streaming.feed import ParquetFeed
from wardlight.streaming.residents import maintain_model_queue, maintain_rule_flags
from wardlight.streaming.vitals import ingest_vitals, maintain_vital_stats

Settings = TypeVar("Settings")

_LAYOUTS = {"weekly": matrices.weekly, "fortnightly": matrices.fortnightly}
_DATE_KWARGS = {"type": parse_day, "metavar": "YYYY-MM-DD"}
_FLAG_KWARGS = {"action": "store_true"}
_DEFAULT_ASSUMPTIONS = Assumptions()

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the raw tables"},
    "--workspace": {"required": True, "help": "folder for tables, models and reports"},
    "layout": {"choices": list(_LAYOUTS)},
    "target": {"choices": ALL_TARGETS},
    "--start": {
        **_DATE_KWARGS,
        "default": HISTORY_START,
        "help": "start of the history",
    },
    "--end": {
        **_DATE_KWARGS,
        "default": HISTORY_END,
        "help": "end of the history, not included",
    },
    "--holdout-start": {**_DATE_KWARGS, "default": HOLDOUT_START},
    "--as-of": {**_DATE_KWARGS, "required": True},
    "--first": {**_DATE_KWARGS, "required": True},
    "--last": {**_DATE_KWARGS, "required": True},
    "--since": {**_DATE_KWARGS, "help": "leave out what happened before this day"},
    "--before": {
        **_DATE_KWARGS,
        "help": "leave out what happened on or after this day",
    },
    "--label-cutoff": {
        **_DATE_KWARGS,
        "help": "train on labels known by then; default: the as-of or end date",
    },
    "--output": {"help": "store the result here and not in the workspace"},
    "--feature-store": {
        "help": "the label-free feature store, if it is not in the workspace"
    },
    "--as-entered": {
        **_FLAG_KWARGS,
        "help": "leave out records entered after a window's cutoff",
    },
    "--arrived": {
        "required": True,
        "help": "folder of the rows that are new since the last run",
    },
    "--batch": {
        "required": True,
        "help": "a name for these rows, such as their date; a store takes each name once",
    },
    "--new-rows": {
        "help": "folder of the rows entered since the day before; the daily state stands in for all others"
    },
    "--follow": {
        **_FLAG_KWARGS,
        "help": "read only the daily state and the new batches of the store by month in --data",
    },
    "--withdrawn": {
        "help": "folder of earlier rows that have been struck out or changed, as they were entered"
    },
    "--replace": {**_FLAG_KWARGS, "help": "also recompute dates that are complete"},
    "--targets": {"nargs": "+", "choices": ALL_TARGETS},
    "--search": {**_FLAG_KWARGS, "help": "search and save tree settings first"},
    "--trials": {"type": int, "default": HyperparameterSearch().trials},
    "--search-trees": {"type": int, "default": HyperparameterSearch().n_trees},
    "--validation-start": {
        **_DATE_KWARGS,
        "default": VALIDATION_START,
        "help": "windows from then on validate",
    },
    "--patience": {
        "type": int,
        "default": Sizing.patience,
        "help": "stop after so many trees without a lower loss",
    },
    "--adopt": {
        **_FLAG_KWARGS,
        "help": "make the best size and its settings those that training uses",
    },
    "--cutoffs": {
        **_DATE_KWARGS,
        "nargs": "+",
        "required": True,
        "help": "the label cutoffs to retrain at",
    },
    "--models": {"help": "store the models here and not in the workspace"},
    "--phase": {"choices": PHASES, "help": "which saved models score"},
    "--model-source": {
        "choices": ("saved", "train"),
        "default": "saved",
        "help": "train: fit new final models first",
    },
    "--allow-leakage": {
        **_FLAG_KWARGS,
        "help": "accept a model that has seen labels of the scored period",
    },
    "--top-output": {
        "help": "store the list of highest risks here and not in the workspace"
    },
    "--drivers": {
        "type": int,
        "default": monitoring.DRIVERS,
        "help": "how many features to name per risk",
    },
    "--deployed": {
        **_DATE_KWARGS,
        "required": True,
        "help": "the day on which the reviews began",
    },
    "--features": {"help": "score this stored feature table and not the holdout"},
    "--scores": {"help": "the score table, if not the workspace's holdout scores"},
    "--score-if-missing": _FLAG_KWARGS,
    "--advice": {"type": Path, "help": "JSON file of advice texts by event"},
    "--review-cost": {"type": float, "default": _DEFAULT_ASSUMPTIONS.review_cost},
    "--effectiveness": {"type": float, "default": _DEFAULT_ASSUMPTIONS.effectiveness},
    "--effectiveness-sweep": {
        "type": float,
        "nargs": "+",
        "default": _DEFAULT_ASSUMPTIONS.effectiveness_sweep,
    },
    "--policy": {"choices": QUEUE_POLICIES, "default": "economic"},
    "--capacity-rate": {"type": float, "default": _DEFAULT_ASSUMPTIONS.primary_rate},
    "--rebuild": {**_FLAG_KWARGS, "help": "rebuild the training matrices first"},
    "--retrain": {**_FLAG_KWARGS, "help": "train new production models first"},
    "--feed": {
        "required": True,
        "help": "folder in which new files of the tables arrive",
    },
    "--tables": {
        "nargs": "+",
        "default": ledger.TABLES,
        "help": "the tables that come from the feed",
    },
    "--withdrawals": {
        **_FLAG_KWARGS,
        "help": "take back the rows that the feed's withdrawals name",
    },
    "--files-per-batch": {"type": int, "default": ParquetFeed.files_per_batch},
    "--poll-seconds": {
        "type": int,
        "help": "keep polling; without it, stop once caught up",
    },
}
_TREE_OPTIONS, _TRIGGER_OPTIONS = (
    {
        f"--{field.name.replace('_', '-')}": {"type": type(field.default)}
        for field in fields(settings_cls)
    }
    for settings_cls in (TreeSettings, EscalationThresholds)
)
_TREE_OPTIONS["--rescale"] = {"action": argparse.BooleanOptionalAction}
_MATRIX_OPTIONS = (
    "layout",
    "--start",
    "--end",
    "--as-entered",
    "--output",
    "--feature-store",
)
_SEARCH_OPTIONS = ("--search", "--trials", "--search-trees")
_MODEL_OPTIONS = ("--phase", "--start", "--end", "--holdout-start", "--allow-leakage")
_SCORING_OPTIONS = (*_MODEL_OPTIONS, "--review-cost", "--effectiveness", "--advice")
_QUEUE_OPTIONS = ("--as-of", "--policy", "--capacity-rate")
_FEED_OPTIONS = ("--feed", "--files-per-batch", "--poll-seconds")


@dataclass(frozen=True)
class JobContext:
    """Parsed command-line arguments and the library objects built from them."""

    spark: SparkSession
    records: Records
    workspace: Workspace
    args: argparse.Namespace

    @property
    def matrix(self) -> matrices.MatrixSpec:
        spec = _LAYOUTS[self.args.layout](self.args.start, self.args.end)
        return spec.as_entered() if self.args.as_entered else spec

    @property
    def matrix_paths(self) -> tuple[str, str]:
        args, name = self.args, self.args.layout
        return args.output or self.workspace.matrix(
            name
        ), args.feature_store or self.workspace.feature_store(name)

    @property
    def search(self) -> HyperparameterSearch | None:
        search = HyperparameterSearch(self.args.trials, self.args.search_trees)
        return search if self.args.search else None

    @property
    def models(self) -> scoring.ScoringOptions:
        return scoring.ScoringOptions(
            self.args.phase or FINAL,
            history_start=self.args.start,
            history_end=self.args.end,
            holdout_start=self.args.holdout_start,
            allow_leakage=self.args.allow_leakage,
        )

    @property
    def scoring(self) -> scoring.ScoringOptions:
        args = self.args
        advice = STAFF_ADVICE | (
            json.loads(args.advice.read_text()) if args.advice else {}
        )
        return replace(
            self.models,
            assumptions=Assumptions(args.review_cost, args.effectiveness),
            advice=advice,
        )

    def overriding(self, settings: Settings) -> Settings:
        """Return a copy of `settings` with command-line overrides applied."""
        overrides = {
            name: value
            for name, value in vars(self.args).items()
            if name in vars(settings) and value is not None
        }
        return replace(settings, **overrides)

    def rows_in(self, path: str | None) -> Records | None:
        """Return the records at `path`, or None if no path is given.

        Raises if the directory is missing: every table is optional, so a mistyped path would
        otherwise look like a day with no new data.
        """
        if path and not files.exists(self.spark, path):
            raise FileNotFoundError(f"there is no folder {path}")
        return Records(self.spark, path) if path else None

    @property
    def feed(self) -> ParquetFeed:
        return ParquetFeed(
            self.args.feed, self.args.files_per_batch, self.args.poll_seconds
        )


# A job returns a small summary DataFrame to print, or None.
Job = Callable[[JobContext], DataFrame | None]
_JOBS: dict[str, tuple[Job, tuple[str, ...]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


@_register_job("clean", "--start", "--end", "--output")
def _clean(run: JobContext) -> DataFrame:
    """Filter invalid rows out of the raw tables and write the cleaned tables with an audit report."""
    output = run.args.output or run.workspace.path("cleaned")
    return clean_delivery(run.records, output, run.args.start, run.args.end)


@_register_job("partition", "--since", "--before", "--output")
def _partition(run: JobContext) -> DataFrame:
    """Partition the raw tables, or a date range of them, by month as input for the other jobs."""
    records = slice_records(run.records, run.args.since, run.args.before)
    monthly_counts_df = partition_delivery(
        records, run.args.output or run.workspace.path("delivery")
    )
    return (
        monthly_counts_df.groupBy("source")
        .sum("n_rows")
        .toDF("source", "n_rows")
        .orderBy("source")
    )


@_register_job("update-delivery", "--batch", "--arrived", "--withdrawn")
def _update_delivery(run: JobContext) -> DataFrame:
    """Merge new and corrected rows into the month-partitioned store at --data."""
    args = run.args
    return update_store(
        args.data, args.batch, run.rows_in(args.arrived), run.rows_in(args.withdrawn)
    )


@_register_job("audit", "--output")
def _audit(run: JobContext) -> DataFrame:
    """Check every table in a delivery for nulls, duplicate keys and foreign key violations."""
    return audit_delivery(run.records, run.args.output or run.workspace.report("audit"))


@_register_job("explore")
def _explore(run: JobContext) -> DataFrame:
    """Profile a delivery, including tables that no job uses."""
    return explore_delivery(
        run.records, run.workspace.report("exploration"), every_table=True
    )


@_register_job("matrix", *_MATRIX_OPTIONS)
def _build_matrix(run: JobContext) -> None:
    """Build a training matrix and its feature store."""
    build_matrix(run.records, run.matrix, *run.matrix_paths)


@_register_job("refresh", *_MATRIX_OPTIONS, "--arrived")
def _refresh_matrix(run: JobContext) -> None:
    """Merge newly arrived rows into a stored matrix and its feature store."""
    refresh_matrix(
        run.records, Records(run.spark, run.args.arrived), run.matrix, *run.matrix_paths
    )


@_register_job("study-matrix", "--start", "--end", "--holdout-start")
def _build_study_matrix(run: JobContext) -> None:
    """Build the weekly analysis matrix with each row assigned to the train, test or holdout split."""
    build_study_matrix(
        run.records,
        run.workspace,
        run.args.start,
        run.args.end,
        holdout_start=run.args.holdout_start,
    )


@_register_job("features", "--as-of", "--follow", "--feature-store", "--output")
def _features(run: JobContext) -> None:
    """Build the scoring features for one date."""
    schema_source = run.args.feature_store or run.workspace.feature_store("weekly")
    output = run.args.output or run.workspace.scoring_features
    if run.args.follow:
        follow_scoring_features(
            DailyState(run.spark, run.workspace.daily_state),
            run.args.data,
            run.args.as_of,
            output,
        )
    else:
        build_scoring_features(run.records, run.args.as_of, schema_source, output)


@_register_job("backfill", "--first", "--last", "--replace", "--output")
def _backfill(run: JobContext) -> None:
    """Backfill the scoring features for a date range."""
    output = run.args.output or run.workspace.scoring_features
    backfill_scoring_features(
        run.records, run.args.first, run.args.last, output, run.args.replace
    )


@_register_job("start-state", "--as-of")
def _init_state(run: JobContext) -> None:
    """Initialize the daily state for a date from the full delivery."""
    DailyState(run.spark, run.workspace.daily_state).start(run.records, run.args.as_of)


@_register_job("update-features", "--as-of", "--arrived", "--withdrawn", "--output")
def _update_features(run: JobContext) -> None:
    """Incrementally build a date's scoring features from the previous day's state and the new rows."""
    args = run.args
    state = DailyState(run.spark, run.workspace.daily_state)
    new_records = run.rows_in(args.arrived).with_residents_of(run.records)
    output = args.output or run.workspace.scoring_features
    update_scoring_features(
        state, new_records, args.as_of, output, run.rows_in(args.withdrawn), run.records
    )


@_register_job("validate-rules", "--end")
def _validate_rules(run: JobContext) -> DataFrame:
    """Evaluate the rule sets and save the precision values used to compute their flags' expected costs."""
    return validate_rules(run.records, run.workspace, run.args.end)


@_register_job("set-trees", "target", *_TREE_OPTIONS)
def _set_tree_settings(run: JobContext) -> None:
    """Update the tree hyperparameters used to train a target."""
    store = ModelStore(run.spark, run.workspace.models)
    target = run.args.target
    current = store.settings(
        target,
        (ResidentTask if target == residents.TARGET else WindowTask).default_settings,
    )
    store.save_settings(target, run.overriding(current))


@_register_job(
    "size-trees",
    "target",
    "--validation-start",
    "--holdout-start",
    "--patience",
    "--adopt",
    *_TREE_OPTIONS,
)
def _tune_tree_count(run: JobContext) -> DataFrame:
    """Tune the number of trees, up to --n-trees, by early stopping on pre-holdout validation data."""
    args = run.args
    sizing = Sizing(run.overriding(PENALISED), run.args.patience)
    if args.target == residents.TARGET:
        tune = partial(training.size_altercation_model, run.records, run.workspace)
    else:
        tune = partial(
            training.size_ensemble,
            run.spark,
            run.workspace,
            args.target,
            args.validation_start,
        )
    return tune(args.holdout_start, sizing, args.adopt).filter("is_best")


@_register_job("train", "--targets", "--holdout-start", *_SEARCH_OPTIONS)
def _train(run: JobContext) -> DataFrame:
    """Train, validate, calibrate and save the window models."""
    targets = run.args.targets or WINDOW_TARGETS
    return training.train_window_models(
        run.spark, run.workspace, targets, run.args.holdout_start, run.search
    )


@_register_job("train-altercation", "--end", *_SEARCH_OPTIONS)
def _train_altercation(run: JobContext) -> DataFrame:
    """Train, validate, calibrate and save the altercation model."""
    return training.train_altercation_model(
        run.records, run.workspace, run.args.end, run.search
    )


@_register_job("retrain", "--label-cutoff", "--targets")
def _retrain(run: JobContext) -> DataFrame:
    """Retrain and save the production models."""
    cutoff = run.args.label_cutoff or HISTORY_END
    return training.retrain(
        run.records, run.workspace, cutoff, run.args.targets or ALL_TARGETS
    )


@_register_job("replay", "--cutoffs", "--targets", "--models")
def _replay_retraining(run: JobContext) -> DataFrame:
    """Retrain at each historical cutoff and compare with the initial models on the following month."""
    targets = run.args.targets or WINDOW_TARGETS
    return replay_retraining(
        run.spark, run.workspace, run.args.cutoffs, targets, run.args.models
    )


@_register_job(
    "score",
    "--features",
    "--output",
    "--top-output",
    "--model-source",
    *_SCORING_OPTIONS,
)
def _score(run: JobContext) -> None:
    """Score the holdout period or a stored feature table."""
    args = run.args
    options = replace(run.scoring, refit=run.args.model_source == "train")
    if not args.features:
        scoring.score_holdout(
            run.records, run.workspace, options, args.output, args.top_output
        )
        return
    features_df = open_stored_matrix(run.spark, args.features).read()
    output = args.output or run.workspace.path("scores", "ad_hoc")
    top_output = args.top_output or run.workspace.report("top_scores", "ad_hoc")
    scoring.score_features(
        run.records, features_df, run.workspace, output, top_output, options
    )


@_register_job(
    "backtest",
    "--scores",
    "--score-if-missing",
    "--effectiveness-sweep",
    *_SCORING_OPTIONS,
)
def _backtest(run: JobContext) -> DataFrame:
    """Backtest the alert policies on a stored score table."""
    scores_path = run.args.scores or run.workspace.holdout_scores
    assumptions = replace(
        run.scoring.assumptions, effectiveness_sweep=tuple(run.args.effectiveness_sweep)
    )
    score_fn = partial(
        scoring.score_holdout,
        run.records,
        run.workspace,
        options=run.scoring,
        output=scores_path,
    )
    output = run.workspace.report("backtest")
    return run_backtest(
        run.records,
        scores_path,
        output,
        assumptions,
        score_fn if run.args.score_if_missing else None,
    )


@_register_job(
    "daily",
    *_QUEUE_OPTIONS,
    "--rebuild",
    "--retrain",
    "--label-cutoff",
    "--new-rows",
    "--withdrawn",
    "--follow",
    *_SCORING_OPTIONS,
)
def _score_daily(run: JobContext) -> DataFrame:
    """Score the residents present on a date and export the action queue."""
    scored_df = run_daily(
        run.records,
        run.workspace,
        run.args.as_of,
        policy=run.args.policy,
        capacity_rate=run.args.capacity_rate,
        phase=run.args.phase,
        rebuild=run.args.rebuild,
        retrain=run.args.retrain,
        label_cutoff=run.args.label_cutoff,
        arrived=run.rows_in(run.args.new_rows),
        withdrawn=run.rows_in(run.args.withdrawn),
        store=run.args.data if run.args.follow else None,
        options=run.scoring,
    )
    return scored_df.selectExpr("count(*) AS scored", "count_if(queued) AS queued")


@_register_job("escalations", "--output", *_MODEL_OPTIONS, *_TRIGGER_OPTIONS)
def _alert_on_escalations(run: JobContext) -> DataFrame:
    """Alert on weeks in which a resident at high risk of altercations shows signs of escalation."""
    windows_df = alert_escalations(
        run.records,
        run.workspace,
        run.models,
        run.overriding(EscalationThresholds()),
        run.args.output,
    )
    return windows_df.selectExpr("count(*) AS windows", "count_if(alert) AS alerts")


@_register_job("drivers", "--as-of", "--drivers", *_MODEL_OPTIONS)
def _explain_risk_drivers(run: JobContext) -> None:
    """Report the features that contribute most to each current resident's risk scores."""
    monitoring.explain_risks(
        run.records, run.workspace, run.args.as_of, run.models, run.args.drivers
    )


@_register_job("monitor", "--as-of", *_MODEL_OPTIONS)
def _monitor(run: JobContext) -> DataFrame:
    """Check the window models for drift and flag those that need early retraining."""
    return monitoring.monitor_models(
        run.records, run.workspace, run.args.as_of, run.models
    )


@_register_job("pilot", "--deployed", "--scores", "--output")
def _evaluate_pilot(run: JobContext) -> None:
    """Compare each facility's actual and expected claims before and after a deployment."""
    scores_path = run.args.scores or run.workspace.holdout_scores
    output = run.args.output or run.workspace.report("pilot")
    monitoring.report_pilot(run.records, scores_path, run.args.deployed, output)


@_register_job("stream-vitals", *_FEED_OPTIONS, "--withdrawals")
def _stream_vitals(run: JobContext) -> None:
    """Ingest the vitals feed into a cleaned table."""
    ingest_vitals(
        run.spark, run.feed, run.workspace.path("live", "vitals"), run.args.withdrawals
    ).wait()


@_register_job(
    "stream-vital-stats", *_FEED_OPTIONS, "--withdrawals", "--start", "--end"
)
def _stream_vital_stats(run: JobContext) -> None:
    """Incrementally update the rolling vitals statistics for the weekly windows."""
    grid = matrices.weekly(run.args.start, run.args.end).grid(run.records)
    output = run.workspace.path("live", "vital_stats")
    maintain_vital_stats(
        grid, run.feed, output, run.args.start, run.args.withdrawals
    ).wait()


@_register_job("stream-labels", *_FEED_OPTIONS, "--withdrawals", "--start", "--end")
def _stream_labels(run: JobContext) -> None:
    """Incrementally update the weekly labels."""
    spec = matrices.weekly(run.args.start, run.args.end)
    output = run.workspace.path("live", "labels")
    maintain_label_table(
        spec.grid(run.records), spec.labels, run.feed, output, run.args.withdrawals
    ).wait()


@_register_job("stream-rules", *_FEED_OPTIONS, "--withdrawals", "--as-of")
def _stream_rules(run: JobContext) -> None:
    """Incrementally update the rule flags for a date."""
    output = run.workspace.path("live", "rule_flags")
    maintain_rule_flags(
        run.records, run.feed, run.args.as_of, output, run.args.withdrawals
    ).wait()


@_register_job(
    "stream-captures", *_FEED_OPTIONS, "--withdrawals", "--scores", "--capacity-rate"
)
def _stream_captures(run: JobContext) -> None:
    """Track which reported events were preceded by an alert under a capacity policy."""
    scores_df = read_table(run.spark, run.args.scores or run.workspace.holdout_scores)
    alerts_df = checkpoint(
        select_alerts(
            scores_df.selectExpr(*ALERT_COLUMNS),
            [capacity_policy(run.args.capacity_rate)],
        )
    )
    output = run.workspace.path("live", "captured_events")
    track_captures(
        alerts_df,
        ScoredPeriod.of(scores_df),
        run.feed,
        output,
        withdrawals=run.args.withdrawals,
    ).wait()


@_register_job(
    "stream-queue",
    *_FEED_OPTIONS,
    "--tables",
    "--withdrawals",
    *_QUEUE_OPTIONS,
    *_SCORING_OPTIONS,
)
def _stream_queue(run: JobContext) -> None:
    """Incrementally update the action queue for a date."""
    policy = queue_policy(
        run.args.policy, run.args.capacity_rate, run.scoring.assumptions
    )
    feed_args = run.args.tables, run.args.withdrawals
    maintain_model_queue(
        run.records,
        run.feed,
        run.args.as_of,
        run.workspace,
        policy,
        run.scoring,
        *feed_args,
    ).wait()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Incident risk for care facilities, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in ("--data", "--workspace", *options):
            subparser.add_argument(
                option, **(_OPTIONS | _TREE_OPTIONS | _TRIGGER_OPTIONS)[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    spark = get_session()
    summary_df = args.job(
        JobContext(spark, Records(spark, args.data), Workspace(args.workspace), args)
    )
    if summary_df is not None:
        summary_df.show(truncate=False, vertical=len(summary_df.columns) > 10)
