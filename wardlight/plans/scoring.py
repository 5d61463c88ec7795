"""Score resident windows using the saved models and rules."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from wardlight.domain import HISTORY_END, HISTORY_START, HOLDOUT_START, Assumptions
from wardlight.features import residents, rules
from wardlight.features.blocks import build_window_features
from wardlight.features.labels import outcome
from wardlight.features.matrices import MatrixSpec, weekly
from wardlight.functions.times import start_of_day, parse_day
from wardlight.models.risk_model import RiskModel
from wardlight.models.store import FINAL, PHASES, PRODUCTION, ModelStore
from wardlight.models.training_set import VECTOR
from wardlight.operators import pricing
from wardlight.operators.alerts import ORDER_BY_COST_DESC
from wardlight.operators.folds import held_out, label_matured_condition
from wardlight.operators.frames import require_columns
from wardlight.operators.ordering import rank_within_groups, parse_sort_keys
from wardlight.operators.windows import WINDOW_COLUMNS, WINDOW_KEY, WindowGrid
from wardlight.plans import training
from wardlight.plans.matrices import build_matrices, open_stored_matrix
from wardlight.plans.queues import export_top_scores
from wardlight.plans.rule_validation import load_precisions
from wardlight.plans.tasks import get_target_matrices
from wardlight.session import run_concurrently
from wardlight.sources.records import Records
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import write_table
from wardlight.sources.workspace import Workspace

log = logging.getLogger(__name__)

TARGET_OF = {"fall": "fall_7d", "rth": "rth_7d", "wound": "wound_14d"}


@dataclass(frozen=True)
class ScoringOptions:
    """Scoring configuration: model phase, cost assumptions and advice text.

    Missing matrices are built from `history_start` to `history_end`, and missing final models are trained up to
    `holdout_start`. With `refit`, saved final models are also retrained. A model trained on labels from the scoring
    period is rejected unless `allow_leakage` is set.
    """

    phase: str = FINAL
    assumptions: Assumptions = Assumptions()
    advice: Mapping[str, str] = field(default_factory=pricing.DEFAULT_ADVICE.copy)
    history_start: datetime = HISTORY_START
    history_end: datetime = HISTORY_END
    holdout_start: datetime = HOLDOUT_START
    refit: bool = False
    allow_leakage: bool = False

    def __post_init__(self) -> None:
        if self.phase not in PHASES:
            raise ValueError(
                f"the model phase must be one of {', '.join(PHASES)}, got {self.phase!r}"
            )
        if self.refit and self.phase != FINAL:
            raise ValueError(
                f"scoring trains only a {FINAL}; retrain to get a new {self.phase}"
            )


def with_score_ids(windows: DataFrame) -> DataFrame:
    """Add a zero-based `score_id` ordered by window start, facility and resident, unless the column already exists."""
    if "score_id" in windows.columns:
        return windows
    ranked_df = rank_within_groups(
        windows, [], ["window_start", "facility_id", "resident_id"]
    )
    return ranked_df.selectExpr("position - 1 AS score_id", *windows.columns)


def altercation_base_rate(
    records: Records, cutoff: datetime, start: datetime = HISTORY_START
) -> DataFrame:
    """Return a single row with the fraction of resident-weeks ending by the cutoff that contain an altercation."""
    label = outcome("altercation")
    weekly_df = build_window_features(
        records, WindowGrid.over_stays(records.residents, start, cutoff), [label]
    )
    return pricing.base_rate(weekly_df, label.name)


@dataclass(frozen=True)
class ResidentHistory:
    """Provides the scoring inputs other than model features, computed from a full snapshot of resident records."""

    records: Records

    def check(self) -> None:
        self.records.check((*residents.TABLES, *rules.TABLES))

    def rule_flags(self, grid: WindowGrid) -> DataFrame:
        return rules.evaluate_window_rules(self.records, grid)

    def lifetimes(self, cutoff: datetime) -> DataFrame:
        return residents.build_dataset_as_of(self.records, cutoff)

    def base_rate(self, cutoff: datetime, start: datetime) -> DataFrame:
        return altercation_base_rate(self.records, cutoff, start)


def ensure_matrices(
    records: Records,
    workspace: Workspace,
    targets: Sequence[str],
    options: ScoringOptions = ScoringOptions(),
) -> None:
    """Build the targets' matrices over the options' history, unless they are stored with their feature store."""

    def is_stored(spec: MatrixSpec) -> bool:
        paths = workspace.matrix(spec.name), workspace.feature_store(spec.name)
        return all(open_stored_matrix(records.spark, path).exists() for path in paths)

    required_specs = get_target_matrices(
        targets, options.history_start, options.history_end
    )
    build_matrices(
        records, workspace, *(spec for spec in required_specs if not is_stored(spec))
    )


def load_current_matrix(
    records: Records, workspace: Workspace, spec: MatrixSpec
) -> DataFrame:
    """Load a stored matrix, raising an error if it is stale (ends before the spec's last window)."""
    matrix_df = open_stored_matrix(records.spark, workspace.matrix(spec.name)).read()
    stored_end, expected_end = (
        df.selectExpr("max(window_end)").first()[0]
        for df in (matrix_df, spec.grid(records).windows())
    )
    if expected_end and (not stored_end or stored_end < expected_end):
        raise ValueError(
            f"the stored {spec.name} matrix lacks windows up to {expected_end:%Y-%m-%d}; refresh or rebuild it"
        )
    return matrix_df


def ensure_window_models(
    records: Records,
    workspace: Workspace,
    scored_from: datetime,
    options: ScoringOptions = ScoringOptions(),
) -> None:
    """Train any missing final models, excluding data from the holdout and scoring periods.

    Production models must be trained explicitly, so a missing one raises an error.
    """
    store = ModelStore(records.spark, workspace.models)
    phase = options.phase
    targets_to_train = [
        target
        for target in TARGET_OF.values()
        if options.refit or not store.has(target, phase)
    ]
    if targets_to_train and phase != FINAL:
        raise FileNotFoundError(
            f"no {phase} is saved for {', '.join(targets_to_train)}; retrain first or score with {FINAL}"
        )
    if targets_to_train:
        log.info("training the models %s", ", ".join(targets_to_train))
        ensure_matrices(records, workspace, targets_to_train, options)
        training.fit_and_save(
            records.spark,
            workspace,
            targets_to_train,
            min(options.holdout_start, scored_from),
            FINAL,
        )


def load_model(
    store: ModelStore, target: str, scored_from: datetime, options: ScoringOptions
) -> RiskModel:
    """Load the latest model for the configured phase, checking for label leakage from the scoring period."""
    label_cutoff = store.card(target, options.phase).get("label_cutoff")
    if label_cutoff and parse_day(label_cutoff) > scored_from:
        message = f"the {options.phase} of {target} has seen labels up to {label_cutoff}, after {scored_from:%Y-%m-%d}"
        if not options.allow_leakage:
            raise ValueError(
                f"{message}; train it on an earlier cutoff, or allow the leakage"
            )
        log.warning(message)
    return store.load(target, options.phase)


def altercation_propensities(
    past: ResidentHistory, store: ModelStore, cutoff: datetime, options: ScoringOptions
) -> DataFrame:
    """Return each resident's altercation `propensity` and label, computed from records before the cutoff.

    The final model is trained on full resident histories, including the scoring period. To avoid leakage, a
    point-in-time model is fitted as of the cutoff instead, and saved under that date so reruns are reproducible.
    """
    dataset = checkpoint(past.lifetimes(cutoff))
    if options.phase == PRODUCTION and store.has(residents.TARGET, PRODUCTION):
        model = load_model(store, residents.TARGET, cutoff, options).uncalibrated()
    else:
        as_of_phase = f"as_of_{cutoff:%Y-%m-%d}"
        if options.refit or not store.has(residents.TARGET, as_of_phase):
            training.fit_and_save_propensity(dataset, store, cutoff, as_of_phase)
        model = store.load(residents.TARGET, as_of_phase)
    return checkpoint(
        model.predict(dataset).selectExpr(
            "resident_id", residents.TARGET, "probability AS propensity"
        )
    )


@dataclass(frozen=True, eq=False)
class Scorer:
    """Computes risk scores, expected costs and explanations from model features and rule flags."""

    models: Mapping[str, RiskModel]
    propensities: DataFrame
    base_rate: float
    precisions: Mapping[str, float]
    options: ScoringOptions

    @classmethod
    def load(
        cls,
        past: ResidentHistory,
        workspace: Workspace,
        cutoff: datetime,
        options: ScoringOptions,
    ) -> Scorer:
        """Load the latest models for the configured phase, to score windows starting at or after the cutoff."""
        spark = past.records.spark
        past.check()
        ensure_window_models(past.records, workspace, cutoff, options)
        store = ModelStore(spark, workspace.models)
        propensities, base_rate, precisions, *models = run_concurrently(
            spark,
            [
                partial(altercation_propensities, past, store, cutoff, options),
                lambda: past.base_rate(cutoff, options.history_start).first().base_rate,
                partial(load_precisions, spark, workspace.rule_validation),
                *(
                    partial(load_model, store, target, cutoff, options)
                    for target in TARGET_OF.values()
                ),
            ],
        )
        return cls(
            dict(zip(TARGET_OF, models, strict=True)),
            propensities,
            base_rate,
            precisions,
            options,
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with the three window models' probabilities.

        Consecutive models with the same encoding reuse the feature vector.
        """
        scored_df, encoding = features, None
        for event, model in self.models.items():
            if model.encoding != encoding:
                encoding = model.encoding
                scored_df = scored_df.drop(VECTOR).select(
                    "*", encoding.vector(features)
                )
            scored_df = model.predict_encoded(scored_df).drop("raw_probability")
            scored_df = scored_df.withColumnRenamed(
                "probability", f"{event}_probability"
            )
        feature_columns = {
            name for model in self.models.values() for name in model.encoding.features
        }
        return scored_df.drop(VECTOR, *feature_columns)

    def price(self, predictions_df: DataFrame) -> DataFrame:
        """Add the altercation probability, expected costs and explanations to predictions that include rule flags."""
        risks_df = pricing.rescale_to_rate(
            predictions_df, self.propensities, self.base_rate
        )
        return pricing.explain(
            price_risks(risks_df, self.precisions, self.options.assumptions),
            self.options.advice,
        )


def price_risks(
    rows: DataFrame,
    precisions: Mapping[str, float] = rules.FALLBACK_PRECISIONS,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compute expected costs for rows containing the four model probabilities and the two rule flags."""
    probability_exprs = (
        f"{rule_set.event}_rule_probability AS {rule_set.event}_probability"
        for rule_set in rules.RULE_SETS
    )
    return pricing.price(
        rules.add_rule_expected_costs(rows, precisions).selectExpr(
            "*", *probability_exprs
        ),
        assumptions,
    )


def score_features(
    records: Records,
    features: DataFrame,
    workspace: Workspace,
    output: str,
    top_output: str,
    options: ScoringOptions = ScoringOptions(),
    past: ResidentHistory | None = None,
) -> DataFrame:
    """Score a stored feature table, write the scores in descending cost order and export the top scores to CSV.

    Rule flags and altercation risks are computed from `past` if provided, otherwise from `records`.
    """
    past = past or ResidentHistory(records)
    require_columns(features, (*WINDOW_COLUMNS, *weekly().feature_names), "features")
    min_start, max_start = features.selectExpr(
        "min(window_start)", "max(window_start)"
    ).first()
    if min_start is None:
        raise ValueError("there are no rows to score")
    grid = WindowGrid.covering(features, records.residents, min_start, max_start)
    scorer, flags_df = run_concurrently(
        records.spark,
        [
            partial(Scorer.load, past, workspace, start_of_day(min_start), options),
            lambda: checkpoint(past.rule_flags(grid)),
        ],
    )
    predictions_df = checkpoint(
        scorer.predict(features).join(flags_df, list(WINDOW_KEY), "left")
    )
    scores_df = write_table(
        scorer.price(with_score_ids(predictions_df)).orderBy(
            *parse_sort_keys(ORDER_BY_COST_DESC)
        ),
        output,
    )
    export_top_scores(scores_df, top_output)
    return scores_df


def score_holdout(
    records: Records,
    workspace: Workspace,
    options: ScoringOptions = ScoringOptions(),
    output: str | None = None,
    top_output: str | None = None,
) -> DataFrame:
    """Score weekly windows from `holdout_start` to `history_end`, creating any missing matrices and final models."""
    store = ModelStore(records.spark, workspace.models)
    needs_wound_model = options.phase == FINAL and not store.has(
        TARGET_OF["wound"], FINAL
    )
    ensure_matrices(
        records,
        workspace,
        list(TARGET_OF.values()) if needs_wound_model else [TARGET_OF["fall"]],
        options,
    )
    matrix_df = load_current_matrix(
        records, workspace, weekly(options.history_start, options.history_end)
    )
    holdout_df = matrix_df.filter(
        f"{held_out(options.holdout_start)} AND {label_matured_condition(options.history_end)}"
    )
    top_output = top_output or workspace.report("top_scores", "holdout")
    return score_features(
        records,
        holdout_df,
        workspace,
        output or workspace.holdout_scores,
        top_output,
        options,
    )
