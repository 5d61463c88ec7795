"""Two-stage altercation alerts that combine a resident's propensity score with escalation triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.features import escalation, residents
from wardlight.features.escalation import TRIGGERS, EscalationThresholds
from wardlight.features.matrices import weekly
from wardlight.functions.times import Period
from wardlight.functions.values import literal
from wardlight.models.store import ModelStore
from wardlight.plans.scoring import (
    ResidentHistory,
    ScoringOptions,
    altercation_propensities,
)
from wardlight.sources.records import Records
from wardlight.sources.scratch import checkpoint
from wardlight.sources.tables import write_table
from wardlight.sources.workspace import Workspace


def alert_escalations(
    records: Records,
    workspace: Workspace,
    options: ScoringOptions = ScoringOptions(),
    thresholds: EscalationThresholds = EscalationThresholds(),
    output: str | None = None,
) -> DataFrame:
    """Write the weekly windows, from the holdout start onward, in which any trigger fires for a high-propensity resident.

    Lifetime propensity identifies who is at risk but not when; triggers give the timing but fire for many residents.
    Propensities come from a model trained on records before the holdout start, and the threshold is the base rate: the
    share of residents with an altercation by then. A rerun overwrites the stored alerts. Returns every window, alerted or not.
    """
    records.check((*residents.TABLES, *escalation.TABLES))
    history = Period(options.history_start, options.history_end)
    cutoff = options.holdout_start
    store = ModelStore(records.spark, workspace.models)
    propensities_df = altercation_propensities(
        ResidentHistory(records), store, cutoff, options
    )
    base_rate = propensities_df.selectExpr(f"avg({residents.TARGET})").first()[0]
    grid = weekly(history.start, history.end).grid(records).starting_from(cutoff)
    triggers_df = escalation.compute_escalation_triggers(
        records.within(history, ["vitals"]), grid, thresholds
    )
    windows_df = checkpoint(
        triggers_df.join(propensities_df, "resident_id").selectExpr(
            *triggers_df.columns,
            "propensity",
            f"double({literal(base_rate)}) AS prone_threshold",
            f"propensity > prone_threshold AND 1 IN ({', '.join(TRIGGERS)}) AS alert",
        )
    )
    write_table(
        windows_df.filter("alert").drop("alert"),
        output or workspace.path("scores", "escalations"),
    )
    return windows_df
