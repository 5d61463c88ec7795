"""Storage paths for the tables, models and reports that the jobs produce."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from wardlight.sources import files
from wardlight.sources.scratch import new_scratch_folder


@dataclass(frozen=True)
class Workspace:
    """The directory layout under a root folder on shared storage."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace for a one-off run."""
        return cls(new_scratch_folder(spark))

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def feature_store(self, name: str) -> str:
        return self.path("feature_store", name)

    def matrix(self, name: str) -> str:
        return self.path("matrices", name)

    def report(self, *parts: str) -> str:
        return self.path("reports", *parts)

    def action_queue(self, day: datetime) -> str:
        return self.path("action_queues", f"action_queue_{day:%Y-%m-%d}")

    @property
    def scoring_features(self) -> str:
        return self.feature_store("scoring")

    @property
    def daily_state(self) -> str:
        return self.feature_store("state")

    @property
    def daily_scores(self) -> str:
        return self.path("scores", "daily")

    @property
    def live_scores(self) -> str:
        return self.path("scores", "live")

    @property
    def live_candidates(self) -> str:
        return self.path("scores", "live_candidates")

    @property
    def holdout_scores(self) -> str:
        return self.path("scores", "holdout")

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def rule_validation(self) -> str:
        return self.report("rules", "validation")
