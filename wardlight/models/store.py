"""Versioned storage for models and tree settings by target and phase, plus a cache of per-fold fits."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import IsotonicRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from wardlight import __version__
from wardlight.models.boosting import Stage
from wardlight.models.calibration import IsotonicCalibrator, SigmoidCalibrator
from wardlight.models.risk_model import RiskModel, SigmoidEnsemble
from wardlight.models.training_set import FeatureEncoding
from wardlight.models.trees import GradientStage, TreeEnsemble, TreeSettings
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.versions import VersionStore

log = logging.getLogger(__name__)

# A final model excludes the holdout so it can be evaluated on it; a production model trains on all data.
FINAL = "final_model"
PRODUCTION = "production_model"
PHASES = (FINAL, PRODUCTION)
# The output of ensemble sizing. It is uncalibrated, so it is not used for scoring.
SIZED_MODEL = "sized_model"

_MODEL_CARD_FILE = "card.json"
_OUT_OF_FOLD_FOLDER = "out_of_fold"


def _stage_folder(folder: str, ensemble: int, stage_index: int) -> str:
    return files.join(
        folder,
        f"trees_{ensemble}_{stage_index}" if stage_index else f"trees_{ensemble}",
    )


def _ensemble_metadata(ensembles: Sequence[TreeEnsemble]) -> dict:
    """Return the ensemble metadata for the model card, covering what Spark ML does not save."""
    return {
        "constants": [trees.constant for trees in ensembles],
        "links": [asdict(trees.link) for trees in ensembles],
        "stages": [
            [
                {"leaf_values": stage.leaf_values, "gains": stage.gains}
                for stage in trees.stages
                if isinstance(stage, Stage)
            ]
            for trees in ensembles
        ],
    }


def _build_save_tasks(
    ensembles: Sequence[TreeEnsemble], folder: str
) -> list[Callable[[], None]]:
    return [
        partial(stage.model.save, _stage_folder(folder, ensemble_index, stage_index))
        for ensemble_index, trees in enumerate(ensembles)
        for stage_index, stage in enumerate(trees.stages)
    ]


def _load_trees(
    spark: SparkSession, folder: str, card: dict, ensemble: int = 0
) -> TreeEnsemble:
    def load_stage(stage_index: int, metadata: dict) -> Stage:
        return Stage(
            RandomForestRegressionModel.load(
                _stage_folder(folder, ensemble, stage_index)
            ),
            **metadata,
        )

    if (constant := card["constants"][ensemble]) is not None:
        return TreeEnsemble(constant=constant)
    if "stages" in card and card["stages"][ensemble]:
        stages = run_concurrently(
            spark,
            [
                partial(load_stage, *args)
                for args in enumerate(card["stages"][ensemble])
            ],
        )
    else:
        stages = [
            GradientStage(
                GBTClassificationModel.load(_stage_folder(folder, ensemble, 0))
            )
        ]
    return (
        TreeEnsemble(tuple(stages), SigmoidCalibrator(**card["links"][ensemble]))
        if "links" in card
        else TreeEnsemble(tuple(stages))
    )


class FoldFitCache:
    """Cache of fitted ensembles at `<root>/<target>/fold_fits/<digest>`, keyed by training data and settings.

    Fitting is deterministic given these inputs, so a cached ensemble is identical to a refit. Expanding folds keep the
    same rows across label cutoffs, so retraining only fits folds that are new or were changed by late-arriving data.
    Any cache folder can be deleted safely; its ensemble is refitted on demand.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._loaded: dict[str, TreeEnsemble] = {}

    def _folder(self, target: str, fingerprint: str, settings: TreeSettings) -> str:
        cache_key = json.dumps(
            [fingerprint, asdict(settings), __version__, self.spark.version]
        )
        return files.join(
            self.root,
            target,
            "fold_fits",
            hashlib.sha256(cache_key.encode()).hexdigest(),
        )

    def has(self, target: str, fingerprint: str, settings: TreeSettings) -> bool:
        folder = self._folder(target, fingerprint, settings)
        return (
            folder in self._loaded
            or VersionStore(self.spark, folder).newest() is not None
        )

    def fitted(
        self,
        target: str,
        fingerprint: str,
        settings: TreeSettings,
        fit_fn: Callable[[], TreeEnsemble],
    ) -> TreeEnsemble:
        """Return the cached ensemble for this fingerprint. On a cache miss, call `fit_fn` and cache the result."""
        folder = self._folder(target, fingerprint, settings)
        if folder not in self._loaded:
            self._loaded[folder] = self._load_or_fit(
                VersionStore(self.spark, folder), fit_fn
            )
        return self._loaded[folder]

    def _load_or_fit(
        self, version_store: VersionStore, fit_fn: Callable[[], TreeEnsemble]
    ) -> TreeEnsemble:
        if cached := version_store.newest():
            log.debug("reusing the fit in %s", cached.path)
            return _load_trees(
                self.spark,
                cached.path,
                files.read_json(self.spark, files.join(cached.path, _MODEL_CARD_FILE)),
            )
        trees = fit_fn()
        with version_store.create("trees") as version:
            run_concurrently(self.spark, _build_save_tasks([trees], version.path))
            files.write_json(
                self.spark,
                files.join(version.path, _MODEL_CARD_FILE),
                _ensemble_metadata([trees]),
            )
        return trees


class ModelStore:
    """Stores each model's Spark ML artifacts and model card at `<root>/<target>/<phase>/<version>`.

    A version contains both the calibrated and uncalibrated variants and is visible only once fully written, so an
    interrupted run never leaves a partial model as the latest version. Earlier versions remain available.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _versions(self, target: str, phase: str) -> VersionStore:
        return VersionStore(self.spark, files.join(self.root, target, phase))

    def has(self, target: str, phase: str) -> bool:
        return self._versions(target, phase).newest() is not None

    def save(
        self,
        target: str,
        phase: str,
        model: RiskModel,
        settings: TreeSettings,
        **metadata,
    ) -> int:
        """Save a model with its settings and extra metadata as a new version, and return the version number."""
        members = (
            model.calibration.members
            if isinstance(model.calibration, SigmoidEnsemble)
            else ()
        )
        ensembles = [model.trees, *(trees for trees, _ in members)]
        card = {
            "target": target,
            "phase": phase,
            "settings": asdict(settings),
            **metadata,
            "encoding": asdict(model.encoding),
            **_ensemble_metadata(ensembles),
            "sigmoids": [asdict(sigmoid) for _, sigmoid in members],
            "isotonic": isinstance(model.calibration, IsotonicCalibrator),
        }
        with self._versions(target, phase).create("model") as version:
            save_tasks = _build_save_tasks(ensembles, version.path)
            if card["isotonic"]:
                save_tasks.append(
                    partial(
                        model.calibration.model.save,
                        files.join(version.path, "isotonic"),
                    )
                )
            if model.out_of_fold is not None:
                save_tasks.append(
                    partial(
                        model.out_of_fold.write.parquet,
                        files.join(version.path, _OUT_OF_FOLD_FOLDER),
                    )
                )
            run_concurrently(self.spark, save_tasks)
            files.write_json(
                self.spark, files.join(version.path, _MODEL_CARD_FILE), card
            )
        return version.number

    def card(self, target: str, phase: str, version: int | None = None) -> dict:
        """Read the model card: the settings, dataset sizes and metrics saved with a model."""
        return files.read_json(
            self.spark,
            files.join(self._folder(target, phase, version), _MODEL_CARD_FILE),
        )

    def load(
        self,
        target: str,
        phase: str,
        version: int | None = None,
        calibrated: bool = True,
    ) -> RiskModel:
        """Load the given model version, defaulting to the latest."""
        folder = self._folder(target, phase, version)
        card = files.read_json(self.spark, files.join(folder, _MODEL_CARD_FILE))
        load_ensemble = partial(_load_trees, self.spark, folder, card)
        calibration = None
        if calibrated and card["isotonic"]:
            calibration = IsotonicCalibrator(
                IsotonicRegressionModel.load(files.join(folder, "isotonic"))
            )
        elif calibrated and card["sigmoids"]:
            members = (
                (load_ensemble(index), SigmoidCalibrator(**sigmoid))
                for index, sigmoid in enumerate(card["sigmoids"], 1)
            )
            calibration = SigmoidEnsemble(tuple(members))
        encoding = FeatureEncoding(
            **{name: tuple(columns) for name, columns in card["encoding"].items()}
        )
        return RiskModel(encoding, load_ensemble(0), calibration)

    def out_of_fold(self, target: str, phase: str) -> DataFrame:
        """Read the latest window model's out-of-fold predictions (`label` and uncalibrated `score`)."""
        return self.spark.read.parquet(
            files.join(self._folder(target, phase, None), _OUT_OF_FOLD_FOLDER)
        )

    def tree_nodes(self, target: str, phase: str, stage_index: int) -> DataFrame:
        """Read the tree nodes for one stage of the latest model, in Spark ML's saved format."""
        return self.spark.read.parquet(
            files.join(
                _stage_folder(self._folder(target, phase, None), 0, stage_index), "data"
            )
        )

    def _folder(self, target: str, phase: str, version_number: int | None) -> str:
        for version in self._versions(target, phase).newest_first():
            if version_number in (None, version.number):
                return version.path
        raise FileNotFoundError(f"no such {phase} is saved for {target} in {self.root}")

    def save_settings(self, target: str, settings: TreeSettings, **metadata) -> None:
        """Save the settings for subsequent training runs to use."""
        with self._versions(target, "settings").create("settings") as version:
            files.write_json(
                self.spark,
                files.join(version.path, _MODEL_CARD_FILE),
                {"settings": asdict(settings), **metadata},
            )

    def settings(self, target: str, default: TreeSettings) -> TreeSettings:
        return (
            TreeSettings(**self.card(target, "settings")["settings"])
            if self.has(target, "settings")
            else default
        )
