"""Persistence for fitted models and indexes, so later jobs can apply them to new data without refitting.

Each save creates a new version under the base path, visible only once it is complete. Loading reads the latest.
Only plain arrays are stored (no pickles), so loading never executes code from the saved files.
"""

from __future__ import annotations

import io
from collections.abc import Mapping
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from wardlight.llm.clustering import Centroids, ClusteringResult, KMeansSettings, Pivots
from wardlight.llm.language import OneVsOneClassifier, LanguageModel
from wardlight.llm.multi_index import Codebooks, MultiIndex
from wardlight.llm.string_kernel import KernelExpansion, SubsequenceKernel
from wardlight.llm.toxicity import ToxicityModel
from wardlight.sources import files
from wardlight.sources.versions import TableVersion, VersionStore


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _write_arrays(
    spark: SparkSession, version: TableVersion, arrays: Mapping[str, ArrayLike]
) -> None:
    columns = pa.array(list(arrays), pa.string()), pa.array(
        map(_serialize_array, arrays.values()), pa.binary()
    )
    spark.createDataFrame(pa.table(list(columns), ["name", "array"])).write.parquet(
        files.join(version.path, "arrays")
    )


def _read_arrays(spark: SparkSession, version: TableVersion) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(files.join(version.path, "arrays")).collect()
    return {
        name: np.load(io.BytesIO(array), allow_pickle=False) for name, array in rows
    }


def _get_latest_version(spark: SparkSession, base_path: str, kind: str) -> TableVersion:
    for version in VersionStore(spark, base_path).newest_first():
        if version.kind == kind:
            return version
    raise FileNotFoundError(f"{base_path} holds no complete {kind.replace('_', ' ')}")


def save_language_model(
    spark: SparkSession, model: LanguageModel, base_path: str
) -> None:
    classifiers = [
        model.families,
        *(model.languages[family] for family in model.families.names),
    ]
    arrays = {}
    for i, classifier in enumerate(classifiers):
        arrays |= {
            f"names_{i}": np.array(classifier.names, str),
            f"machines_{i}": classifier.machines,
        }
    with VersionStore(spark, base_path).create("language_model") as version:
        _write_arrays(spark, version, arrays)


def load_language_model(spark: SparkSession, base_path: str) -> LanguageModel:
    arrays = _read_arrays(
        spark, _get_latest_version(spark, base_path, "language_model")
    )

    def load_classifier(i: int) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            tuple(arrays[f"names_{i}"].tolist()), arrays[f"machines_{i}"]
        )

    family_classifier = load_classifier(0)
    return LanguageModel(
        family_classifier,
        {
            family: load_classifier(i)
            for i, family in enumerate(family_classifier.names, 1)
        },
    )


def save_toxicity_model(
    spark: SparkSession, model: ToxicityModel, base_path: str
) -> None:
    arrays = {}
    if expansion := model.margins:
        arrays = {
            "length": expansion.kernel.length,
            "decay": expansion.kernel.decay,
            "subsequences": expansion.subsequences,
            "weights": expansion.weights,
            "intercept": expansion.intercept,
            "curve": model.weights,
        }
    with VersionStore(spark, base_path).create("toxicity_model") as version:
        _write_arrays(spark, version, arrays)


def load_toxicity_model(spark: SparkSession, base_path: str) -> ToxicityModel:
    arrays = _read_arrays(
        spark, _get_latest_version(spark, base_path, "toxicity_model")
    )
    if not arrays:
        return ToxicityModel()
    kernel = SubsequenceKernel(arrays["length"].item(), arrays["decay"].item())
    expansion = KernelExpansion(
        kernel, arrays["subsequences"], arrays["weights"], arrays["intercept"].item()
    )
    return ToxicityModel(expansion, arrays["curve"])


def save_index(spark: SparkSession, index: MultiIndex, base_path: str) -> None:
    """Save an index. Executors write the entries; only the codebooks and cell sizes are held on the driver."""
    arrays = {
        "first": index.codebooks.first,
        "second": index.codebooks.second,
        "sizes": index.sizes,
    }
    with VersionStore(spark, base_path).create("index") as version:
        _write_arrays(spark, version, arrays)
        index.entries.write.parquet(files.join(version.path, "entries"))


def load_index(spark: SparkSession, base_path: str) -> MultiIndex:
    version = _get_latest_version(spark, base_path, "index")
    arrays = _read_arrays(spark, version)
    entries_df = spark.read.parquet(files.join(version.path, "entries"))
    return MultiIndex(
        entries_df, Codebooks(arrays["first"], arrays["second"]), arrays["sizes"]
    )


def save_clustering(
    spark: SparkSession, clustering: ClusteringResult, base_path: str
) -> None:
    """Save a clustering. Executors write the members; only settings, centroids and pivots are held on the driver."""
    arrays = {
        "centres": clustering.centroids.centres,
        "pivot_points": clustering.centroids.pivots.points,
    }
    with VersionStore(spark, base_path).create("clustering") as version:
        _write_arrays(spark, version, arrays | asdict(clustering.settings))
        clustering.members.write.parquet(files.join(version.path, "members"))


def load_clustering(spark: SparkSession, base_path: str) -> ClusteringResult:
    version = _get_latest_version(spark, base_path, "clustering")
    arrays = _read_arrays(spark, version)
    members_df = spark.read.parquet(files.join(version.path, "members"))
    centroids = Centroids(arrays.pop("centres"), Pivots(arrays.pop("pivot_points")))
    return ClusteringResult(
        KMeansSettings(**{name: value.item() for name, value in arrays.items()}),
        centroids,
        members_df,
    )
