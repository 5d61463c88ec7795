"""Save/load round-trip tests for models and indexes. The texts and the insult are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENT_SCHEMA, create_df, generate_text
from wardlight.llm import store
from wardlight.llm.clustering import KMeansSettings, cluster_vectors
from wardlight.llm.language import fit_language_model
from wardlight.llm.multi_index import MultiIndex
from wardlight.llm.toxicity import ToxicityModel, fit_toxicity_from_texts


def test_loaded_language_model_gives_same_predictions(spark, tmp_path):
    rows = [
        (doc_id, generate_text(30, doc_id, lang), lang, None)
        for doc_id, lang in enumerate(["en", "de", "fr", "ru"] * 10)
    ]
    documents = create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(1)
    fitted = fit_language_model(documents)
    store.save_language_model(spark, fitted, str(tmp_path))
    models = fitted, store.load_language_model(spark, str(tmp_path))
    predictions = documents.select(
        *(model.identify(F.col("text")) for model in models), "lang"
    ).collect()
    assert all(
        before == after and after.language == language
        for before, after, language in predictions
    )


def test_loads_latest_complete_toxicity_model(spark, tmp_path):
    fitted = fit_toxicity_from_texts([(True, "you blockwit"), (False, "you there")])
    texts = ["a blocckwit", "there", ""]
    for model in (ToxicityModel(), fitted):
        store.save_toxicity_model(spark, model, str(tmp_path))
        assert store.load_toxicity_model(spark, str(tmp_path)).scorer()(
            texts
        ) == model.scorer()(texts)
    (tmp_path / "000000009-toxicity_model").mkdir()
    assert (
        store.load_toxicity_model(spark, str(tmp_path)).scorer()(texts)
        == fitted.scorer()(texts)
        != [0, 0, 0]
    )
    with pytest.raises(FileNotFoundError, match="no complete language model"):
        store.load_language_model(spark, str(tmp_path))


def test_loaded_index_returns_same_neighbours(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(100, 5)).tolist()))
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>").coalesce(1)
    original_index = MultiIndex.build(vectors)
    store.save_index(spark, original_index, str(tmp_path))
    indexes = original_index, store.load_index(spark, str(tmp_path))
    before, after = (
        sorted(index.search(vectors, k=3, depth=20).collect()) for index in indexes
    )
    assert before == after and len(after) == 300


@pytest.mark.parametrize("count", [0, 60])
def test_loaded_clustering_gives_same_assignments(spark, tmp_path, count):
    vectors = spark.range(count).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id * 3)) AS embedding"
    )
    fitted = cluster_vectors(
        vectors,
        KMeansSettings(
            clusters=4, dimensions=2, rounds=2, scale=100.0, seed=3, pivots=3
        ),
    )
    store.save_clustering(spark, fitted, str(tmp_path))
    loaded = store.load_clustering(spark, str(tmp_path))
    assignments = sorted(fitted.members.collect())
    assert loaded.settings == fitted.settings and len(assignments) == count
    assert (
        sorted(loaded.predict(vectors).collect())
        == sorted(loaded.members.collect())
        == assignments
    )
