"""Tests that boosting large folds in shared passes yields the same trees as fitting each fold separately."""

import pytest
from pyspark.ml.classification import GBTClassifier

from wardlight.models import histograms, joint_boosting, validation
from wardlight.models.store import FoldFitCache
from wardlight.models.training_set import TrainingSet
from wardlight.models.trees import TreeSettings, fit_trees
from wardlight.models.validation import CrossValidationTask
from wardlight.operators.folds import Fold

# Low cardinality ensures Spark ML tries the same split thresholds.
# Covers negative, mostly null, mostly zero and constant features.
LOW_CARDINALITY_FEATURES = {
    "level": "double(pmod(hash(id, 1), 9) - 4)",
    "reading": "if(pmod(hash(id, 2), 3) = 0, double(pmod(hash(id, 3), 12)), NULL)",
    "events": "if(pmod(hash(id, 4), 11) = 0, NULL, greatest(0, pmod(hash(id, 5), 9) - 5))",
    "nothing": "0",
}
MIXED_CARDINALITY_FEATURES = LOW_CARDINALITY_FEATURES | {"wave": "sin(id) * id"}
LABEL_EXPR = "int(pmod(hash(id, 6), 100) < 25 + 4 * level + 2 * nvl(reading, 0) + 9 * nvl(events, -1)) AS y"


def make_training_set(spark, feature_exprs: dict, *fold_ends: int) -> TrainingSet:
    df = spark.range(max(fold_ends)).selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    folds = [
        Fold(fold_number, f"id < {end}", "false")
        for fold_number, end in enumerate(fold_ends)
    ]
    return TrainingSet.of(
        df.selectExpr("*", LABEL_EXPR), list(feature_exprs), ["y"], ["id"], folds
    )


def scores(model, training_set: TrainingSet) -> list[float]:
    return [
        score
        for _, score in sorted(
            model.score(training_set.rows).select("id", "score").collect()
        )
    ]


@pytest.fixture
def all_folds_large(monkeypatch):
    monkeypatch.setattr(joint_boosting, "_FEWEST_ROWS", 0)
    monkeypatch.setattr(histograms, "_ROWS_PER_BLOCK", 700)


def test_large_folds_train_on_all_rows_without_per_fold_fits_or_copies(
    spark, monkeypatch
):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("a large fold was fitted on its own"),
    )
    monkeypatch.setattr(
        TrainingSet, "_copy", lambda *_: pytest.fail("the rows were copied")
    )
    training_set = make_training_set(spark, MIXED_CARDINALITY_FEATURES, 60_000, 90_000)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    fold_models = CrossValidationTask(training_set, "y").fit_folds(
        training_set.sizes("y"), TreeSettings(n_trees=2, column_fraction=1)
    )
    for fold_size in training_set.sizes("y"):
        first_tree_predictions_df = (
            fold_models[fold_size.fold.number]
            .stages[0]
            .model.trees[0]
            .transform(
                training_set.matching(fold_size.fold.trains, "y").withColumnRenamed(
                    "_features", "features"
                )
            )
        )
        assert first_tree_predictions_df.selectExpr("avg(prediction)").first()[
            0
        ] == pytest.approx(2 * fold_size.train_rate - 1, abs=1e-12)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(("depth", "min_leaf_rows"), [(3, 40), (2, 1100)])
def test_jointly_fitted_trees_match_spark_ml(
    spark, all_folds_large, depth, min_leaf_rows
):
    settings = TreeSettings(
        n_trees=4,
        learning_rate=0.5,
        depth=depth,
        column_fraction=1,
        min_leaf_rows=min_leaf_rows,
    )
    training_set = make_training_set(spark, LOW_CARDINALITY_FEATURES, 2000, 5000)
    fold_models = CrossValidationTask(training_set, "y").fit_folds(
        training_set.sizes("y"), settings
    )
    for fold_size in training_set.sizes("y"):
        joint_model = fold_models[fold_size.fold.number]
        spark_ml_model = fit_trees(
            training_set.for_fitting(fold_size, "y"), fold_size, settings
        )
        assert scores(joint_model, training_set) == pytest.approx(
            scores(spark_ml_model, training_set), abs=1e-6
        )
        assert joint_model.importances(LOW_CARDINALITY_FEATURES) == pytest.approx(
            spark_ml_model.importances(LOW_CARDINALITY_FEATURES), abs=1e-6
        )


def test_fold_model_is_independent_of_later_rows_and_other_folds(
    spark, all_folds_large, monkeypatch
):
    monkeypatch.setattr(joint_boosting, "_ROWS_FOR_THRESHOLDS", 500)
    settings = TreeSettings(n_trees=3, column_fraction=0.6, min_leaf_rows=5)
    multi_fold_set = make_training_set(
        spark, MIXED_CARDINALITY_FEATURES, 1000, 3000, 6000
    )
    single_fold_set = make_training_set(spark, MIXED_CARDINALITY_FEATURES, 3000)
    joint_model = CrossValidationTask(multi_fold_set, "y").fit_folds(
        multi_fold_set.sizes("y"), settings
    )[1]
    monkeypatch.setattr(histograms, "_ROWS_PER_BLOCK", 333)
    assert scores(joint_model, multi_fold_set) == scores(
        CrossValidationTask(single_fold_set, "y").fit_fold(
            *single_fold_set.sizes("y"), settings
        ),
        multi_fold_set,
    )


def test_cached_folds_are_reloaded_instead_of_refitted(
    spark, all_folds_large, monkeypatch, tmp_path
):
    training_set = make_training_set(spark, MIXED_CARDINALITY_FEATURES, 1000, 2000)
    settings = TreeSettings(n_trees=2, column_fraction=1)
    (cached_fold, uncached_fold), requested_folds = training_set.sizes("y"), []
    original_model = CrossValidationTask(
        training_set, "y", FoldFitCache(spark, str(tmp_path))
    ).fit_fold(cached_fold, settings)

    def spy_fit_jointly(training, target, folds, settings):
        requested_folds.extend(folds)
        return joint_boosting.fit_jointly(training, target, folds, settings)

    monkeypatch.setattr(validation, "fit_jointly", spy_fit_jointly)
    rerun_models = CrossValidationTask(
        training_set, "y", FoldFitCache(spark, str(tmp_path))
    ).fit_folds([cached_fold, uncached_fold], settings)
    assert requested_folds == [uncached_fold] and scores(
        rerun_models[0], training_set
    ) == scores(original_model, training_set)
