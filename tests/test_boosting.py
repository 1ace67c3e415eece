"""Tests for pooled gradient boosting on a synthetic regression problem."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from surgecast.models import mllib
from surgecast.models.ensemble import TreeEnsemble

FEATURES = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(6000, 4)).astype(np.float32), columns=FEATURES)
    signal = np.sin(2 * pdf.a) + pdf.b * (pdf.c > 0)
    keys = {
        "geocode": pdf.index,
        "disease": "dengue",
        "ano": 2021 + pdf.index % 3,
        "semana": 1,
    }
    return pdf.assign(y=signal + rng.normal(0, 0.5, len(pdf)), **keys)


def to_feature_matrix(pdf):
    return np.ascontiguousarray(pdf[list(FEATURES)].to_numpy().T)


def holdout_rmse(model, pdf):
    holdout_pdf = pdf[pdf.ano == 2023]
    return np.sqrt(
        np.mean((model.predict(to_feature_matrix(holdout_pdf)) - holdout_pdf.y) ** 2)
    )


def assert_leaves_match_residuals(pdf, model, settings):
    """Assert, tree by tree, that each leaf value is the regularised mean residual of its rows."""
    batch = to_feature_matrix(pdf)
    residual = pdf.y.to_numpy() - model.base_score
    assert len(model.trees) == settings.n_trees
    for tree in model.trees:
        sums = np.bincount(tree.route(batch), residual)
        counts = np.bincount(tree.route(batch))
        soft_thresholded = np.sign(sums) * np.maximum(np.abs(sums) - settings.l1, 0)
        expected = settings.learning_rate * soft_thresholded / (counts + settings.l2)
        assert len(tree.leaves) <= 2**settings.max_depth
        np.testing.assert_array_equal(np.take(tree.cover, tree.leaves), counts)
        np.testing.assert_allclose(
            np.take(tree.leaf_value, tree.leaves), expected, atol=1e-10
        )
        residual = residual - tree.predict(batch)


def brute_force_best_gain(batch, residual, thresholds, settings):
    """Return the maximum split gain by evaluating every candidate threshold on all rows."""

    def leaf_gain(values):
        return max(abs(values.sum()) - settings.l1, 0) ** 2 / (
            len(values) + settings.l2
        )

    masks = (
        values < threshold
        for values, candidates in zip(batch, thresholds)
        for threshold in candidates
    )
    return max(
        leaf_gain(residual[mask]) + leaf_gain(residual[~mask]) for mask in masks
    ) - leaf_gain(residual)


def test_converted_model_matches_spark_ml_predictions(spark, table):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train_df = assembler.transform(spark.createDataFrame(table[:500]))
    gbt_model = GBTRegressor(labelCol="y", maxIter=3, maxDepth=3).fit(train_df)
    scored_pdf = gbt_model.transform(train_df).drop("features").toPandas()
    converted = TreeEnsemble(FEATURES, 0.0, tuple(mllib.read_trees(spark, gbt_model)))
    np.testing.assert_allclose(
        converted.predict(to_feature_matrix(scored_pdf)), scored_pdf.prediction
    )
