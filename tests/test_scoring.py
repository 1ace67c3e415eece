"""Tests for model scoring, feature attribution and model persistence."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgecast.errors import ModelError
from surgecast.models import catalog
from surgecast.models.scoring import with_predictions
from surgecast.models.store import ModelStore
from surgecast.plans import explanation, features
from surgecast.plans.inputs import load_models
from tests import plain_models
from tests.builders import read_rows, series, write_tables

SEEDS = st.integers(0, 10_000)


def random_batch(seed):
    """Generate feature values that often fall exactly on a split threshold."""
    return np.random.default_rng(seed).integers(-6, 7, (5, 12)).astype(np.float32) / 2


@pytest.fixture(scope="module")
def short_series(small_tables, tmp_path_factory):
    """Write the imported models and one series short enough for brute-force Shapley values."""
    model_tables = {
        name: read_rows(small_tables, name) for name in ("saved_models", "model_trees")
    }
    data_dir = tmp_path_factory.mktemp("short_series")
    return write_tables(data_dir, alert_records=series(202245, 18), **model_tables)


@settings(deadline=None, database=None)
@given(SEEDS)
def test_predictions_match_reference_tree_traversal(seed):
    model = plain_models.random_model(seed)
    batch = random_batch(seed)
    expected = [plain_models.expected_model_output(model, values) for values in batch.T]
    assert model.predict(batch) == pytest.approx(expected)
    assert model.condensed().predict(batch) == pytest.approx(expected)
    assert len(model.condensed().trees) < len(model.trees)


def test_forecast_contributions(spark, short_series):
    model = load_models(spark, short_series, "production").direct("production")[4]
    latest_row = max(features.features_as_of(spark, short_series).collect())
    values = [latest_row[name] for name in model.features]
    attributions = explanation.forecast_drivers(spark, short_series).collect()
    rows_by_feature = {row.feature: row for row in attributions}
    contributions = [rows_by_feature[name].contribution for name in model.features]
    assert [rows_by_feature[name].feature_value for name in model.features] == values
    assert contributions == pytest.approx(plain_models.shapley_values(model, values))
    total = rows_by_feature["sem_cos"].baseline + sum(contributions)
    assert total == pytest.approx(plain_models.expected_model_output(model, values))


def test_shapley_importance(spark, short_series):
    model = load_models(spark, short_series, "validation").recursive("validation")
    rows = (
        features.features_target(spark, short_series).select(*model.features).collect()
    )
    values = np.array([plain_models.shapley_values(model, row) for row in rows])
    scores = np.abs(values).mean(axis=0)
    top_indices = np.argsort(-scores, kind="stable")[:10]
    actual = sorted(explanation.shapley_importance(spark, short_series).collect())
    assert [row.feature for row in actual] == [
        model.features[index] for index in top_indices
    ]
    assert [row.score for row in actual] == pytest.approx(scores[top_indices])
    assert [row.mean_signed for row in actual] == pytest.approx(
        values.mean(axis=0)[top_indices]
    )
    assert {row.n_rows for row in actual} == {10}


def test_shapley_by_horizon(spark, short_series):
    has_four_later_weeks = "ano = 2023 AND semana <= 6"
    rows = (
        features.features_as_of(spark, short_series)
        .filter(has_four_later_weeks)
        .collect()
    )
    expected = {}
    for horizon, model in load_models(spark, short_series).direct("validation").items():
        values = [
            plain_models.shapley_values(model, [r[f] for f in model.features])
            for r in rows
        ]
        scores = zip(model.features, np.abs(values).mean(axis=0))
        expected |= {(horizon, feature, 6): score for feature, score in scores}
    actual = explanation.approx_shapley_by_horizon(spark, short_series).collect()
    assert {row[:3]: row.score for row in actual} == pytest.approx(expected)


def test_scoring_raises_on_missing_feature(spark):
    with pytest.raises(ModelError, match="x4"):
        with_predictions(
            spark.range(1).toDF("x0"), {"output": plain_models.random_model(0)}
        )


def test_loading_raises_when_tree_limit_is_exceeded(spark, small_tables, monkeypatch):
    monkeypatch.setattr(catalog, "MAX_LOADED_TREES", 400)
    assert load_models(spark, small_tables, "production").direct("production")
    with pytest.raises(ModelError, match="fewer sets"):
        load_models(spark, small_tables)


def test_save_upserts_by_model_set_and_horizon(spark, tmp_path):
    original, unchanged, replacement = map(plain_models.random_model, range(3))
    store = ModelStore(spark, str(tmp_path))
    assert store.load().models == {}
    store.save({("a/b", 1): original, ("a/b", 2): unchanged})
    store.save({("a/b", 1): replacement})
    loaded = ModelStore(spark, str(tmp_path)).load("a/b")
    assert loaded.models == {("a/b", 1): replacement, ("a/b", 2): unchanged}
    assert loaded.direct("a/b") == {}
