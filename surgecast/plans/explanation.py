"""Queries that explain models and their forecasts.

Models are loaded from ``model_dir`` if it is given; otherwise the imported models are used.
"""

from pyspark.sql import DataFrame, SparkSession

from surgecast.columns import RECURSIVE_HORIZON
from surgecast.models.catalog import MODEL_KEY, PRODUCTION, VALIDATION
from surgecast.operators import importance
from surgecast.operators.direct import select_headline_model
from surgecast.operators.features import latest_features
from surgecast.operators.labels import (
    build_direct_test_examples,
    in_fold,
    build_recursive_examples,
)
from surgecast.operators.records import NO_FILTER, Selection
from surgecast.plans.inputs import (
    load_direct_models,
    load_recursive_model,
    read_trees,
    read_weeks,
)


def gain_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top ten features by gain for each saved model."""
    scores = importance.gain_scores(read_trees(spark, data_dir, model_dir))
    top_features = importance.leading_features(scores, MODEL_KEY)
    return top_features.select(*MODEL_KEY, "place", "feature", "n_splits", "score")


def shapley_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the recursive model's top ten features by mean absolute Shapley value on test rows."""
    model = load_recursive_model(spark, data_dir, VALIDATION, model_dir)
    test_df = build_recursive_examples(read_weeks(spark, data_dir)).filter(
        in_fold("test")
    )
    scores = importance.shapley_scores(
        test_df, {RECURSIVE_HORIZON: model} if model else {}
    )
    top_features = importance.leading_features(scores, ["horizon"])
    return top_features.select("place", "feature", "score", "mean_signed", "n_rows")


def approx_shapley_by_horizon(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute Shapley feature importance for each horizon from one to four weeks.

    Table lookups make attribution cheap enough to use every test row, so the estimate has no
    sampling error. All four models are explained in one pass.
    """
    test_df = build_direct_test_examples(read_weeks(spark, data_dir))
    models = load_direct_models(spark, data_dir, VALIDATION, model_dir)
    scores = importance.shapley_scores(test_df, models)
    return scores.select("horizon", "feature", "n_rows", "score")


def forecast_drivers(
    spark: SparkSession,
    data_dir: str,
    model_set: str = PRODUCTION,
    model_dir: str | None = None,
    only: Selection = NO_FILTER,
) -> DataFrame:
    """Return the feature contributions to each series' current week+4 forecast."""
    models = select_headline_model(
        load_direct_models(spark, data_dir, model_set, model_dir)
    )
    features_df = latest_features(read_weeks(spark, data_dir, only))
    return importance.contributions(features_df, models).drop("horizon")
