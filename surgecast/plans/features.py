"""Queries that build and profile model features and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from surgecast.columns import HORIZONS, SERIES_WEEK
from surgecast.models.scoring import feature_vector, require_features
from surgecast.operators import labels, payloads, profiles
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    TARGET_ALIGNMENT,
    build_features,
    feature_names,
)
from surgecast.operators.recursive import current_state
from surgecast.plans.inputs import read_weeks
from surgecast.sources.tables import read_table


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 features of the per-horizon models as of each complete week."""
    df = build_features(read_weeks(spark, data_dir), AS_OF_ALIGNMENT)
    return df.select(*SERIES_WEEK, "casos", *feature_names(AS_OF_ALIGNMENT))


def features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the recursive model's label and 20 features for each week that can be predicted."""
    df = build_features(read_weeks(spark, data_dir), TARGET_ALIGNMENT)
    return df.select(
        *SERIES_WEEK, "casos", "log_casos", *feature_names(TARGET_ALIGNMENT)
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, model_set: str = "no_climate", horizon: int = 1
) -> DataFrame:
    """Build float32 feature vectors for a saved model, in the feature order it expects."""
    model_filter = (col("model_set") == model_set) & (col("horizon") == horizon)
    metadata = read_table(spark, data_dir, "saved_models").filter(model_filter).first()
    feature_cols = metadata.features if metadata else []
    require_features(feature_cols, feature_names(AS_OF_ALIGNMENT))
    df = features_as_of(spark, data_dir)
    vectors = df.select(
        *SERIES_WEEK, feature_vector(df, feature_cols).alias("feature_values")
    )
    return vectors if metadata else vectors.limit(0)


def delta_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in log cases over the next one to four weeks for each complete week."""
    examples = labels.build_direct_examples(read_weeks(spark, data_dir))
    return examples.select(*SERIES_WEEK, "log_lag1", *map(labels.target_name, HORIZONS))


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each per-horizon example's fold and how many of its targets fall in the test years."""
    examples = labels.build_direct_examples(read_weeks(spark, data_dir))
    return examples.select(*SERIES_WEEK, "fold", "n_leaking")


def split_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recursive-model example's fold and the split rule applied to its series."""
    examples = labels.build_recursive_examples(read_weeks(spark, data_dir))
    return examples.select(*SERIES_WEEK, "pos", "split_rule", "fold")


def recursion_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recursive forecast's initial state: eight log values and the fixed features."""
    return current_state(read_weeks(spark, data_dir)).select(*SERIES_WEEK, "state.*")


def payload_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between training features and those rebuilt from the exported payload."""
    return payloads.payload_parity(
        payloads.rows_behind_payload(read_weeks(spark, data_dir))
    )


def climate_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate case growth with temperature and humidity at lags of up to eight weeks."""
    return profiles.climate_lag_correlation(read_weeks(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training years and the test years."""
    return profiles.feature_drift(
        features_as_of(spark, data_dir), feature_names(AS_OF_ALIGNMENT)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate quantiles of each feature per disease."""
    return profiles.feature_quantiles(
        features_as_of(spark, data_dir), feature_names(AS_OF_ALIGNMENT)
    )
