"""Apply models to DataFrames. Scoring is a narrow transformation and adds no shuffle.

Hundreds of trees written as SQL expressions would exceed JVM compilation limits, so rows are scored
in Arrow batches. Only the feature columns are sent to Python, and only once for all models.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    from_json,
    lit,
    posexplode,
    struct,
)

from surgecast.errors import ModelError
from surgecast.functions.reshape import record
from surgecast.models.arrow import to_batch, to_lists
from surgecast.models.ensemble import TreeEnsemble
from surgecast.models.shapley import Explainer, build_explainer

_FEATURE_SLOTS_TYPE = (
    "array<struct<horizon: int, position: int, feature: string, baseline: double>>"
)
_ATTRIBUTION_SUMS_SCHEMA = "horizon int, position int, feature string, signed double, absolute double, n_rows bigint"


def with_predictions(df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Add one prediction column per model, named after its key in ``models``."""
    condensed = [model.condensed() for model in models.values()]

    @arrow_udf("array<double>")
    def model_outputs(features: pa.Array) -> pa.Array:
        return to_lists(
            np.array(
                [
                    model.predict(_to_feature_matrix(features, model))
                    for model in condensed
                ]
            )
        )

    prediction_cols = {
        name: col("outputs")[position] for position, name in enumerate(models)
    }
    scored_df = df.withColumn(
        "outputs", model_outputs(_build_feature_struct(df, condensed))
    )
    return scored_df.withColumns(prediction_cols).drop("outputs")


def with_prediction(
    df: DataFrame, model: TreeEnsemble | None, output_col: str
) -> DataFrame:
    """Add a prediction column for one model. Return an empty DataFrame if ``model`` is ``None``."""
    if model is None:
        return df.limit(0).withColumn(output_col, lit(None).cast("double"))
    return with_predictions(df, {output_col: model})


def predict_recursively(
    model: TreeEnsemble,
    history: Column,
    lags: Mapping[str, range],
    steps: Sequence[Mapping[str, Column]],
) -> Column:
    """Return one prediction per step, feeding each back into the ``history`` array.

    A feature in ``lags`` is the mean of the history values at those offsets from the end. Each
    entry in ``steps`` supplies the remaining features. All steps run in a single Python UDF call.
    """
    require_features(model.features, [*lags, *steps[0]])
    condensed, n_steps = model.condensed(), len(steps)

    @arrow_udf("array<double>")
    def recursive_outputs(initial_history: pa.Array, step_inputs: pa.Array) -> pa.Array:
        series = list(
            initial_history.flatten().to_numpy().reshape(len(initial_history), -1).T
        )
        for step_features in map(step_inputs.field, range(n_steps)):
            columns = [
                (
                    np.mean([series[-1 - lag] for lag in lags[name]], axis=0)
                    if name in lags
                    else step_features.field(name)
                )
                for name in condensed.features
            ]
            series.append(
                condensed.predict(
                    np.array(columns, np.float32).reshape(-1, len(initial_history))
                )
            )
        return to_lists(np.array(series[-n_steps:]))

    return recursive_outputs(history, struct(*map(record, steps)))


def with_attributions(df: DataFrame, models: Mapping[int, TreeEnsemble]) -> DataFrame:
    """Return one attribution row per input row, ``horizon`` in ``models`` and model feature.

    ``contribution`` is the exact Shapley value of ``feature``, ``position`` is the feature's index
    in its model, and ``feature_value`` is its value in the input row. The query fails if a model's
    ``baseline`` and contributions do not sum to its prediction on some row.
    """
    explainers = [
        (model.condensed(), build_explainer(model)) for model in models.values()
    ]
    slots = [
        {
            "horizon": horizon,
            "position": position,
            "feature": name,
            "baseline": explainer.baseline,
        }
        for horizon, (model, explainer) in zip(models, explainers)
        for position, name in enumerate(model.features)
    ]

    @arrow_udf("array<double>")
    def shapley_values(features: pa.Array) -> pa.Array:
        return to_lists(
            np.vstack([_compute_attributions(features, *pair) for pair in explainers])
        )

    contributions = posexplode(
        shapley_values(_build_feature_struct(df, models.values()))
    )
    values = array(*[slot["feature"] for slot in slots]).cast("array<double>")
    # One constant for the optimizer to fold, instead of hundreds of literals.
    metadata = from_json(lit(json.dumps(slots)), _FEATURE_SLOTS_TYPE)[col("slot")]
    return (
        (df if slots else df.limit(0))
        .select("*", contributions.alias("slot", "contribution"))
        .withColumns(
            {
                name: metadata[name]
                for name in ("horizon", "position", "feature", "baseline")
            }
        )
        .withColumn("feature_value", values[col("slot")])
        .drop("slot")
    )


def sum_attributions_per_batch(
    df: DataFrame, models: Mapping[int, TreeEnsemble]
) -> DataFrame:
    """Return partial sums of :func:`with_attributions`, one row per batch, model and feature.

    ``signed`` and ``absolute`` sum the raw and absolute Shapley values over ``n_rows`` rows.
    """
    explainers = {
        h: (model.condensed(), build_explainer(model)) for h, model in models.items()
    }

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for horizon, (model, explainer) in explainers.items():
                values = _compute_attributions(batch["features"], model, explainer)
                yield pa.record_batch(
                    {
                        "horizon": np.full(len(values), horizon, np.int32),
                        "position": np.arange(len(values), dtype=np.int32),
                        "feature": pa.array(model.features, pa.string()),
                        "signed": values.sum(axis=1),
                        "absolute": np.abs(values).sum(axis=1),
                        "n_rows": np.full(len(values), len(batch)),
                    }
                )

    features_df = df.select(
        _build_feature_struct(df, models.values()).alias("features")
    )
    return (features_df if models else features_df.limit(0)).mapInArrow(
        aggregate_batches, _ATTRIBUTION_SUMS_SCHEMA
    )


def feature_vector(df: DataFrame, features: Iterable[str]) -> Column:
    """Assemble the named features, in order, into the float32 array that models expect."""
    features = list(features)
    require_features(features, df.columns)
    return array(*features).cast("array<float>")


def require_features(features: Iterable[str], available: Iterable[str]) -> None:
    """Raise ``ModelError`` if any of ``features`` is missing from ``available``."""
    unknown = set(features).difference(available)
    if unknown:
        raise ModelError(
            f"the model names unknown features: {sorted(map(str, unknown))}"
        )


def _build_feature_struct(df: DataFrame, models: Iterable[TreeEnsemble]) -> Column:
    names = list(dict.fromkeys(name for model in models for name in model.features))
    require_features(names, df.columns)
    # With no features, a placeholder field still gives the task the row count.
    fields = [f"float(`{name}`) AS `{name}`" for name in names] or ["0"]
    return expr(f"struct({', '.join(fields)})")


def _compute_attributions(
    features: pa.StructArray, model: TreeEnsemble, explainer: Explainer
) -> np.ndarray:
    batch = _to_feature_matrix(features, model)
    attributions = explainer.attribute(batch)
    total = explainer.baseline + attributions.sum(axis=0)
    if not np.allclose(total, model.predict(batch), rtol=1e-9, atol=1e-9):
        raise ArithmeticError(
            "attributions and baseline do not add up to the prediction"
        )
    return attributions


def _to_feature_matrix(features: pa.StructArray, model: TreeEnsemble) -> np.ndarray:
    return to_batch(map(features.field, model.features)).reshape(
        len(model.features), len(features)
    )
