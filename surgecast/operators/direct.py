"""Direct forecasts: one model per horizon predicts the change in log cases from the base week."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, floor, greatest, lag, lit, zeroifnull

from surgecast.columns import HEADLINE_HORIZON, SERIES
from surgecast.functions.epiweeks import advance_week, week_label
from surgecast.functions.reshape import explode_cases
from surgecast.models.ensemble import TreeEnsemble
from surgecast.models.scoring import require_features, with_prediction, with_predictions
from surgecast.operators.ordering import week_window

# Models by horizon. An empty mapping means the model set is not ready and yields no forecasts.
DirectModels = Mapping[int, TreeEnsemble]

FORECAST_COLUMNS = (
    *SERIES,
    "horizon",
    "base_ano",
    "base_semana",
    "ano",
    "semana",
    "week_label",
    "log_pred",
    "casos_pred",
)


def select_headline_model(models: DirectModels) -> DirectModels:
    """Select the model that determines the risk level, for jobs that need no other horizon."""
    return {
        horizon: model
        for horizon, model in models.items()
        if horizon == HEADLINE_HORIZON
    }


def predict_changes(df: DataFrame, models: DirectModels) -> DataFrame:
    """Return one row per input row and ``horizon``, with the predicted ``log_change``."""
    if not models:
        return with_prediction(df, None, "log_change").withColumn("horizon", lit(0))
    scored_df = with_predictions(
        df, {f"change{horizon}": model for horizon, model in models.items()}
    )
    changes = (
        {"horizon": horizon, "log_change": col(f"change{horizon}")}
        for horizon in models
    )
    return scored_df.select(*df.columns, explode_cases(changes))


def clamped_log_cases(log_change: Column) -> Column:
    """Return the base week's log cases plus the predicted change, clamped to a minimum of zero."""
    return greatest(col("log_lag1") + log_change, lit(0.0))


def predicted_case_count(log_change: Column) -> Column:
    """Convert :func:`clamped_log_cases` to an integer case count, rounded down."""
    return floor(expm1(clamped_log_cases(log_change)))


def direct_forecast(base_df: DataFrame, models: DirectModels) -> DataFrame:
    """Return one row per base row and horizon, with :data:`FORECAST_COLUMNS` added."""
    return with_forecast_weeks(predict_changes(base_df, models))


def with_forecast_weeks(changes: DataFrame) -> DataFrame:
    """Derive the forecast week and predicted cases from ``horizon`` and ``log_change``."""
    log_change = col("log_change")
    base_renames = {"ano": "base_ano", "semana": "base_semana", "casos": "casos_now"}
    return (
        changes.withColumnsRenamed(base_renames)
        .withColumns(advance_week("base_ano", "base_semana", "horizon"))
        .withColumns(
            {
                "week_label": week_label(),
                "log_pred": clamped_log_cases(log_change),
                "casos_pred": predicted_case_count(log_change),
            }
        )
    )


def with_retrospective_predictions(df: DataFrame, models: DirectModels) -> DataFrame:
    """Add to each complete row the one-week-ahead prediction made from the previous row.

    ``raw_pred`` is not clamped and is null on the first row of a series; ``predicao_casos`` is the
    integer value used for display.
    """
    model = models.get(1)
    lagged_names = {
        name: f"before_{name}"
        for name in ("log_lag1", *(model.features if model else ()))
    }
    require_features(lagged_names, df.columns)
    if model:
        model = replace(model, features=tuple(map(lagged_names.get, model.features)))
    # Compute lags first, while rows are still sorted by series; scoring would lose the sort order.
    lagged_df = df.withColumns(
        {alias: lag(name).over(week_window()) for name, alias in lagged_names.items()}
    )
    return (
        with_prediction(lagged_df, model, "log_change")
        .withColumn(
            "raw_pred", expm1(col(lagged_names["log_lag1"]) + col("log_change"))
        )
        .withColumn("predicao_casos", zeroifnull(col("raw_pred").cast("bigint")))
        .drop("log_change", *lagged_names.values())
    )
