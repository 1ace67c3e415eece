"""Queries that evaluate the validation models on the held-out test years.

Models are loaded from ``model_dir`` if it is given; otherwise the imported models are used.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from surgecast.columns import SERIES, SERIES_WEEK
from surgecast.models.catalog import PRODUCTION, VALIDATION
from surgecast.operators import accuracy, backtest, charts
from surgecast.operators.direct import DirectModels, select_headline_model
from surgecast.operators.labels import (
    build_direct_test_examples,
    build_recursive_examples,
)
from surgecast.operators.outlook import with_locality
from surgecast.operators.recursive import latest_state, with_log_path
from surgecast.plans.forecasting import (
    DEFAULT_RUN_DATES,
    direct_forecast,
    forecast_as_of,
)
from surgecast.plans.inputs import (
    load_direct_models,
    load_models,
    load_recursive_model,
    read_records,
    read_weeks,
)
from surgecast.sources.tables import read_table

_COMMON_METRICS = ("n", "n_zero", "r2_log", "r2_orig", "mae", "mape")


def direct_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predictions and actuals for every test week at all four horizons."""
    return _run_full_backtest(spark, data_dir, model_dir).select(
        *SERIES_WEEK,
        "horizon",
        "target_ano",
        "target_semana",
        "casos_now",
        "casos_real",
        "log_real",
        "log_pred",
        "casos_pred",
    )


def horizon_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute out-of-time R2, MAE and MAPE per horizon, along with a naive no-change baseline."""
    metrics = (*_COMMON_METRICS, "r2_log_naive", "mae_naive")
    predictions = _run_full_backtest(spark, data_dir, model_dir)
    return accuracy.error_measures(predictions, ["horizon"], metrics)


def series_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute error metrics per series and horizon to show where the forecast is reliable."""
    metrics = (*_COMMON_METRICS, "mae_naive", "bias", "skill")
    predictions = _run_full_backtest(spark, data_dir, model_dir)
    return accuracy.error_measures(predictions, [*SERIES, "horizon"], metrics)


def regional_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute errors per disease and horizon, by state and overall, to inform planning margins."""
    localities = read_table(spark, data_dir, "localities")
    predictions = with_locality(
        _run_full_backtest(spark, data_dir, model_dir), localities
    )
    return accuracy.error_measures_by_state(predictions, _COMMON_METRICS)


def realtime_accuracy(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate point-in-time forecasts for past run dates against the latest actuals.

    The backtest uses revised data and therefore overstates accuracy. These forecasts use only the
    data pulled by their run date. Weeks with no actuals yet are excluded. Weeks that were
    ``already_known`` on the run date, which only occur for stale series, are reported separately.
    """
    forecasts = forecast_as_of(spark, data_dir, run_dates, model_dir=model_dir)
    records = read_records(spark, data_dir)
    joined_df = backtest.join_actuals(forecasts, read_weeks(spark, data_dir), records)
    return accuracy.error_measures(
        joined_df,
        ["run_date", "horizon", "already_known"],
        (*_COMMON_METRICS, "mae_naive", "bias"),
    )


def risk_confusion(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build a confusion matrix of predicted vs. actual risk to show missed and false alarms."""
    return accuracy.risk_confusion(_run_full_backtest(spark, data_dir, model_dir))


def warning_lead_time(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the warning lead time, in weeks, for each outbreak onset."""
    weeks = accuracy.with_onsets(read_weeks(spark, data_dir))
    models = load_direct_models(spark, data_dir, VALIDATION, model_dir)
    return accuracy.warning_lead_time(
        _run_backtest(weeks, models, also_ahead=["is_onset"])
    )


def peak_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare the week and magnitude of each year's actual peak with the week+4 forecast peak."""
    models = select_headline_model(
        load_direct_models(spark, data_dir, VALIDATION, model_dir)
    )
    return accuracy.peak_accuracy(_run_backtest(read_weeks(spark, data_dir), models))


def turning_point_accuracy(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute directional accuracy for rises, declines and turning points."""
    weeks = accuracy.with_prior_move(read_weeks(spark, data_dir))
    models = load_direct_models(spark, data_dir, VALIDATION, model_dir)
    return accuracy.turning_point_accuracy(_run_backtest(weeks, models))


def approx_forecast_intervals(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate 90% prediction intervals for current forecasts from per-horizon backtest errors."""
    forecast = direct_forecast(spark, data_dir, model_dir=model_dir)
    return accuracy.with_intervals(
        forecast, _run_full_backtest(spark, data_dir, model_dir)
    ).select(
        *SERIES,
        "horizon",
        "log_pred",
        "casos_pred",
        "q_low",
        "q_high",
        "casos_low",
        "casos_high",
    )


def holdout_residuals(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return actuals and the recursive model's predictions and residuals for every test week."""
    examples = build_recursive_examples(read_weeks(spark, data_dir))
    model = load_recursive_model(spark, data_dir, VALIDATION, model_dir)
    return backtest.holdout_residuals(examples, model).select(
        *backtest.RESIDUAL_COLUMNS
    )


def validation_timeline(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build each series' log-scale timeline of history, test predictions and recursive forecast."""
    examples = build_recursive_examples(read_weeks(spark, data_dir))
    models = load_models(spark, data_dir, model_dir=model_dir)
    predictions = backtest.holdout_residuals(examples, models.recursive(VALIDATION))
    forecast_paths = with_log_path(latest_state(examples), models.recursive(PRODUCTION))
    return charts.validation_timeline(examples, predictions, forecast_paths)


def recursive_vs_direct(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare recursive and direct forecast errors, using every test week as a forecast origin."""
    weeks = read_weeks(spark, data_dir)
    models = load_models(spark, data_dir, VALIDATION, model_dir)
    predictions = backtest.backtest_both_methods(
        weeks, models.direct(VALIDATION), models.recursive(VALIDATION)
    )
    return accuracy.compare_methods(predictions)


def _run_full_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    models = load_direct_models(spark, data_dir, VALIDATION, model_dir)
    return _run_backtest(read_weeks(spark, data_dir), models)


def _run_backtest(
    weeks: DataFrame, models: DirectModels, also_ahead: Sequence[str] = ()
) -> DataFrame:
    return backtest.direct_backtest(
        build_direct_test_examples(weeks, also_ahead), models, also_ahead
    )
