"""Backtests that compare predictions for past weeks with actual cases.

Every backtest returns the columns that :mod:`surgecast.operators.accuracy` reads:
``casos_real`` and ``log_real``, ``casos_pred`` and ``log_pred``, and the persistence baseline
``casos_now`` and ``log_now``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    element_at,
    expm1,
    log1p,
    when,
)

from surgecast.columns import HORIZONS, SERIES_WEEK, WEEK
from surgecast.functions.epiweeks import calendar_week_after
from surgecast.functions.instants import utc_day
from surgecast.models.ensemble import TreeEnsemble
from surgecast.models.scoring import with_prediction
from surgecast.operators.direct import DirectModels, predict_changes
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    HISTORY_WEEKS,
    TARGET_ALIGNMENT,
    add_features,
    drop_old_weeks,
    is_complete,
    build_weekly_history,
)
from surgecast.operators.labels import (
    FIRST_TEST_YEAR,
    lead_value,
    label_with_delta_targets,
    in_fold,
    split_by_year,
    with_lead_values,
)
from surgecast.operators.records import (
    filter_valid_week_records,
    is_usable_week,
    parse_values,
)
from surgecast.operators.recursive import with_log_path, with_state

RESIDUAL_COLUMNS = (*SERIES_WEEK, "casos", "log_pred", "casos_pred", "residual", "side")


def direct_backtest(
    origins: DataFrame, models: DirectModels, extra_lead_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per labelled example and horizon. Predictions are not clamped or rounded.

    The target week and its ``extra_lead_columns`` are added with the prefix ``target_``.
    """
    target_columns = {
        f"target_{name}": _value_at_horizon(name)
        for name in (*WEEK, *extra_lead_columns)
    }
    log_pred = col("log_lag1") + col("log_change")
    return (
        predict_changes(origins, models)
        .withColumnRenamed("casos", "casos_now")
        .withColumns(
            target_columns
            | {"casos_real": _value_at_horizon("casos"), "log_pred": log_pred}
        )
        .withColumns(
            {
                "log_now": log1p("casos_now"),
                "log_real": log1p("casos_real"),
                "casos_pred": expm1("log_pred"),
            }
        )
    )


def holdout_residuals(examples: DataFrame, model: TreeEnsemble | None) -> DataFrame:
    """Score the test fold with the recursive model, using observed lags, and add residuals."""
    return (
        with_prediction(examples.filter(in_fold("test")), model, "log_pred")
        .withColumns(
            {
                "casos_real": col("casos"),
                "log_real": col("log_casos"),
                "casos_now": expm1("log_lag1"),
                "log_now": col("log_lag1"),
                "casos_pred": expm1("log_pred"),
            }
        )
        .withColumn("residual", col("casos") - col("casos_pred"))
        .withColumn("side", when(col("residual") > 0, "under").otherwise("over"))
    )


def join_actuals(
    forecast: DataFrame, weeks: DataFrame, records: DataFrame
) -> DataFrame:
    """Join dated forecasts to the actual cases in ``weeks``, ``horizon`` weeks after the base week.

    The join uses the calendar week because the week label skips week 53. ``already_known`` flags
    weeks with usable cases in ``records`` before the run date, which happens for stale series.
    """
    usable_records = parse_values(filter_valid_week_records(records)).filter(
        is_usable_week()
    )
    first_known = date_format(utc_day(F.min("pulled_at")), "yyyyMMdd").alias(
        "first_known"
    )
    actuals = weeks.select(*SERIES_WEEK, col("casos").alias("casos_real")).join(
        usable_records.groupBy(*SERIES_WEEK).agg(first_known), list(SERIES_WEEK)
    )
    return (
        forecast.withColumns(calendar_week_after("base_ano", "base_semana", "horizon"))
        .join(actuals, list(SERIES_WEEK))
        .withColumns({"log_real": log1p("casos_real"), "log_now": log1p("casos_now")})
        .withColumn("already_known", col("first_known") < col("run_date"))
    )


def backtest_both_methods(
    weeks: DataFrame, direct_models: DirectModels, recursive_model: TreeEnsemble | None
) -> DataFrame:
    """Run the direct backtest and add ``log_recursive``, a recursive forecast from the same origin.

    Both alignments share one sort of each series, so no join is needed to combine them.
    """
    recent_weeks = drop_old_weeks(weeks, HISTORY_WEEKS, before_year=FIRST_TEST_YEAR)
    state_df = with_state(
        add_features(
            build_weekly_history(with_lead_values(recent_weeks)), TARGET_ALIGNMENT
        )
    )
    features_df = add_features(state_df, AS_OF_ALIGNMENT)
    examples = split_by_year(
        label_with_delta_targets(
            features_df.filter(is_complete(features_df, AS_OF_ALIGNMENT))
        )
    )
    origins = examples.filter(in_fold("test") & col("state").isNotNull())
    backtest = direct_backtest(with_log_path(origins, recursive_model), direct_models)
    return backtest.withColumn("log_recursive", element_at("log_path", col("horizon")))


def _value_at_horizon(name: str) -> Column:
    return element_at(
        array(*[lead_value(name, horizon) for horizon in HORIZONS]), col("horizon")
    )
