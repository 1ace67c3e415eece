"""Seasonal, lag and moving-average features, in the two alignments that the models use.

``AS_OF_ALIGNMENT`` treats a row as the base week from which the per-horizon models predict changes.
``TARGET_ALIGNMENT`` treats a row as the week the recursive model predicts, and uses only earlier
weeks. Offsets count rows within a series, so missing weeks are skipped, not filled.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, log1p, row_number

from surgecast.columns import INDICATORS, SERIES, SERIES_WEEK
from surgecast.functions.epiweeks import season_features
from surgecast.functions.numbers import snap_to_zero
from surgecast.operators.climate import impute_climate
from surgecast.operators.ordering import get_latest_week, week_window

HISTORY_WEEKS = 8
SEASON = ("sem_seno", "sem_cos")
CLIMATE_SOURCES = ("tempmed", "umidmed")
FEATURE_SOURCES = (*CLIMATE_SOURCES, *INDICATORS)


class Lookback(NamedTuple):
    """The mean of ``source`` over ``length`` rows, ending ``offset`` rows before the current row."""

    source: str
    offset: int
    length: int = 1

    @property
    def offsets(self) -> range:
        return range(self.offset, self.offset + self.length)


# Feature definitions in model input order; the two SEASON features precede them.
Alignment = Mapping[str, Lookback]

AS_OF_ALIGNMENT: Alignment = {
    **{f"log_lag{lag + 1}": Lookback("log_casos", lag) for lag in range(HISTORY_WEEKS)},
    "media_mov_4sem": Lookback("log_casos", 0, length=4),
    "media_mov_8sem": Lookback("log_casos", 0, length=8),
    "temp_atual": Lookback("tempmed", 0),
    "temp_lag2": Lookback("tempmed", 1),
    "temp_lag4": Lookback("tempmed", 3),
    "temp_4sem": Lookback("tempmed", 0, length=4),
    "umid_atual": Lookback("umidmed", 0),
    "umid_lag2": Lookback("umidmed", 1),
    "umid_lag4": Lookback("umidmed", 3),
    **{f"{name}_lag1": Lookback(name, 0) for name in INDICATORS},
}

TARGET_ALIGNMENT: Alignment = {
    **{
        f"log_lag{lag}": Lookback("log_casos", lag)
        for lag in range(1, HISTORY_WEEKS + 1)
    },
    "media_mov_4sem": Lookback("log_casos", 1, length=4),
    "media_mov_8sem": Lookback("log_casos", 1, length=8),
    "temp_lag2": Lookback("tempmed", 2),
    "temp_lag4": Lookback("tempmed", 4),
    "temp_4sem": Lookback("tempmed", 2, length=4),
    "umid_lag2": Lookback("umidmed", 2),
    "umid_lag4": Lookback("umidmed", 4),
    **{f"{name}_lag1": Lookback(name, 1) for name in INDICATORS},
}

# Features derived from the log case history, with their offsets from its latest value.
HISTORY_OFFSETS = {
    name: lookback.offsets
    for name, lookback in AS_OF_ALIGNMENT.items()
    if lookback.source == "log_casos"
}


def feature_names(
    alignment: Alignment, sources: Collection[str] = FEATURE_SOURCES
) -> tuple[str, ...]:
    """Return the features computable from cases and the optional ``sources``, in model order."""
    available_sources = {"log_casos", *sources}
    return (
        *SEASON,
        *(
            name
            for name, lookback in alignment.items()
            if lookback.source in available_sources
        ),
    )


def build_features(
    weeks: DataFrame, alignment: Alignment, key: Sequence[str] = SERIES
) -> DataFrame:
    """Add features to a clean weekly table and drop the rows with null features."""
    features_df = add_features(build_weekly_history(weeks, key), alignment, key)
    return features_df.filter(is_complete(features_df, alignment))


def latest_features(weeks: DataFrame, key: Sequence[str] = SERIES) -> DataFrame:
    """Return each series' forecast origin: its latest complete as-of row, regardless of age."""
    return get_latest_week(
        build_features(drop_old_weeks(weeks, 1, key=key), AS_OF_ALIGNMENT, key), key
    )


def drop_old_weeks(
    weeks: DataFrame,
    n_complete: int,
    before_year: int | None = None,
    key: Sequence[str] = SERIES,
) -> DataFrame:
    """Drop weeks that cannot affect a series' last ``n_complete`` rows, in either alignment.

    With ``before_year``, this applies to the last rows before that year, plus all later rows.
    Imputation never reads past a week with no nulls, and lags span at most eight rows, so a series
    can be truncated at such a week without changing the features, provided enough others follow it.
    """
    conditions = [
        f"{name} IS NOT NULL" for name in FEATURE_SOURCES if name in weeks.columns
    ]
    conditions.append("true" if before_year is None else f"ano < {before_year}")
    complete_week = f"IF({' AND '.join(conditions)}, semana, NULL)"
    lead_complete_week = expr(
        f"lead({complete_week}, {n_complete + HISTORY_WEEKS}) IGNORE NULLS"
    )
    marked_df = weeks.withColumn("far_ahead", lead_complete_week.over(week_window(key)))
    return marked_df.filter("far_ahead IS NULL").drop("far_ahead")


def build_weekly_history(weeks: DataFrame, key: Sequence[str] = SERIES) -> DataFrame:
    """Prepare clean weeks for feature generation: impute climate and add ``log_casos``."""
    imputed_df = impute_climate(weeks, CLIMATE_SOURCES, key).drop("n_filled")
    source_columns = {
        name: snap_to_zero(name) for name in FEATURE_SOURCES if name in weeks.columns
    }
    return imputed_df.withColumns(
        source_columns | {"log_casos": snap_to_zero("log1p(casos)")}
    )


def add_features(
    history: DataFrame, alignment: Alignment, key: Sequence[str] = SERIES
) -> DataFrame:
    """Add every feature whose source is in ``history``; null where there are too few prior rows."""
    lookbacks = {
        name: lookback
        for name, lookback in alignment.items()
        if lookback.source in history.columns
    }
    window = week_window(key)
    required_lags = {
        (lookback.source, offset)
        for lookback in lookbacks.values()
        for offset in lookback.offsets
    }
    lag_columns = {
        f"{source}_back{offset}": (
            F.lag(source, offset).over(window) if offset else col(source)
        )
        for source, offset in sorted(required_lags)
    }
    features = season_features() | {
        name: _mean([f"{lookback.source}_back{offset}" for offset in lookback.offsets])
        for name, lookback in lookbacks.items()
    }
    return history.withColumns(lag_columns).withColumns(features).drop(*lag_columns)


def is_complete(df: DataFrame, alignment: Alignment) -> Column:
    """Return whether a row from :func:`add_features` has no null features."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in alignment if name in df.columns)
    )


def history_features(history_column: str) -> dict[str, Column]:
    """Compute case lags and moving averages from an array column of log cases, oldest first.

    A feature is null if its lookback exceeds the array length.
    """
    return {
        name: _mean(
            [f"try_element_at({history_column}, {-1 - offset})" for offset in offsets]
        )
        for name, offsets in HISTORY_OFFSETS.items()
    }


def series_state(weeks: DataFrame) -> DataFrame:
    """Return each series' latest week, with ``n_weeks``, its last eight log cases and averages."""
    window = week_window()
    history_window = window.rowsBetween(1 - HISTORY_WEEKS, Window.currentRow)
    state_df = weeks.select(
        *SERIES_WEEK,
        row_number().over(window).cast("bigint").alias("n_weeks"),
        "casos",
        collect_list(log1p("casos")).over(history_window).alias("history"),
    )
    moving_averages = {
        name: mean
        for name, mean in history_features("history").items()
        if AS_OF_ALIGNMENT[name].length > 1
    }
    return get_latest_week(state_df).withColumns(moving_averages)


def _mean(terms: Sequence[str]) -> Column:
    if len(terms) == 1:
        return expr(terms[0])
    return snap_to_zero(f"({' + '.join(terms)}) / {len(terms)}")
