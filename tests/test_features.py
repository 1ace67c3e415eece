"""Tests for cleaning, imputation, features and splits, using handcrafted series and pandas."""

import numpy as np
import pandas as pd
import pytest

from surgecast.columns import SERIES_WEEK
from surgecast.operators import labels, profiles
from surgecast.operators.climate import impute_climate
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    FEATURE_SOURCES,
    TARGET_ALIGNMENT,
    build_features,
    drop_old_weeks,
)
from surgecast.operators.records import Selection, clean_weeks
from tests.builders import days_later, make_dataframe, make_record, series, week_keys


def make_clean_weeks(spark, records):
    return clean_weeks(make_dataframe(spark, "alert_records", records))


@pytest.fixture(scope="module")
def patchy_weeks(spark):
    """Build series of varying length with per-column null rates from 0% to 100%."""
    rng, records = np.random.default_rng(2), []
    for geocode in range(200):
        null_rates = rng.choice(
            [0, 0.1, 0.5, 1], len(FEATURE_SOURCES), p=[0.6, 0.25, 0.12, 0.03]
        )
        for se in week_keys(202201, rng.integers(5, 80)):
            raw_values = [
                None if rng.random() < rate else str(rng.random())
                for rate in null_rates
            ]
            overrides = dict(zip(FEATURE_SOURCES, raw_values))
            records.append(make_record(se, str(rng.integers(99)), geocode, **overrides))
    return spark.createDataFrame(make_clean_weeks(spark, records).toArrow())


def test_deduplication_keeps_latest_record_without_merging_columns(spark):
    records = [
        make_record(202301, "1", pulled_at=days_later(1), tempmed=None),
        make_record(202301, "2"),
        make_record(202302, "3"),
        make_record(202302, "4"),
        make_record(202303, "5"),
        make_record(202303, None, casos="5"),
        make_record(201552, "6"),
    ]
    weeks = (
        make_clean_weeks(spark, records).select("semana", "casos", "tempmed").collect()
    )
    assert sorted(map(tuple, weeks)) == [(1, 1.0, None), (2, 4.0, 25.0)]


def test_falls_back_to_notified_cases_without_estimate_column(spark):
    records_df = make_dataframe(
        spark, "alert_records", [make_record(202301, "1", casos="2")]
    )
    assert clean_weeks(records_df.drop("casos_est")).first().casos == 2


def test_filters_records_by_series_and_week(spark):
    rows = [
        *series(202250, 6),
        *series(202250, 6, geocode=2),
        *series(202250, 6, disease="zika"),
    ]
    filtered_df = Selection([1], ["zika"], (202252, 202301)).records(
        make_dataframe(spark, "alert_records", rows)
    )
    assert sorted(row.se for row in filtered_df.collect()) == ["202252", "202301"]


def test_imputation_interpolates_by_row_position(spark):
    readings = [None, "1", None, "3", None, None, "6", None]
    keys = [202301, 202302, 202303, 202330, 202331, 202332, 202401, 202402]
    weeks_df = make_clean_weeks(
        spark, [make_record(se, tempmed=text) for se, text in zip(keys, readings)]
    )
    imputed = impute_climate(weeks_df).orderBy("ano", "semana").collect()
    assert [row.tempmed for row in imputed] == pytest.approx(
        [10 / 3, 1, 2, 3, 4, 5, 6, 6]
    )
    assert [row.n_filled for row in imputed] == [text is None for text in readings]
    assert {row.tempmin for row in imputed} == {None}


@pytest.mark.parametrize(
    ("alignment", "shift"), [(AS_OF_ALIGNMENT, 0), (TARGET_ALIGNMENT, 1)]
)
def test_features_match_pandas(spark, alignment, shift):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"casos": rng.integers(0, 500, 40), "temp": rng.normal(25, 3, 40)}
    )
    pdf.loc[[*range(9), 17, 18, 39], "temp"] = np.nan
    rows = zip(week_keys(202240, 40), pdf.casos, pdf.temp)
    weeks_df = make_clean_weeks(
        spark, [make_record(se, str(n), tempmed=str(temp)) for se, n, temp in rows]
    )

    log_cases = np.log1p(pdf.casos)
    temp = pdf.temp.interpolate().fillna(pdf.temp.mean())
    expected = pd.DataFrame(
        {
            "log_lag1": log_cases.shift(shift),
            "log_lag8": log_cases.shift(shift + 7),
            "media_mov_8sem": log_cases.shift(shift).rolling(8).mean(),
            "temp_lag4": temp.shift(shift + 3),
            "temp_4sem": temp.shift(2 * shift).rolling(4).mean(),
        }
    ).dropna()
    actual = build_features(weeks_df, alignment).orderBy("ano", "semana").toPandas()
    np.testing.assert_allclose(actual[expected.columns], expected)


@pytest.mark.parametrize("alignment", [AS_OF_ALIGNMENT, TARGET_ALIGNMENT])
@pytest.mark.parametrize(
    ("n_complete", "year"), [(1, None), (8, None), (0, 2023), (8, 2023)]
)
def test_drop_old_weeks_preserves_required_feature_rows(
    patchy_weeks, alignment, n_complete, year
):
    def get_required_rows(weeks_df):
        pdf = (
            build_features(weeks_df, alignment)
            .toPandas()
            .sort_values(list(SERIES_WEEK))
        )
        is_recent = pdf.ano >= (year or 9999)
        lookback_pdf = pdf[~is_recent].groupby("geocode").tail(n_complete)
        return pd.concat([lookback_pdf, pdf[is_recent]], ignore_index=True)

    recent_df = drop_old_weeks(patchy_weeks, n_complete, year)
    assert recent_df.count() < patchy_weeks.count()
    pd.testing.assert_frame_equal(
        get_required_rows(recent_df), get_required_rows(patchy_weeks), check_exact=True
    )


def test_split_by_year_requires_ten_holdout_rows(spark):
    weeks_df = make_clean_weeks(
        spark, [*series(202201, 52 + 9), *series(202201, 52 + 10, geocode=2)]
    )
    fold_counts_df = (
        labels.build_recursive_examples(weeks_df)
        .groupBy("geocode", "split_rule", "fold")
        .count()
    )
    assert sorted(map(tuple, fold_counts_df.collect())) == [
        (1, "share", "test", 11),
        (1, "share", "train", 42),
        (2, "year", "test", 10),
        (2, "year", "train", 44),
    ]


def test_correlation_is_null_for_imputed_constant_climate(spark):
    records = [*series(202301, 5, tempmed=None), *series(202306, 23, tempmed="24.1")]
    result = profiles.climate_lag_correlation(
        make_clean_weeks(spark, records)
    ).collect()
    assert len(result) == 18
    assert {row.correlation for row in result} == {None}
