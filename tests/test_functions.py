"""Tests for column expressions, using handcrafted inputs."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from surgecast.functions import epiweeks
from surgecast.functions.numbers import parse_number
from surgecast.functions.risk import risk_status


def evaluate(spark, schema, rows, *columns):
    result = spark.createDataFrame(rows, schema).select(*columns).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in result]


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {
        "12": 12,
        " 12 ": 12,
        "1e3": 1000,
        "5.": 5,
        "-.5": -0.5,
        "+1E-2": 0.01,
        "007": 7,
    }
    invalid = [
        "",
        "abc",
        "1d",
        "1_000",
        "nan",
        "inf",
        "1,5",
        "1e15",
        "1e400",
        "5\n",
        "１２",
        ".",
        None,
    ]
    expected = valid | {"999999999999999": 1e15 - 1} | dict.fromkeys(invalid)
    parsed = evaluate(
        spark, "text string", [(text,) for text in expected], parse_number("text")
    )
    assert parsed == list(expected.values())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("019.eE+- d", max_size=7), min_size=50, max_size=100))
def test_parse_number_matches_python_reference(spark, texts):
    def parse_with_python(text):
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_decimal and abs(float(text)) < 1e15 else None

    parsed = evaluate(
        spark, "text string", [(text,) for text in texts], parse_number("text")
    )
    assert parsed == [parse_with_python(text) for text in texts]


def test_forecast_weeks_roll_over_after_week_52_and_53(spark):
    expected = {
        (2022, 51, 1): (2022, 52),
        (2022, 51, 2): (2023, 1),
        (2022, 52, 4): (2023, 4),
        (2020, 53, 1): (2021, 1),
    }
    target_week_cols = epiweeks.advance_week("y", "w", "n").values()
    assert evaluate(
        spark, "y int, w int, n int", list(expected), *target_week_cols
    ) == [*expected.values()]


def test_week_one_contains_january_fourth(spark):
    weeks = [(2026, 1), (2025, 1), (2025, 53), (2023, 1)]
    start_dates = evaluate(spark, "ano int, semana int", weeks, epiweeks.week_start())
    assert start_dates == [
        date(2026, 1, 4),
        date(2024, 12, 29),
        date(2025, 12, 28),
        date(2023, 1, 1),
    ]


def test_season_features_have_exact_zeros(spark):
    season_cols = epiweeks.season_features().values()
    encodings = evaluate(spark, "semana int", [(13,), (26,), (52,)], *season_cols)
    assert encodings == [(1, 0), (0, -1), (0, 1)]


def test_threshold_value_maps_to_higher_risk_level(spark):
    cases = [(value,) for value in (-1.0, 49.9, 50.0, 149.0, 150.0, 399.0, 400.0, None)]
    levels = evaluate(spark, "cases double", cases, risk_status(col("cases")))
    assert levels == ["ESTÁVEL"] * 2 + ["ATENÇÃO"] * 2 + ["ALERTA"] * 2 + [
        "CRISE",
        None,
    ]
