"""Validation and parsing of raw JSON responses into typed weekly rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exists,
    least,
    lit,
    map_contains_key,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from surgecast.columns import CASE_SOURCES, MEASURES, SERIES, WEEK
from surgecast.functions.epiweeks import WEEK_KEY_PATTERN, split_week_key
from surgecast.functions.numbers import parse_number
from surgecast.functions.strict_json import with_json_objects
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    FEATURE_SOURCES,
    SEASON,
    TARGET_ALIGNMENT,
    Alignment,
)
from surgecast.operators.ordering import get_latest_by_key

OK = "ok"
HTTP_ERROR = "http_error"
RESPONSE_ORDER = ("pulled_at", "response_id")
# If a response lists the same week twice, the later object takes precedence.
LISTED_WEEK_ORDER = (*RESPONSE_ORDER, "listed_at")

# Maps each measure to its JSON key in the source response.
_SOURCE_KEYS = {name: name for name in MEASURES} | {"rt": "Rt"}
# Keys whose values are kept as text and never parsed.
_TEXT_KEYS = ("data_iniSE", "Localidade_id", "versao_modelo", "municipio")
_RESPONSE_METADATA_COLUMNS = ("response_id", *SERIES, "pulled_at")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add ``verdict``, the parsed ``objects``, ``n_objects`` and the response's ``case_source``.

    A single invalid week fails the whole response. Duplicate rows are revalidated rather than
    dropped, which is cheaper than shuffling response bodies.
    """
    case_source = coalesce(*[when(_has_key(key), key) for key in CASE_SOURCES])
    is_http_error = col("http_status").isNull() | (col("http_status") >= 400)
    verdict = (
        when(is_http_error, HTTP_ERROR)
        .when(col("objects").isNull(), "bad_json")
        .when(col("n_objects") == 0, "empty")
        .when(exists("objects", _lacks_week_key), "bad_week")
        .when(col("case_source").isNull(), "no_cases")
        .otherwise(OK)
    )
    return (
        with_json_objects(responses, when(~is_http_error, col("body")), "objects")
        .withColumns({"n_objects": array_size("objects"), "case_source": case_source})
        .withColumn("verdict", verdict)
    )


def get_feature_sets(validated_df: DataFrame) -> DataFrame:
    """Return each valid response's available features and whether serving would accept it."""
    presence_flags = {
        f"has_{name}": _has_key(_SOURCE_KEYS[name]) for name in FEATURE_SOURCES
    }
    return (
        validated_df.filter(col("verdict") == OK)
        .withColumns(presence_flags)
        .select("response_id", "case_source", *presence_flags)
        .distinct()
        .select(
            "response_id",
            "case_source",
            _available_features(AS_OF_ALIGNMENT).alias("as_of_features"),
            _available_features(TARGET_ALIGNMENT).alias("target_features"),
            least(*presence_flags).alias("servable"),
        )
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Return one typed row per week of a valid response, and one null-week row per failed response.

    The bodies are parsed only once; split the result with :func:`select_response_weeks` and
    :func:`filter_failed_responses`.
    """
    is_ok = col("verdict") == OK
    validated_df = validate_responses(responses).withColumn(
        "body", when(~is_ok, col("body"))
    )
    weeks = posexplode_outer(when(is_ok, col("objects"))).alias("listed_at", "week")
    parsed_columns = split_week_key("week['SE']") | {
        "casos": parse_number("week[case_source]"),
        **{name: parse_number(f"week['{key}']") for name, key in _SOURCE_KEYS.items()},
    }
    return (
        validated_df.select("*", weeks)
        .withColumns(parsed_columns)
        .select(
            *_RESPONSE_METADATA_COLUMNS,
            "verdict",
            "http_status",
            "body",
            "listed_at",
            *parsed_columns,
        )
    )


def filter_failed_responses(exploded_df: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their verdict and body."""
    return exploded_df.filter(col("verdict") != OK).select(
        *_RESPONSE_METADATA_COLUMNS, "verdict", "http_status", "body"
    )


def select_response_weeks(exploded_df: DataFrame) -> DataFrame:
    """Return the weekly rows of valid responses, including duplicate weeks and redeliveries."""
    weeks = exploded_df.filter(col("verdict") == OK)
    return weeks.select(
        *_RESPONSE_METADATA_COLUMNS, *WEEK, "listed_at", "casos", *MEASURES
    )


def deduplicate_response_weeks(
    weeks: DataFrame, key: Iterable[str] = ("response_id",)
) -> DataFrame:
    """Keep the last listed row for each response and week."""
    return get_latest_by_key(weeks, (*key, *WEEK), ["listed_at"]).drop("listed_at")


def to_raw_records(validated_df: DataFrame) -> DataFrame:
    """Explode valid responses into unparsed weekly records, without assigning record IDs.

    ``casos_est`` holds the raw string for the JSON key named by ``case_source``.
    """
    valid_responses = validated_df.filter(col("verdict") == OK)
    json_keys = (
        {"se": "SE", "casos": "casos"}
        | _SOURCE_KEYS
        | {key.lower(): key for key in _TEXT_KEYS}
    )
    return valid_responses.select(
        "*", posexplode("objects").alias("listed_at", "week")
    ).selectExpr(
        "response_id",
        "listed_at",
        "pulled_at",
        *SERIES,
        "case_source",
        "week[case_source] AS casos_est",
        *[f"week['{key}'] AS {name}" for name, key in json_keys.items()],
    )


def aggregate_hourly_health(verdicts: DataFrame) -> DataFrame:
    """Compute response counts and health status per ``hour_start`` from deduplicated ``verdicts``."""
    is_ok = col("verdict") == OK
    counts = verdicts.groupBy("hour_start").agg(
        count("*").alias("n_responses"),
        count_if(is_ok).alias("n_ok"),
        count_if(col("verdict") == HTTP_ERROR).alias("n_http_error"),
        count_if(~col("verdict").isin(OK, HTTP_ERROR)).alias("n_bad_content"),
        count_distinct(when(~is_ok, struct(*SERIES))).alias("n_series_failed"),
    )
    health = (
        when(col("n_ok") == col("n_responses"), "stable")
        .when(col("n_ok") == 0, "down")
        .otherwise("degraded")
    )
    return counts.withColumn("health", health)


def _lacks_week_key(week: Column) -> Column:
    return week["SE"].isNull() | ~week["SE"].rlike(WEEK_KEY_PATTERN)


def _has_key(key: str) -> Column:
    return exists("objects", lambda week: map_contains_key(week, key))


def _available_features(alignment: Alignment) -> Column:
    names = [
        (
            when(col(f"has_{lookback.source}"), name)
            if lookback.source in MEASURES
            else lit(name)
        )
        for name, lookback in alignment.items()
    ]
    return concat_ws(",", *map(lit, SEASON), *names)
