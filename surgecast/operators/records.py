"""Deduplication and parsing of raw, revised records into one numeric row per series and week."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    lead,
    lit,
    size,
    when,
)

from surgecast.columns import CASE_SOURCES, MEASURES, SERIES, SERIES_WEEK, WEEK
from surgecast.functions.epiweeks import is_week_key, split_week_key, week_number
from surgecast.functions.instants import date_stamp, utc_midnight
from surgecast.functions.numbers import parse_number
from surgecast.operators.ordering import get_latest_by_key, get_latest_with_totals
from surgecast.sources.splits import estimate_task_count

FIRST_YEAR = 2016
# A later pull supersedes an earlier one, regardless of arrival order.
RECORD_ORDER = ("pulled_at", "record_id")


def filter_valid_week_records(records: DataFrame) -> DataFrame:
    """Return the records with a valid week key, splitting it into ``ano`` and ``semana``."""
    return records.filter(is_week_key("se")).withColumns(split_week_key("se"))


def filter_invalid_week_records(records: DataFrame) -> DataFrame:
    """Return the records with a missing or malformed week key, with the rejection ``reason``."""
    reason = when(isnull("se"), "missing_week").otherwise("malformed_week")
    return records.filter(~is_week_key("se")).withColumn("reason", reason)


def with_parsed_week(records: DataFrame) -> DataFrame:
    """Add ``ano`` and ``semana`` to all records; null where the week key is invalid."""
    validated_df = records.withColumn("se", when(is_week_key("se"), col("se")))
    return validated_df.withColumns(split_week_key("se"))


class Selection(NamedTuple):
    """A filter on geocodes, diseases and a ``YYYYWW`` week range. Unset fields match all rows."""

    geocodes: Sequence[int] = ()
    diseases: Sequence[str] = ()
    weeks: tuple[int, int] | None = None

    def series(self, df: DataFrame) -> DataFrame:
        """Filter rows by geocode and disease. The predicates are pushed down to the scan."""
        for column, allowed_values in zip(SERIES, (self.geocodes, self.diseases)):
            if allowed_values:
                df = df.filter(col(column).isin(*allowed_values))
        return df

    def records(self, records: DataFrame) -> DataFrame:
        """Filter raw records by geocode, disease and week range."""
        if self.weeks:
            records = (
                filter_valid_week_records(records)
                .filter(week_number().between(*self.weeks))
                .drop(*WEEK)
            )
        return self.series(records)


NO_FILTER = Selection()


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record per series and week, including any invalid or null values."""
    return get_latest_by_key(
        filter_valid_week_records(records), SERIES_WEEK, RECORD_ORDER
    )


def get_latest_with_version_count(records: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest ``value_columns`` and the distinct record count per series and week."""
    versions = records.select(*SERIES_WEEK, *RECORD_ORDER, *value_columns).distinct()
    return get_latest_with_totals(
        versions, SERIES_WEEK, RECORD_ORDER, n_versions=count("*")
    )


def parse_values(records: DataFrame) -> DataFrame:
    """Parse the case and measure strings as numbers.

    ``casos`` is set to the estimate, which corrects for late notification. Notified cases are used
    only if the table has no estimate column, never as a fallback for individual rows.
    """
    case_source = next(name for name in CASE_SOURCES if name in records.columns)
    sources = {"casos": case_source} | {
        name: name for name in MEASURES if name in records.columns
    }
    parsed_columns = {name: parse_number(source) for name, source in sources.items()}
    return records.withColumns(parsed_columns).drop("casos_est")


def is_usable_week() -> Column:
    """Return whether a parsed week is valid model input: recent enough, with non-negative cases."""
    return expr(f"ano >= {FIRST_YEAR} AND casos >= 0")


def filter_usable_weeks(parsed_df: DataFrame, key: Sequence[str] = SERIES) -> DataFrame:
    """Select the cases and measures of usable weeks from parsed, deduplicated records."""
    measures = [name for name in MEASURES if name in parsed_df.columns]
    return parsed_df.filter(is_usable_week()).select(*key, *WEEK, "casos", *measures)


def clean_weeks(records: DataFrame) -> DataFrame:
    """Build the numeric weekly table, dropping weeks whose latest record is unusable."""
    return filter_usable_weeks(parse_values(get_latest_records(records)))


def clean_weeks_as_of(records: DataFrame, run_dates: Iterable[date]) -> DataFrame:
    """Build point-in-time clean weeks per ``run_date``, using only records pulled before that day.

    All dates share one scan. Records are deduplicated within the first run they are visible to, and
    the latest record is then carried forward to later runs until a newer one supersedes it.
    """
    run_dates = sorted(set(run_dates))
    cutoffs = [lit(utc_midnight(day)) for day in run_dates]
    pulled_at = col("pulled_at")
    first_run = col("first_run")
    n_prior_runs = size(F.filter(array(*cutoffs), lambda cutoff: cutoff <= pulled_at))
    visible_df = filter_valid_week_records(
        records.filter(pulled_at < cutoffs[-1])
    ).withColumn("first_run", n_prior_runs)
    latest_df = get_latest_by_key(
        parse_values(visible_df), (*SERIES_WEEK, "first_run"), RECORD_ORDER
    )

    run_window = Window.partitionBy(*SERIES_WEEK).orderBy(first_run)
    n_runs = lead(first_run, default=len(run_dates)).over(run_window) - first_run
    active_run_dates = F.slice(
        lit([date_stamp(day) for day in run_dates]), first_run + 1, col("n_runs")
    )
    # One shuffle by series serves this window and the downstream feature windows. Set the partition
    # count, as Spark would size tasks by input rows even though they sort one copy for every run.
    n_partitions = estimate_task_count(records, n_copies=len(run_dates))
    versions = latest_df.repartition(n_partitions, *SERIES).withColumn("n_runs", n_runs)
    return filter_usable_weeks(
        versions.withColumn("run_date", explode(active_run_dates)),
        (*SERIES, "run_date"),
    )
