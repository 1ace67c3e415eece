"""Window, deduplication and lag helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    count,
    desc,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
)

from surgecast.columns import SERIES, WEEK
from surgecast.functions.instants import utc_hour


def week_window(key: Sequence[str] = SERIES) -> WindowSpec:
    """Return a window partitioned by series and ordered by week, oldest first.

    Use it only on tables with one row per series and week, where the calendar bounds partition size.
    All weekly windows share this ordering, so a chain of them needs only one sort.
    """
    return Window.partitionBy(*key).orderBy(*WEEK)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame that spans the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_recency(weeks: DataFrame, key: Sequence[str] = SERIES) -> DataFrame:
    """Add ``recency``, the row's rank within its series, where 1 is the latest week."""
    order = week_window(key)
    recency = count("*").over(unbounded_frame(order)) - row_number().over(order) + 1
    return weeks.withColumn("recency", recency.cast("int"))


def get_latest_week(weeks: DataFrame, key: Sequence[str] = SERIES) -> DataFrame:
    """Return the row for the latest week of each series."""
    is_latest = lead("semana").over(week_window(key)).isNull()
    return (
        weeks.withColumn("is_latest", is_latest).filter("is_latest").drop("is_latest")
    )


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order``; nulls rank lowest.

    Spark applies a window group limit on both sides of the shuffle, so each scan task emits only
    one row per key. Passing ``aggregates``, which are computed over all rows of the key, disables
    this optimization, so use :func:`get_latest_with_totals` to aggregate keys with many rows.
    """
    window = Window.partitionBy(*key).orderBy(*[desc(name) for name in order])
    agg_columns = {
        name: agg.over(unbounded_frame(window)) for name, agg in aggregates.items()
    }
    ranked_df = df.withColumns(agg_columns | {"rank": row_number().over(window)})
    return ranked_df.filter("rank = 1").drop("rank")


def get_latest_with_totals(
    df: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like :func:`get_latest_by_key` and add aggregates over all rows of each key.

    The latest row is shuffled as a struct that Spark cannot prune, so pass only required columns.
    """
    value_columns = [name for name in df.columns if name not in (*key, *aggregates)]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("winner")
    agg_columns = [agg.alias(name) for name, agg in aggregates.items()]
    return (
        df.groupBy(*key)
        .agg(latest_row, *agg_columns)
        .select(*key, "winner.*", *aggregates)
    )


def with_previous_pull(
    df: DataFrame,
    key: Sequence[str],
    tiebreaker: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous ``value_column`` for each key, ordered by ``pulled_at`` and ``tiebreaker``.

    The number of pulls per key is unbounded, so the window is also partitioned by hour. Only the
    first row of each hour needs a second window, to get the last value of the preceding hour.
    """
    hourly_window = Window.partitionBy(*key, "pull_hour").orderBy(
        "pulled_at", tiebreaker
    )
    hourly_df = df.withColumn("pull_hour", utc_hour("pulled_at")).withColumns(
        {
            output_column: lag(value_column).over(hourly_window),
            "opens_hour": row_number().over(hourly_window) == 1,
            "closing_value": last(value_column).over(unbounded_frame(hourly_window)),
        }
    )
    key_window = Window.partitionBy(*key).orderBy("pull_hour")
    first_rows_df = hourly_df.filter("opens_hour").withColumn(
        output_column, lag("closing_value").over(key_window)
    )
    return (
        hourly_df.filter("NOT opens_hour")
        .unionByName(first_rows_df)
        .select(*df.columns, output_column)
    )
