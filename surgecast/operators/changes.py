"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    map_from_arrays,
    map_zip_with,
    struct,
    when,
    zip_with,
)

from surgecast.columns import SERIES, SERIES_WEEK, WEEK

# Absolute tolerance within which feature values are considered equal.
FEATURE_TOLERANCE = 1e-9


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changed keys, with both rows as structs ``old`` and ``new`` (null if absent)."""
    value_struct = struct(*[name for name in new.columns if name not in key])
    return (
        old.select(*key, value_struct.alias("old"))
        .join(new.select(*key, value_struct.alias("new")), list(key), "full")
        .filter(~col("old").eqNullSafe(col("new")))
    )


def collect_by_series(weeks: DataFrame) -> DataFrame:
    """Group by series and collect each other column into an array. ``weeks`` must have no nulls.

    Lag columns are shifted copies of each other, so as arrays they add little to the shuffle size.
    """
    array_columns = [
        collect_list(name).alias(name) for name in weeks.columns if name not in SERIES
    ]
    return weeks.groupBy(*SERIES).agg(*array_columns)


def diff_by_series_week(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two :func:`collect_by_series` outputs by series and week, like :func:`diff_by_key`."""
    value_columns = [name for name in new.columns if name not in SERIES_WEEK]
    # Use integer keys: Spark only matches the keys of two maps by hash if they are not structs.
    week_numbers = zip_with(*WEEK, lambda year, week: year * 100 + week)
    values_by_week = map_from_arrays(week_numbers, arrays_zip(*value_columns))
    week_maps = [coalesce(side, create_map()) for side in ("old", "new")]
    pairs_by_week = map_zip_with(
        *week_maps, lambda _, a, b: struct(a.alias("old"), b.alias("new"))
    )
    return (
        old.select(*SERIES, values_by_week.alias("old"))
        .join(new.select(*SERIES, values_by_week.alias("new")), list(SERIES), "full")
        .select(*SERIES, explode(pairs_by_week).alias("week", "pair"))
        .selectExpr(
            *SERIES, "int(week DIV 100) AS ano", "week % 100 AS semana", "pair.*"
        )
        .filter(~col("old").eqNullSafe(col("new")))
    )


def classify_feature_changes(diff_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Classify a feature :func:`diff_by_key` into inserts, deletes and updates above tolerance."""
    old, new = col("old"), col("new")
    changed_flags = [
        (F.abs(new[name] - old[name]) > FEATURE_TOLERANCE).cast("int")
        for name in features
    ]
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return diff_df.select(
        *SERIES_WEEK,
        change_type.alias("change_type"),
        sum(changed_flags).alias("n_changed"),
        old["casos"].alias("old_casos"),
        new["casos"].alias("new_casos"),
    ).filter("n_changed IS DISTINCT FROM 0")
