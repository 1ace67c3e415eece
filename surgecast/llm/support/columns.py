"""Small helpers for building Spark expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    get,
    lit,
    regexp_count,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str | Column) -> Column:
    """Replace null text with the empty string."""
    return coalesce(column, lit(""))


def word_count(column: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(WORD_PATTERN)).cast("long")


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def repartition_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance ``df`` so that Spark can split skewed keys in the preceding or following join.

    Spark only does so if both sides are shuffled for the join and nothing downstream relies on that
    partitioning. An aggregate that is still partitioned by its key would prevent it.
    """
    return df.hint("rebalance")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Return ``expression(value)``, evaluating ``value`` once even if a lambda reads it in a loop."""
    return transform(array(value), lambda x: expression(x))[0]


def binary_search_floor(
    value: Column, sorted_values: Sequence, element_type: str = "long"
) -> Column:
    """Binary search for the index of the last entry <= ``value``, returning 0 if there is none."""
    entries = literal_array(sorted_values, element_type)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(
        literal_array(steps, "int"),
        lit(0),
        lambda idx, step: when(get(entries, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )
