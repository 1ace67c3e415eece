"""Helpers for building structs and generator expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def record(fields: Mapping[str, Column | int | str]) -> Column:
    """Build a struct from named columns and literals."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def explode_cases(rows: Iterable[Mapping[str, Column | int | str]]) -> Column:
    """Return a generator for ``select`` that emits one row per mapping, with keys as columns."""
    return inline(array(*map(record, rows)))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so Spark cannot inline it into downstream filters."""
    return explode(array(value))
