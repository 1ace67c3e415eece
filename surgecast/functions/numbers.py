"""Numeric parsing for untrusted strings."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's cast also accepts '1d', 'nan', 'inf' and hexadecimal floats, so validate strings first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path for the common case, which needs no magnitude check.
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,14}+(?:\.[0-9]++)?+\z"
MAX_MAGNITUDE = 1e15
ZERO_TOLERANCE = 1e-12


def parse_number(text: str) -> Column:
    """Parse ``text`` as a number in decimal or scientific notation, returning null if invalid.

    Surrounding spaces are allowed. Magnitudes of 1e15 or more are treated as invalid.
    """
    return expr(_parse_number_sql(text))


def parse_numbers(texts: str) -> Column:
    """Apply :func:`parse_number` over an array, keeping generated code small for many values."""
    return expr(f"transform({texts}, text -> {_parse_number_sql('text')})")


def snap_to_zero(value: str) -> Column:
    """Replace near-zero floating-point error, such as ``sin(pi)``, with an exact zero."""
    return expr(f"IF(abs({value}) < {ZERO_TOLERANCE:e}, 0, {value})")


def _parse_number_sql(text: str) -> str:
    value = f"try_cast({text} AS double)"
    return (
        f"CASE WHEN {text} RLIKE r'{_SHORT_DECIMAL_PATTERN}' THEN {value} "
        f"WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < {MAX_MAGNITUDE:e} THEN {value} END"
    )
