"""Epidemiological calendar functions. Weeks start on Sunday and are formatted as ``YYYYWW``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, concat_ws, date_add, dayofyear, expr

from surgecast.functions.numbers import snap_to_zero

WEEKS_PER_YEAR = 52
WEEK_KEY_PATTERN = r"\A *+[0-9]{4}(?:0[1-9]|[1-4][0-9]|5[0-3]) *+\z"


def is_week_key(text: str) -> Column:
    """Check whether ``text`` is a four-digit year followed by a week from 01 to 53. Never null."""
    return expr(f"{text} IS NOT NULL AND {text} RLIKE r'{WEEK_KEY_PATTERN}'")


def split_week_key(text: str) -> dict[str, Column]:
    """Extract ``ano`` and ``semana`` from a string that passes :func:`is_week_key`."""
    key = f"try_cast({text} AS int)"
    return {"ano": expr(f"int({key} DIV 100)"), "semana": expr(f"{key} % 100")}


def week_number(year: str = "ano", week: str = "semana") -> Column:
    """Combine year and week into a sortable ``YYYYWW`` number."""
    return expr(f"{year} * 100 + {week}")


def week_label(year: str | Column = "ano", week: str | Column = "semana") -> Column:
    """Format the week as a display label, such as ``1/2026``."""
    return concat_ws("/", week, year)


def week_start(year: str = "ano", week: str = "semana") -> Column:
    """Return the week's start date (Sunday). Week 1 is the week containing 4 January."""
    jan_4 = f"make_date({year}, 1, 4)"
    return expr(f"date_add({jan_4}, 7 * ({week} - 1) - (dayofweek({jan_4}) - 1))")


def calendar_week_after(year: str, week: str, steps: str) -> dict[str, Column]:
    """Return ``ano`` and ``semana`` exactly ``steps`` weeks later, accounting for week 53."""
    wednesday = date_add(week_start(year, week), 7 * col(steps) + 3)
    return {
        "ano": F.year(wednesday),
        "semana": ceil(dayofyear(wednesday) / 7).cast("int"),
    }


def advance_week(year: str, week: str, steps: str | int) -> dict[str, Column]:
    """Return ``ano`` and ``semana`` advanced by ``steps`` weeks (at least one).

    Forecasts use a 52-week year: week 52 and week 53 are both followed by week 1.
    """
    return {
        "ano": expr(
            f"{year} + int({_weeks_elapsed_sql(week, steps)} DIV {WEEKS_PER_YEAR})"
        ),
        "semana": expr(_week_after_sql(week, steps)),
    }


def season_features(week: str = "semana", steps_ahead: int = 0) -> dict[str, Column]:
    """Encode the week as cyclical sine/cosine features, so December is adjacent to January."""
    week = _week_after_sql(week, steps_ahead) if steps_ahead else week
    angle = f"2 * pi() * {week} / {WEEKS_PER_YEAR}"
    return {
        "sem_seno": snap_to_zero(f"sin({angle})"),
        "sem_cos": snap_to_zero(f"cos({angle})"),
    }


def _week_after_sql(week: str, steps: str | int) -> str:
    return f"({_weeks_elapsed_sql(week, steps)} % {WEEKS_PER_YEAR} + 1)"


def _weeks_elapsed_sql(week: str, steps: str | int) -> str:
    return f"(least({week}, {WEEKS_PER_YEAR}) + {steps} - 1)"
