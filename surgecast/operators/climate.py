"""Imputation of missing climate readings within each series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, expr, lit, row_number

from surgecast.columns import CLIMATE, SERIES
from surgecast.operators.ordering import cumulative_frame, week_window, unbounded_frame


def impute_climate(
    weeks: DataFrame, columns: Sequence[str] = CLIMATE, key: Sequence[str] = SERIES
) -> DataFrame:
    """Impute nulls in the ``columns`` present in ``weeks``, and count them per row in ``n_filled``.

    Interior gaps are linearly interpolated by row position, trailing gaps are forward-filled and
    leading gaps use the series mean. A column that is entirely null for a series stays null.
    Note that both the mean and the interpolation use data from later weeks.
    """
    columns = [name for name in columns if name in weeks.columns]
    window = week_window(key)
    helper_columns = {}
    for name in columns:
        helper_columns |= _imputation_columns(name, window)
    imputed_columns = {name: _imputed_value(name) for name in columns}
    imputed_flags = [
        expr(f"int({name} IS NULL AND {name}_mean IS NOT NULL)") for name in columns
    ]
    return (
        weeks.withColumn("position", row_number().over(window))
        .withColumns(helper_columns)
        .withColumns(imputed_columns | {"n_filled": sum(imputed_flags, lit(0))})
        .drop("position", *helper_columns)
    )


def _imputation_columns(name: str, order: WindowSpec) -> dict[str, Column]:
    """Return the previous and next non-null readings, their positions and the series mean."""
    position = f"IF({name} IS NULL, NULL, position)"
    # Spark rescans an unbounded-following frame for every row; lead() needs only one pass.
    return {
        f"{name}_before": expr(f"last({name}, true)").over(cumulative_frame(order)),
        f"{name}_before_at": expr(f"last({position}, true)").over(
            cumulative_frame(order)
        ),
        f"{name}_after": expr(f"lead({name}) IGNORE NULLS").over(order),
        f"{name}_after_at": expr(f"lead({position}) IGNORE NULLS").over(order),
        f"{name}_mean": avg(name).over(unbounded_frame(order)),
    }


def _imputed_value(name: str) -> Column:
    slope = f"({name}_after - {name}_before) / ({name}_after_at - {name}_before_at)"
    interpolated = f"{name}_before + {slope} * (position - {name}_before_at)"
    return expr(f"coalesce({name}, {interpolated}, {name}_before, {name}_mean)")
