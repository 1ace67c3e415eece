"""Training labels and chronological train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lead,
    log1p,
    row_number,
    when,
)

from surgecast.columns import HORIZONS, RECURSIVE_HORIZON, WEEK
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    TARGET_ALIGNMENT,
    build_features,
    drop_old_weeks,
)
from surgecast.operators.ordering import week_window, unbounded_frame

FIRST_TEST_YEAR = 2023
MIN_TEST_ROWS = 10


def target_name(horizon: int) -> str:
    """Return the label column name: log cases for the recursive model, otherwise their change."""
    return "log_casos" if horizon == RECURSIVE_HORIZON else f"target_sem{horizon}"


def lead_value(column: str, horizon: int) -> Column:
    """Return the value of ``column`` ``horizon`` rows ahead. Requires :func:`with_lead_values`."""
    return col(f"{column}_ahead{horizon}")


def with_lead_values(
    weeks: DataFrame, extra_lead_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the week, cases and ``extra_lead_columns`` of the next four rows in the series."""
    window = week_window()
    return weeks.withColumns(
        {
            f"{column}_ahead{horizon}": lead(column, horizon).over(window)
            for column in (*WEEK, "casos", *extra_lead_columns)
            for horizon in HORIZONS
        }
    )


def with_targets(df: DataFrame) -> DataFrame:
    """Add the change in log cases at each of the four horizons; null past the end of the series."""
    log_now = log1p("casos")
    return df.withColumns(
        {target_name(h): log1p(lead_value("casos", h)) - log_now for h in HORIZONS}
    )


def label_with_delta_targets(df: DataFrame) -> DataFrame:
    """Keep rows with four later weeks and label them with the change in log cases per horizon."""
    return with_targets(df.filter(lead_value("casos", max(HORIZONS)).isNotNull()))


def split_by_year(df: DataFrame, first_test_year: int = FIRST_TEST_YEAR) -> DataFrame:
    """Add ``fold`` and ``n_leaking``, the number of a training row's targets in the test years."""
    is_train = col("ano") < first_test_year
    leakage_flags = [
        (lead_value("ano", horizon) >= first_test_year).cast("int")
        for horizon in HORIZONS
    ]
    return df.withColumns(
        {
            "fold": _fold_label(is_train),
            "n_leaking": when(is_train, sum(leakage_flags)).otherwise(0),
        }
    )


def split_with_fallback(
    df: DataFrame,
    first_test_year: int = FIRST_TEST_YEAR,
    min_test_rows: int = MIN_TEST_ROWS,
) -> DataFrame:
    """Split each series into train and test, adding ``pos``, ``split_rule`` and ``fold``.

    The test fold starts at ``first_test_year``. If that yields fewer than ``min_test_rows``, the
    last 20% of the series is used instead.
    """
    window = week_window()
    counted_df = df.withColumns(
        {
            "pos": row_number().over(window),
            "n_rows": count("*").over(unbounded_frame(window)),
            "n_late": count_if(col("ano") >= first_test_year).over(
                unbounded_frame(window)
            ),
        }
    )
    use_year_split = col("n_late") >= min_test_rows
    n_train_rows = when(use_year_split, expr("n_rows - n_late")).otherwise(
        expr("4 * n_rows DIV 5")
    )
    return counted_df.withColumns(
        {
            "split_rule": when(use_year_split, "year").otherwise("share"),
            "fold": _fold_label(col("pos") <= n_train_rows),
        }
    ).drop("n_rows", "n_late")


def in_fold(fold: str) -> Column:
    """Return whether a row belongs to the given fold, ``'train'`` or ``'test'``."""
    return col("fold") == fold


def is_before_embargo() -> Column:
    """Return whether a :func:`split_by_year` row and all its targets precede the test years."""
    return in_fold("train") & (col("n_leaking") == 0)


def build_direct_examples(
    weeks: DataFrame, extra_lead_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the features, four targets and fold for the per-horizon models."""
    return split_by_year(
        label_with_delta_targets(
            build_features(with_lead_values(weeks, extra_lead_columns), AS_OF_ALIGNMENT)
        )
    )


def build_direct_test_examples(
    weeks: DataFrame, extra_lead_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the test fold of :func:`build_direct_examples`, skipping features for earlier years."""
    recent_weeks = drop_old_weeks(weeks, 0, before_year=FIRST_TEST_YEAR)
    return build_direct_examples(recent_weeks, extra_lead_columns).filter(
        in_fold("test")
    )


def build_recursive_examples(weeks: DataFrame) -> DataFrame:
    """Build the features, ``log_casos`` label and fold for the recursive model."""
    return split_with_fallback(build_features(weeks, TARGET_ALIGNMENT))


def _fold_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")
