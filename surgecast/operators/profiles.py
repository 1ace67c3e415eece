"""Feature and climate statistics per disease.

Disease is a low-cardinality, possibly skewed key, so no task processes all rows of one disease.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    first,
    floor,
    lit,
    log2,
    map_from_arrays,
    percentile_approx,
    posexplode,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from surgecast.functions.numbers import ZERO_TOLERANCE
from surgecast.operators.features import CLIMATE_SOURCES, build_weekly_history
from surgecast.operators.labels import FIRST_TEST_YEAR
from surgecast.operators.ordering import cumulative_frame, week_window, unbounded_frame

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
MAX_CLIMATE_LAG = 8
# The relative rank error of a quantile estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500
# Bands per doubling of a value, which limits each band to 200,000 distinct 32-bit floats.
_BANDS_PER_OCTAVE = 64


def feature_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate quantiles of each feature per disease, using mergeable sketches."""
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantile_columns = [
        percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(name)
        for name in features
    ]
    return (
        df.groupBy("disease")
        .agg(count("*").alias("n"), *quantile_columns)
        .unpivot(["disease", "n"], list(features), "feature", "estimates")
        .select("*", explode(map_from_arrays(lit(list(percentiles)), "estimates")))
        .selectExpr("disease", "feature", "key AS pct", "n", "value AS estimate")
    )


def climate_lag_correlation(
    weeks: DataFrame, max_lag: int = MAX_CLIMATE_LAG
) -> DataFrame:
    """Compute the Pearson correlation of weekly log growth with climate at row lags 0 to ``max_lag``."""
    window = week_window()
    lags = [(name, lag) for name in CLIMATE_SOURCES for lag in range(max_lag + 1)]
    lagged_df = build_weekly_history(weeks).select(
        "disease",
        (col("log_casos") - F.lag("log_casos").over(window)).alias("growth"),
        array(*[F.lag(name, lag).over(window) for name, lag in lags]).alias("readings"),
    )
    pairs = lagged_df.select(
        "disease", "growth", posexplode("readings").alias("slot", "reading")
    )
    # Null out incomplete pairs instead of filtering, so a lag with no valid pairs keeps its row.
    growth = when(col("reading").isNotNull(), col("growth"))
    reading = when(col("growth").isNotNull(), col("reading"))
    stddev_product = stddev_pop(growth) * stddev_pop(reading)
    correlation = try_divide(covar_pop(growth, reading), stddev_product)
    names, offsets = map(list, zip(*lags))
    return (
        pairs.groupBy("disease", "slot")
        .agg(
            lit(names)[col("slot")].alias("driver"),
            lit(offsets)[col("slot")].alias("lag_rows"),
            count(growth).alias("n_pairs"),
            when(_has_variation(growth) & _has_variation(reading), correlation).alias(
                "correlation"
            ),
        )
        .drop("slot")
    )


def feature_drift(
    df: DataFrame, features: Sequence[str], first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Measure feature drift between training and test years, at the models' float32 precision.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance. ``n_outside`` counts the test values
    outside the training range, where trees cannot extrapolate.
    """
    is_train = col("ano") < first_test_year
    values = posexplode(array(*features).cast("array<float>")).alias("slot", "value")
    counts = (
        df.select("disease", "ano", values)
        .groupBy("disease", "slot", "value")
        .agg(count_if(is_train).alias("before"), count_if(~is_train).alias("after"))
    )
    cumulative_counts = _with_running_totals(
        counts, ["disease", "slot"], ["before", "after"]
    )
    is_out_of_range = expr("before = 0 AND before_so_far IN (0, n_before)")
    return (
        cumulative_counts.filter("n_before > 0 AND n_after > 0")
        .groupBy("disease", "slot", "n_before", "n_after")
        .agg(
            F.sum(when(is_out_of_range, col("after")).otherwise(0)).alias("n_outside"),
            expr("sum(before * double(value)) / n_before AS mean_before"),
            expr("sum(after * double(value)) / n_after AS mean_after"),
            expr(
                "max(abs(before_so_far / n_before - after_so_far / n_after)) AS max_gap"
            ),
        )
        .withColumn("slot", lit(list(features))[col("slot")])
        .withColumnRenamed("slot", "feature")
    )


def _with_running_totals(
    counts: DataFrame, key: list[str], columns: list[str]
) -> DataFrame:
    """Add ``<column>_so_far``, the cumulative sum by ``value``, and the total ``n_<column>``.

    Values are bucketed into log-scale bands. Each band is summed independently, starting from an
    offset row that holds the sum of all lower bands. A key has at most about 12,000 bands.
    """
    value = col("value").cast("double")
    log_magnitude = log2(1 + F.abs(value) / ZERO_TOLERANCE)
    banded_df = counts.withColumn(
        "band", floor(signum(value) * log_magnitude * _BANDS_PER_OCTAVE)
    )

    key_window = Window.partitionBy(*key).orderBy("band")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = {
        f"n_{name}": F.sum(name).over(unbounded_frame(key_window)) for name in columns
    }
    offsets_df = (
        banded_df.groupBy(*key, "band")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .withColumns(
            totals | {name: F.sum(name).over(preceding_window) for name in columns}
        )
    )
    band_window = cumulative_frame(
        Window.partitionBy(*key, "band").orderBy(asc_nulls_first("value"))
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(band_window) for name in columns
    }
    return (
        banded_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            running_totals | {name: first(name).over(band_window) for name in totals}
        )
        .filter(col("value").isNotNull())
    )


def _has_variation(values: Column) -> Column:
    """Return whether values vary beyond the rounding error from imputing a constant series."""
    return F.max(values) - F.min(values) > ZERO_TOLERANCE * F.max(F.abs(values))
