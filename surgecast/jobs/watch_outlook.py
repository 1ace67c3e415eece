"""Forecasts for selected locations, diseases and weeks, each using only its own week range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at, explode, lit, zeroifnull

from surgecast.columns import HORIZONS, SERIES
from surgecast.models.catalog import PRODUCTION
from surgecast.operators import outlook, watches
from surgecast.operators.dashboard import four_week_outlook
from surgecast.operators.features import latest_features
from surgecast.operators.records import NO_FILTER, Selection
from surgecast.plans.cleaning import DEFAULT_RUN_YEAR
from surgecast.plans.inputs import load_direct_models, read_weeks
from surgecast.sources.scratch import new_scratch_path
from surgecast.sources.stored import StoredTable
from surgecast.sources.tables import read_table


def watch_outlook_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: Selection = NO_FILTER,
    run_year: int = DEFAULT_RUN_YEAR,
    model_set: str = PRODUCTION,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each watch's forecast and risk level from its week range; four rows per watch.

    Weeks outside a watch's range are not used for lags or climate values. Watches come from the
    watch list unless a location, disease or week filter is set, in which case one is created for
    each matching series that has records. A watch without a forecast has zero cases and
    ``has_forecast`` set to false. Watches with the same series and range are computed once.
    """
    out_dir = out_dir or new_scratch_path(spark, "watch_outlook")
    watch_source = read_table(
        spark, data_dir, "alert_records" if any(only) else "watch_list"
    )
    if any(only):
        watch_source = watches.watches_for(only.series(watch_source), only.weeks)
    ranges = watches.watch_ranges(watch_source, run_year)
    key = list(watches.RANGE)

    weeks = watches.weeks_in(
        read_weeks(spark, data_dir, only), ranges.select(key).distinct()
    )
    models = load_direct_models(spark, data_dir, model_set, model_dir)
    forecast = four_week_outlook(latest_features(weeks, key), models, *watches.BOUNDS)
    week_counts = weeks.groupBy(key).agg(count("*").alias("n_weeks"))
    risk_outlook = outlook.graded_outlook(
        ranges, week_counts.join(forecast, key, "left"), key
    )

    horizon = col("horizon")
    result = (
        outlook.with_protocol(
            risk_outlook, read_table(spark, data_dir, "risk_protocols")
        )
        .withColumn("horizon", explode(lit(list(HORIZONS))))
        .select(
            *("watch_id", "horizon", *SERIES),
            zeroifnull("n_weeks").alias("n_weeks"),
            "has_forecast",
            col("last_ano").alias("base_ano"),
            col("last_semana").alias("base_semana"),
            element_at("future_labels", horizon).alias("week_label"),
            element_at("future_logs", horizon).alias("log_pred"),
            zeroifnull(element_at("future_casos", horizon)).alias("casos_pred"),
            *("risk_status", "protocol"),
        )
    )
    return StoredTable(spark, f"{out_dir}/watch_outlook").replace(result)
