"""Jobs that ingest raw records and responses and quarantine invalid ones."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.columns import MEASURES, SERIES_WEEK, WEEK
from surgecast.operators.records import (
    filter_valid_week_records,
    get_latest_with_version_count,
    filter_invalid_week_records,
)
from surgecast.operators.responses import (
    filter_failed_responses,
    select_response_weeks,
    explode_responses,
)
from surgecast.sources import folders
from surgecast.sources.landing import land_as_json, read_landed
from surgecast.sources.quarantine import quarantined_records, quarantined_responses
from surgecast.sources.scratch import cached, new_scratch_path
from surgecast.sources.stored import KeyedTable
from surgecast.sources.tables import read_table


def current_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest raw record per series and week; quarantine records with no valid week."""
    out_dir = out_dir or new_scratch_path(spark, "current_records")
    records = read_table(spark, data_dir, "alert_records")
    quarantined_records(spark, out_dir).upsert(filter_invalid_week_records(records))
    latest_records = get_latest_with_version_count(
        filter_valid_week_records(records), "pull_id", "casos_est", "municipio"
    )
    return latest_records.select(
        *SERIES_WEEK,
        "record_id",
        "pull_id",
        "pulled_at",
        "casos_est",
        "municipio",
        "n_versions",
    )


def ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write new responses to the landing directory as JSON, then ingest that directory."""
    out_dir = out_dir or new_scratch_path(spark, "ingest_responses")
    responses = read_table(spark, data_dir, "alert_responses")
    landing_dir = f"{out_dir}/landing"
    if folders.exists(spark, landing_dir):
        responses = _filter_new_responses(
            responses, read_landed(spark, landing_dir, "alert_responses", "json")
        )
    land_as_json(responses, landing_dir)
    return ingest_landed_responses(spark, landing_dir, out_dir)


def ingest_landed_responses(
    spark: SparkSession, landing_dir: str, out_dir: str
) -> DataFrame:
    """Upsert weekly rows from landed JSON into a typed table and quarantine failed responses.

    Responses already in the table are skipped. Returns the full table.
    """
    table = KeyedTable(
        spark, f"{out_dir}/response_weeks", ("response_id", *WEEK), ["listed_at"]
    )
    responses = read_landed(spark, landing_dir, "alert_responses", "json")
    if table.exists():
        responses = _filter_new_responses(responses, table.read())
    with cached(explode_responses(responses)) as exploded:
        quarantined_responses(spark, out_dir).upsert(filter_failed_responses(exploded))
        table.upsert(select_response_weeks(exploded))
    return table.read().select(
        "response_id", *SERIES_WEEK, "pulled_at", "casos", *MEASURES
    )


def _filter_new_responses(responses: DataFrame, existing: DataFrame) -> DataFrame:
    return responses.join(
        existing.select("response_id").distinct(), "response_id", "left_anti"
    )
