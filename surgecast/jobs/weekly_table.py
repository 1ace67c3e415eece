"""Persisted weekly table, seeded from raw records and updated by later responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from surgecast.columns import MEASURES, SERIES_WEEK
from surgecast.operators.records import get_latest_records, parse_values
from surgecast.operators.responses import (
    LISTED_WEEK_ORDER,
    filter_failed_responses,
    select_response_weeks,
    explode_responses,
)
from surgecast.sources.quarantine import quarantined_responses
from surgecast.sources.scratch import cached, new_scratch_path
from surgecast.sources.stored import KeyedTable
from surgecast.sources.tables import read_table


class WeeklyTable:
    """Stores the latest values per series and week. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._quarantine = quarantined_responses(spark, out_dir)
        self._table = KeyedTable(
            spark,
            f"{out_dir}/weeks",
            SERIES_WEEK,
            LISTED_WEEK_ORDER,
            high_water=("in_records", "in_responses"),
        )

    def is_started(self) -> bool:
        return self._table.exists()

    def start(self, records: DataFrame) -> None:
        """Seed the table with the latest records.

        These have no response id, so a response with the same timestamp takes precedence.
        """
        lineage_cols = {
            "response_id": lit(None).cast("bigint"),
            "listed_at": lit(None).cast("int"),
            "in_records": lit(True),
            "in_responses": lit(False),
        }
        # Parse first to reduce shuffle size: numbers are smaller than their raw strings.
        latest_records = get_latest_records(parse_values(records))
        weeks = latest_records.select(*SERIES_WEEK, "pulled_at", "casos", *MEASURES)
        self._table.replace(weeks.withColumns(lineage_cols))

    def merge(self, responses: DataFrame) -> None:
        """Upsert weekly rows from valid responses, keeping stored rows that are newer."""
        lineage_cols = {"in_records": lit(False), "in_responses": lit(True)}
        with cached(explode_responses(responses)) as exploded:
            self._quarantine.upsert(filter_failed_responses(exploded))
            self._table.upsert(
                select_response_weeks(exploded).withColumns(lineage_cols)
            )

    def read(self) -> DataFrame:
        """Return the table with each week's merge ``outcome`` relative to the initial load."""
        outcome = (
            when(~col("in_responses"), "untouched")
            .when(~col("in_records"), "inserted")
            .when(col("response_id").isNotNull(), "updated")
            .otherwise("stale")
        )
        return self._table.read().select(
            *SERIES_WEEK, "pulled_at", "casos", *MEASURES, outcome.alias("outcome")
        )


def upsert_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the responses into the weekly table, seeding it first if it does not exist."""
    table = WeeklyTable(spark, out_dir or new_scratch_path(spark, "upsert_responses"))
    if not table.is_started():
        table.start(read_table(spark, data_dir, "alert_records"))
    table.merge(read_table(spark, data_dir, "alert_responses"))
    return table.read().select(
        *SERIES_WEEK, "pulled_at", "casos", "tempmed", "umidmed", "rt", "outcome"
    )
