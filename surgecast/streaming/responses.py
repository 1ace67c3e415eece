"""Streaming jobs over raw responses: latest weekly values, source health and risk change log."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.columns import SERIES, SERIES_WEEK
from surgecast.functions.instants import utc_day, utc_hour
from surgecast.models.catalog import PRODUCTION
from surgecast.operators import outlook, responses
from surgecast.operators.changes import diff_by_key
from surgecast.operators.direct import DirectModels
from surgecast.operators.features import FEATURE_SOURCES
from surgecast.plans.inputs import load_direct_models
from surgecast.sources.quarantine import quarantined_responses
from surgecast.sources.scratch import cached, new_scratch_path
from surgecast.sources.stored import KeyedTable
from surgecast.sources.tables import read_table
from surgecast.streaming.job import StreamJob


class ResponseWeeksStream(StreamJob):
    """Upserts the latest values for each series and week, and quarantines failed responses."""

    input_table = "alert_responses"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.weeks = KeyedTable(
            spark, f"{out_dir}/weeks", SERIES_WEEK, responses.LISTED_WEEK_ORDER
        )
        self.quarantine = quarantined_responses(spark, out_dir)

    def apply(self, batch: DataFrame) -> None:
        with cached(responses.explode_responses(batch)) as exploded:
            self.quarantine.upsert(responses.filter_failed_responses(exploded))
            self.weeks.upsert(responses.select_response_weeks(exploded))

    def result(self) -> DataFrame:
        weeks = self.weeks.read()
        return weeks.select(
            *SERIES_WEEK, "response_id", "pulled_at", "casos", *FEATURE_SOURCES
        )


class SourceHealthStream(StreamJob):
    """Tracks the hourly success and failure of pulls from the source."""

    input_table = "alert_responses"

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.verdicts = KeyedTable(
            spark, f"{out_dir}/verdicts", ["pull_day", "response_id"]
        )
        self.hours = KeyedTable(spark, f"{out_dir}/hourly_health", ["hour_start"])

    def apply(self, batch: DataFrame) -> None:
        validation_results = responses.validate_responses(batch).select(
            utc_day("pulled_at").alias("pull_day"),
            utc_hour("pulled_at").alias("hour_start"),
            *("response_id", *SERIES, "verdict"),
        )
        affected_days = self.verdicts.upsert(validation_results).select("pull_day")
        self.hours.upsert(
            responses.aggregate_hourly_health(self.verdicts.read(affected_days))
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class RiskChangeStream(StreamJob):
    """Logs each pull that changes the risk level of its series, with the new level's protocol."""

    input_table = "alert_responses"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        models: DirectModels,
        protocols: DataFrame,
    ):
        super().__init__(spark, out_dir)
        self.models = models
        self.protocols = protocols
        self.headlines = KeyedTable(
            spark, f"{out_dir}/headlines", (*SERIES, "response_id")
        )
        self.log = KeyedTable(
            spark, f"{out_dir}/risk_changes", (*SERIES, "response_id")
        )

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        out_dir: str,
        data_dir: str,
        model_set: str = PRODUCTION,
        model_dir: str | None = None,
    ) -> "RiskChangeStream":
        """Create the job with the models in ``model_dir``, defaulting to the imported models."""
        models = load_direct_models(spark, data_dir, model_set, model_dir)
        return cls(
            spark, out_dir, models, read_table(spark, data_dir, "risk_protocols")
        )

    def apply(self, batch: DataFrame) -> None:
        headlines = outlook.response_headlines(
            responses.explode_responses(batch), self.models
        )
        affected_series = self.headlines.upsert(headlines).select(*SERIES)
        changes = outlook.risk_changes(self.headlines.read(affected_series))
        entries = outlook.with_protocol(changes, self.protocols).drop(
            "colour", "bg_colour"
        )
        # A late-arriving response can insert, update or delete later log entries for its series.
        existing_entries = (
            self.log.read(affected_series) if self.log.exists() else entries.limit(0)
        )
        self.log.apply_differences(diff_by_key(existing_entries, entries, self.log.key))

    def result(self) -> DataFrame:
        return self.log.read().select(*outlook.RISK_CHANGE_COLUMNS, "protocol")


def stream_upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the latest values for each series and week."""
    return ResponseWeeksStream(spark, new_scratch_path(spark, "response_weeks")).replay(
        data_dir
    )


def stream_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the hourly connection status."""
    return SourceHealthStream(spark, new_scratch_path(spark, "source_health")).replay(
        data_dir
    )


def stream_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses and return the risk change log."""
    job = RiskChangeStream.from_tables(
        spark, new_scratch_path(spark, "risk_changes"), data_dir
    )
    return job.replay(data_dir)
