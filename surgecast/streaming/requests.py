"""Streaming job that scores forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from surgecast.functions.instants import utc_day
from surgecast.models.catalog import PRODUCTION
from surgecast.operators import payloads
from surgecast.operators.direct import DirectModels
from surgecast.plans.inputs import load_direct_models
from surgecast.sources.quarantine import quarantined_requests
from surgecast.sources.scratch import cached, new_scratch_path
from surgecast.sources.stored import KeyedTable
from surgecast.streaming.job import StreamJob


class RequestStream(StreamJob):
    """Scores requests idempotently, quarantines rejects and maintains daily totals by outcome."""

    input_table = "forecast_requests"

    def __init__(self, spark: SparkSession, out_dir: str, models: DirectModels):
        super().__init__(spark, out_dir)
        self.models = models
        self.answers = KeyedTable(
            spark, f"{out_dir}/answers", ["sent_day", "request_id"]
        )
        self.totals = KeyedTable(
            spark, f"{out_dir}/daily_totals", ["sent_day", "outcome"]
        )
        self.quarantine = quarantined_requests(spark, out_dir)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        out_dir: str,
        data_dir: str,
        model_set: str = PRODUCTION,
        model_dir: str | None = None,
    ) -> "RequestStream":
        """Create the job with the models in ``model_dir``, defaulting to the imported models."""
        return cls(
            spark, out_dir, load_direct_models(spark, data_dir, model_set, model_dir)
        )

    def apply(self, batch: DataFrame) -> None:
        scored = payloads.answer_requests(payloads.judge_requests(batch), self.models)
        with cached(scored.withColumn("sent_day", utc_day("sent_at"))) as scored:
            self.quarantine.upsert(payloads.rejected_requests(scored))
            affected_days = scored.select("sent_day")
            new_rows = scored.select(
                *self.answers.key, *payloads.ANSWER_COLUMNS
            ).distinct()
            if self.answers.exists():
                # A retried request keeps its original result, even if the models have changed.
                new_rows = new_rows.join(
                    self.answers.read(affected_days), "request_id", "left_anti"
                )
            self.answers.upsert(new_rows)
            self.totals.upsert(payloads.daily_totals(self.answers.read(affected_days)))

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and return the daily totals by outcome."""
    job = RequestStream.from_tables(
        spark, new_scratch_path(spark, "requests"), data_dir
    )
    return job.replay(data_dir)
