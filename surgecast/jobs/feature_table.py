"""Persisted feature table, updated incrementally by rebuilding only the affected series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from surgecast.columns import SERIES, SERIES_WEEK, WEEK
from surgecast.functions.instants import utc_midnight
from surgecast.operators.changes import (
    collect_by_series,
    classify_feature_changes,
    diff_by_series_week,
)
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    FEATURE_SOURCES,
    build_features,
    feature_names,
)
from surgecast.operators.records import (
    RECORD_ORDER,
    get_latest_records,
    parse_values,
    filter_usable_weeks,
)
from surgecast.sources.scratch import cached, new_scratch_path
from surgecast.sources.splits import estimate_task_count
from surgecast.sources.stored import WRITER, KeyedTable, StoredTable
from surgecast.sources.tables import read_table

DEFAULT_CUTOFF = date(2026, 3, 1)


class FeatureTable:
    """Stores the as-of features for all series, along with the latest source record per week."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._weeks = KeyedTable(
            spark,
            f"{out_dir}/newest_records",
            SERIES_WEEK,
            RECORD_ORDER,
            cluster_by=SERIES,
        )
        self._features = KeyedTable(
            spark, f"{out_dir}/features", SERIES_WEEK, cluster_by=SERIES
        )
        self._last_changes = StoredTable(spark, f"{out_dir}/last_changes")

    def is_built(self) -> bool:
        return self._features.exists()

    def build(self, records: DataFrame) -> None:
        """Build the table from scratch."""
        with cached(
            self._weeks.laid_out(_winners(records), estimate_task_count(records))
        ) as latest_records:
            self._weeks.replace(latest_records)
            self._features.replace(_build_features(latest_records, (WRITER, *SERIES)))

    def apply(self, records: DataFrame) -> DataFrame:
        """Upsert new records and return the feature rows that changed.

        Each affected series is fully rebuilt: one new climate reading shifts the mean used to
        impute its leading missing values, which can change rows from years earlier.
        """
        affected_series = self._weeks.upsert(_winners(records)).select(*SERIES)
        stored_features = collect_by_series(
            self._features.read_partitions(affected_series)
        )
        # Spark would push a semi join below the aggregation and shuffle the individual rows.
        old_features = stored_features.join(affected_series.distinct(), list(SERIES))
        new_features = collect_by_series(
            _build_features(self._weeks.read(affected_series))
        )
        changes = self._last_changes.replace(
            diff_by_series_week(old_features, new_features)
        )
        self._features.apply_differences(changes)
        return classify_feature_changes(changes, feature_names(AS_OF_ALIGNMENT))

    def read(self) -> DataFrame:
        return self._features.read()


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Apply records pulled on or after ``cutoff`` to the feature table and return the changes.

    If the table does not exist, it is first built from the earlier records.
    """
    table = FeatureTable(spark, out_dir or new_scratch_path(spark, "feature_table"))
    records = read_table(spark, data_dir, "alert_records")
    is_before_cutoff = col("pulled_at") < utc_midnight(cutoff)
    if not table.is_built():
        table.build(records.filter(is_before_cutoff))
    return table.apply(records.filter(~is_before_cutoff))


def _winners(records: DataFrame) -> DataFrame:
    # Parse first to reduce shuffle size: numbers are smaller than their raw strings.
    parsed = get_latest_records(parse_values(records))
    return parsed.select(*SERIES_WEEK, *RECORD_ORDER, "casos", *FEATURE_SOURCES)


def _build_features(
    latest_records: DataFrame, key: Sequence[str] = SERIES
) -> DataFrame:
    features = build_features(
        filter_usable_weeks(latest_records, key), AS_OF_ALIGNMENT, key
    )
    return features.select(*key, *WEEK, "casos", *feature_names(AS_OF_ALIGNMENT))
