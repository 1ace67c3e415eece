"""Import the source's saved JSON responses into the raw records table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from surgecast.columns import CASE_SOURCES, MEASURES, SERIES, SERIES_WEEK, WEEK
from surgecast.functions.epiweeks import week_number
from surgecast.functions.numbers import parse_number
from surgecast.operators.features import FEATURE_SOURCES
from surgecast.operators.numbering import with_row_index
from surgecast.operators.records import (
    NO_FILTER,
    Selection,
    filter_valid_week_records,
    get_latest_records,
)
from surgecast.operators.responses import (
    to_raw_records,
    filter_failed_responses,
    validate_responses,
)
from surgecast.operators.watches import RANGE, watch_ranges
from surgecast.plans.cleaning import DEFAULT_RUN_YEAR
from surgecast.sources import folders
from surgecast.sources.pull_files import read_pull_files, save_pull_files
from surgecast.sources.quarantine import quarantined_responses
from surgecast.sources.scratch import scratch_tables, new_scratch_path
from surgecast.sources.tables import SCHEMAS, read_table, table_path

# Extra lineage columns let a rerun identify records that were already imported.
_LINEAGE_COLUMNS = ("response_id", "array_pos")
_STORED_SCHEMA = (
    f"{SCHEMAS['alert_records']}, response_id bigint, array_pos int, case_source string"
)


def import_saved_pulls(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    only: Selection = NO_FILTER,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Append weekly rows from saved responses to the raw records in ``data_dir``, as strings.

    Rows are filtered to the selected locations, diseases and weeks and, if ``ranges`` is given, to
    weeks within one of those ranges. Invalid files are quarantined and previously imported rows
    are skipped. A new table includes only the optional columns populated by the pulls, so training
    does not require the others. Returns the full table.
    """
    path = table_path(data_dir, "alert_records")
    with scratch_tables(spark, "pull_import") as checkpoint:
        validated = validate_responses(
            only.series(read_pull_files(spark, landing_dir, checkpoint))
        )
        quarantined_responses(spark, data_dir).upsert(
            filter_failed_responses(validated)
        )

        incoming = only.records(to_raw_records(validated))
        incoming = incoming.withColumn("array_pos", col("listed_at") + 1)
        if ranges is not None:
            incoming = _filter_to_week_ranges(incoming, ranges)
        stored = _read_stored_records(spark, path)
        new_records = incoming.join(
            stored.select(*_LINEAGE_COLUMNS), list(_LINEAGE_COLUMNS), "left_anti"
        )
        new_records = checkpoint(
            new_records.dropDuplicates(list(_LINEAGE_COLUMNS)).withColumn(
                "pull_id", col("response_id")
            )
        )
        non_null_counts = new_records.agg(
            *[count(name).alias(name) for name in ("geocode", *MEASURES)]
        ).first()
        if non_null_counts["geocode"]:
            first_id = (stored.agg(F.max("record_id")).first()[0] or 0) + 1
            new_records = with_row_index(
                new_records, "rank", *_LINEAGE_COLUMNS
            ).withColumn("record_id", col("rank") + first_id)
            existing_cols = (
                spark.read.parquet(path).columns if stored.inputFiles() else None
            )
            cols_to_drop = [
                c
                for c in MEASURES
                if (c not in existing_cols if existing_cols else not non_null_counts[c])
            ]
            _append(new_records.select(stored.columns).drop(*cols_to_drop), path)
    return _read_stored_records(spark, path)


def import_pull_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_year: int = DEFAULT_RUN_YEAR,
) -> DataFrame:
    """Save the responses as files and import their watched weeks into a copy of the raw records.

    Returns the imported records with parsed values and an ``is_current`` flag, which is true if
    the record is the latest for its series and week across the full table.
    """
    out_dir = out_dir or new_scratch_path(spark, "pull_import")
    save_pull_files(read_table(spark, data_dir, "alert_responses"), f"{out_dir}/pulls")
    path = table_path(out_dir, "alert_records")
    if not folders.exists(spark, path):
        staging_dir = f"{out_dir}/_{uuid.uuid4().hex}"
        read_table(spark, data_dir, "alert_records").write.parquet(staging_dir)
        folders.rename(spark, staging_dir, path)

    ranges = watch_ranges(read_table(spark, data_dir, "watch_list"), run_year)
    stored = import_saved_pulls(spark, f"{out_dir}/pulls", out_dir, ranges=ranges)
    latest_ids = get_latest_records(stored).select(
        *SERIES_WEEK, col("record_id").alias("winner")
    )
    return (
        filter_valid_week_records(stored.filter("response_id IS NOT NULL"))
        .join(latest_ids, list(SERIES_WEEK))
        .select(
            *(
                *_LINEAGE_COLUMNS,
                "record_id",
                *SERIES,
                "pulled_at",
                *WEEK,
                "case_source",
            ),
            *[
                parse_number(name).alias(name)
                for name in (*CASE_SOURCES, *FEATURE_SOURCES)
            ],
            "municipio",
            (col("record_id") == col("winner")).alias("is_current"),
        )
    )


def _read_stored_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(
        [path] if folders.exists(spark, path) else [], "parquet", _STORED_SCHEMA
    )


def _filter_to_week_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    requested_ranges = (
        ranges.select(*RANGE)
        .distinct()
        .toDF("asked_geocode", "asked_disease", "first", "last")
    )
    condition = expr("geocode = asked_geocode AND disease = asked_disease")
    condition &= week_number().between(col("first"), col("last"))
    return (
        filter_valid_week_records(records)
        .join(requested_ranges, condition, "left_semi")
        .drop(*WEEK)
    )


def _append(records: DataFrame, path: str) -> None:
    """Append records via a staging directory, so an interrupted run adds no partial files."""
    spark = records.sparkSession
    staging_dir = f"{path}/_{uuid.uuid4().hex}"
    records.write.parquet(staging_dir)
    for name in folders.list_child_names(spark, staging_dir):
        if name.endswith(".parquet"):
            folders.rename(spark, f"{staging_dir}/{name}", f"{path}/{name}")
