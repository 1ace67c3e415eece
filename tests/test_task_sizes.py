"""Tests for task sizing and shuffle behavior. All data is synthetic."""

import math
from datetime import date

from surgecast.columns import SERIES_WEEK
from surgecast.operators.changes import (
    collect_by_series,
    diff_by_key,
    diff_by_series_week,
)
from surgecast.operators.records import clean_weeks_as_of
from surgecast.sources import splits
from surgecast.sources.pull_files import read_pull_files
from surgecast.sources.scratch import materialize
from surgecast.sources.stored import KeyedTable
from surgecast.sources.tables import read_table
from tests import builders
from tests.test_physical_plans import executed_plan


def test_read_table_uses_small_splits_without_changing_session(
    spark, tmp_path, monkeypatch
):
    input_dir = builders.write_tables(
        tmp_path, alert_records=builders.series(201601, 400)
    )
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1024)
    old_conf = spark.conf.getAll
    records_df = read_table(spark, input_dir, "alert_records")
    assert (
        records_df.rdd.getNumPartitions() == splits.estimate_task_count(records_df) > 8
    )
    assert records_df.count() == 400
    assert (
        records_df._jdf.sparkSession() == spark._jsparkSession
        and spark.conf.getAll == old_conf
    )


def test_diff_by_series_week_matches_diff_by_key_with_two_shuffles(spark):
    def make_weeks_df(*rows):
        schema = "geocode long, disease string, ano int, semana int, casos double"
        return spark.createDataFrame(
            [(g, "zika", 2024, week, n) for g, week, n in rows], schema
        )

    old_df = make_weeks_df((1, 1, 1.0), (1, 2, 2.0), (1, 3, 3.0), (2, 1, 1.0))
    new_df = make_weeks_df((1, 4, 4.0), (1, 2, 9.0), (1, 1, 1.0), (3, 1, 1.0))
    diff_df = diff_by_series_week(collect_by_series(old_df), collect_by_series(new_df))
    assert sorted(diff_df.collect()) == sorted(
        diff_by_key(old_df, new_df, SERIES_WEEK).collect()
    )
    assert diff_df.count() == 5
    assert executed_plan(diff_df).count("Exchange hashpartitioning") == 2


def test_prepartitioned_rows_are_written_without_reshuffling(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], n_buckets=3)
    stored_df = table.replace(table.laid_out(spark.range(600), 5))
    assert (stored_df.columns, stored_df.count(), len(stored_df.inputFiles())) == (
        ["id"],
        600,
        6,
    )
    assert table.read(spark.range(1)).count() == 1


def test_small_pull_files_are_coalesced_and_scanned_once(spark, tmp_path):
    partition_dir = tmp_path / "geocode=1" / "disease=zika"
    partition_dir.mkdir(parents=True)
    for i in range(600):
        (partition_dir / f"{i}_0.json").write_text("[]" if i else "")

    def check_and_materialize(scanned_df):
        assert (
            scanned_df.rdd.getNumPartitions()
            <= spark.sparkContext.defaultParallelism + 1
        )
        return materialize(scanned_df, "pulls")

    responses_df = read_pull_files(spark, str(tmp_path), check_and_materialize)
    assert sorted(row.body for row in responses_df.collect()) == ["", *["[]"] * 599]
    assert not any(path.endswith(".json") for path in responses_df.inputFiles())


def test_partition_count_scales_with_run_dates(spark, tmp_path, monkeypatch):
    input_dir = builders.write_tables(
        tmp_path, alert_records=builders.series(201601, 400)
    )
    monkeypatch.setattr(splits, "SPLIT_BYTES", 1024)
    df = read_table(spark, input_dir, "alert_records")
    dates = [date(2026, 2, day) for day in (1, 2, 3)]
    one_date_df = clean_weeks_as_of(df, dates[:1])
    three_dates_df = clean_weeks_as_of(df, dates)
    assert (
        three_dates_df.rdd.getNumPartitions() > 2 * one_date_df.rdd.getNumPartitions()
    )
    assert three_dates_df.count() == 3 * 400


def test_merge_on_read_prunes_unused_columns(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], high_water=["seen"], n_buckets=1)
    for row in [(1, True, "first", "a"), (1, False, "second", "b")]:
        table.upsert(spark.createDataFrame([row], ["id", "seen", "value", "bulk"]))
    merged_df = table.read().select("id", "seen", "value")
    assert merged_df.collect() == [(1, True, "second")]
    assert "bulk" not in executed_plan(merged_df)
