"""Tests for atomic writes, key uniqueness and partitioning of stored tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from surgecast.errors import SurgecastError, UnreadableInputError
from surgecast.operators.changes import diff_by_key
from surgecast.sources.scratch import new_scratch_path
from surgecast.sources.stored import KeyedTable, StoredTable


def make_table_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, at int, value string")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.select("id", "at", "value").collect()))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(UnreadableInputError):
        table.read()
    table.replace(spark.range(3))
    failing_df = spark.range(9).filter(
        "assert_true(id < 8, 'stopped on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace(failing_df)
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5


def test_upsert_keeps_highest_ordering_value_and_breaks_ties_by_latest_write(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["at"])
    table.upsert(make_table_df(spark, (1, 5, "new"), (1, 4, "old"), (2, 1, "first")))
    table.upsert(
        make_table_df(spark, (1, 3, "late"), (2, 1, "second"), (3, None, None))
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 5, "new"),
        (2, 1, "second"),
        (3, None, None),
    ]


def test_compaction_preserves_data_and_retains_old_files(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], high_water=["at"], max_folders=2, n_buckets=1
    )
    table.replace(make_table_df(spark, (1, 9, "a"), (2, 1, "b")))
    table.upsert(make_table_df(spark, (1, 2, "c")))
    table.upsert(
        make_table_df(spark, (2, 1, "b"), (3, 1, "d")), delete_where=col("id") == 2
    )
    assert len(table.live_folders()) == 1
    assert collect_sorted_rows(table.read()) == [(1, 9, "c"), (3, 1, "d")]
    assert len(list(tmp_path.iterdir())) == 4


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    def list_data_files():
        return set(tmp_path.glob("*/_part=*/*.parquet"))

    KeyedTable(spark, str(tmp_path), ["id"], n_buckets=8).replace(spark.range(4000))
    table = KeyedTable(spark, str(tmp_path), ["id"], max_folders=1)
    old_files = list_data_files()
    [target_file] = [file for file in old_files if file.parent.name == "_part=3"]
    updates_df = spark.createDataFrame(
        spark.read.parquet(str(target_file)).select("id").toArrow()
    )
    for file in old_files - {target_file}:
        file.write_bytes(b"made unreadable for the test")

    table.upsert(updates_df)
    assert table.read(updates_df).count() == updates_df.count() > 400
    written_dirs = {
        (file.parts[-3], file.parent.name) for file in list_data_files() - old_files
    }
    assert written_dirs == {("000002-changes", "_part=3"), ("000003-folded", "_part=3")}
    assert len(table.live_folders()) == 8


def test_timestamp_keyed_table_is_partitioned_by_day(spark, tmp_path):
    hours_df = spark.range(72).select(timestamp_seconds(col("id") * 3600).alias("hour"))
    table = KeyedTable(spark, str(tmp_path), ["hour"])
    table.upsert(hours_df)
    result_df = table.read(hours_df.limit(1))
    assert (
        len(table.live_folders()),
        len(result_df.inputFiles()),
        result_df.count(),
    ) == (3, 1, 1)


def test_apply_differences_inserts_updates_and_deletes_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(make_table_df(spark, (1, 1, None), (2, 1, "gone"), (3, 1, "before")))
    new_df = make_table_df(spark, (1, 1, None), (3, None, None), (4, 1, "added"))
    diff_df = diff_by_key(table.read(), new_df, ["id"])
    assert diff_df.count() == 3
    table.apply_differences(diff_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(new_df)


@pytest.mark.parametrize("n_keys", [0, 3, 300])
def test_read_returns_only_matching_keys(spark, tmp_path, n_keys):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(500))
    assert sorted(row.id for row in table.read(spark.range(n_keys)).collect()) == [
        *range(n_keys)
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SurgecastError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert new_scratch_path(session, "job").startswith("hdfs:///work/surgecast-job-")
