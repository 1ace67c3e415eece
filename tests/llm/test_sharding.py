"""Tests that compare histogram-sort sharding with a global sort."""

from collections import Counter
from itertools import accumulate, groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from surgecast.llm.sharding import assign_shards, content_key, stored_size, write_shards
from tests.llm.corpus import make_documents_df, make_edge_case_rows, collect_tuples


def assert_contiguous_positions(positions):
    for _, shard_positions in groupby(sorted(positions), lambda position: position[0]):
        slots = [position[1] for position in shard_positions]
        assert slots == list(range(len(slots)))


def test_shard_boundaries_are_within_tolerance_on_clustered_keys(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN id * id * id ELSE -9000000000000000000 + id END"
    df = spark.range(30_000).selectExpr(
        f"{key_expr} AS key", "1000 + id % 7 * 300 AS bytes"
    )
    sharded_df = assign_shards(
        df, col("key"), col("bytes"), n_shards=5, tolerance=0.002
    )
    rows = sorted(collect_tuples(sharded_df.withColumn("task", spark_partition_id())))

    assert [row[2:4] for row in rows] == sorted(row[2:4] for row in rows)
    assert_contiguous_positions(row[2:4] for row in rows)
    sizes = [sum(row[1] for row in rows if row[2] == shard) for shard in range(5)]
    for n, cumulative_size in enumerate(accumulate(sizes), 1):
        assert abs(cumulative_size - n * sum(sizes) / 5) <= 0.002 * sum(sizes) / 5
    assert max(Counter(row[4] for row in rows).values()) < len(rows) / 20

    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_skewed_duplicate_group_is_split_across_shards(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    sharded_df = assign_shards(docs_df, content_key(), stored_size(), n_shards=8)
    sizes = [
        size
        for _, size in collect_tuples(
            sharded_df.groupBy("shard").agg(F.sum(stored_size()))
        )
    ]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 10


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    write_shards(
        assign_shards(docs_df, col("doc_id"), stored_size(), 4), f"{tmp_path}/out"
    )
    written_rows = []
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        tables = [
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("*.parquet"))
        ]
        rows = [row for table in tables for row in table.to_pylist()]
        assert [row.pop("slot") for row in rows] == list(range(len(rows)))
        written_rows += [tuple(row.values()) for row in rows]
    assert Counter(written_rows) == Counter(collect_tuples(docs_df))


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(
            make_documents_df(spark, []), content_key(), stored_size(), 3
        ).collect()
        == []
    )
