"""Tests that compare distributed corpus word counts with an in-memory count."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, spark_partition_id

from surgecast.llm.support import word_blocks
from surgecast.llm.support.word_blocks import (
    corpus_totals,
    map_blocks_with_totals,
    get_block_totals,
)
from surgecast.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_tuples,
    split_words,
)


def test_lanes_in_same_partition_are_counted_separately(spark, monkeypatch):
    def count_words(block):
        keys, counts = np.unique(block.words, return_counts=True)
        return keys, [counts]

    def lookup_totals(block, block_totals):
        key_indices = np.unique(block.words, return_inverse=True)[1]
        return pa.table({"total": get_block_totals(block_totals, "uses")[key_indices]})

    monkeypatch.setattr(word_blocks, "LANE_KEYS", 20)
    rows = make_edge_case_rows(long_words=1000)
    blocks_df = word_blocks.build_word_blocks(
        make_documents_df(spark, rows), "doc_id", "text", lit(0)
    )
    blocks_df = materialize(blocks_df, "blocks")
    totals_df = corpus_totals(blocks_df, count_words, ["uses"]).withColumn(
        "task", spark_partition_id()
    )
    totals_df = materialize(totals_df, "totals")

    lanes, partition_ids = map(set, zip(*collect_tuples(totals_df, "lane", "task")))
    assert len(lanes) > len(partition_ids) > 1
    word_counts = Counter(word for _, text, _ in rows for word in split_words(text))
    actual = collect_tuples(
        map_blocks_with_totals(blocks_df, totals_df, lookup_totals, "total long")
    )
    assert sorted(actual) == sorted(
        (word_counts[word],) for word in word_counts.elements()
    )
