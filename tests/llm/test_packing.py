"""Tests for sequence packing: cut points against brute force, token IDs against the tokenizer."""

import os
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, spark_partition_id
from tokenizers import Tokenizer

from surgecast.llm.packing import (
    WindowConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
    stored_order,
)
from surgecast.llm.support import histogram
from surgecast.llm.tokenizing import DEFAULT_TOKENIZER, Encoder, broadcast_tokenizer
from tests.llm.corpus import make_documents_df, make_edge_case_rows, collect_tuples


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(broadcast_tokenizer(spark))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(" \n\t\xa0\x85　'st.1é你😀") | st.text(), min_size=1, max_size=4)
)
def test_cached_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


def test_broadcast_does_not_load_tokenizer(spark, plain_ids, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr("surgecast.llm.tokenizing.Tokenizer")
        broadcast = broadcast_tokenizer(spark)
    [ids] = Encoder(broadcast).encode(pa.array(["Two words."]))
    assert ids.tolist() == plain_ids("Two words.")


def test_word_cache_is_compact_and_stores_each_word_once(spark, plain_ids):
    broadcast = broadcast_tokenizer(spark)
    texts = [
        "".join(f" w{n}" for n in range(start, start + 10))
        for start in range(0, 2000, 10)
    ]
    for text in [*texts, "".join(reversed(texts))]:
        assert Encoder(broadcast).encode(pa.array([text]))[0].tolist() == plain_ids(
            text
        )
    word_cache = broadcast.value["remembered"]
    assert len(word_cache) == 2000 and word_cache.nbytes < 50 * 2000


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(cuts):
        padding = [10 - (b - a) for a, b in pairwise(cuts)]
        total_penalty = sum(penalties[positions.index(cut)] for cut in cuts)
        return sum(padding) + total_penalty if min(padding) >= 0 else np.inf

    interior = positions[1:-1]
    subsets = (
        subset for n in range(len(interior) + 1) for subset in combinations(interior, n)
    )
    candidates = ([0, *subset, positions[-1]] for subset in subsets)
    assert cost(find_optimal_cuts(positions, penalties, 10)) == min(
        map(cost, candidates)
    )


def test_chunks_reconstruct_all_documents_in_order(spark, plain_ids, monkeypatch):
    monkeypatch.setattr(histogram, "MIN_RANGE_BYTES", 20_000)
    rows = [*make_edge_case_rows(), (2000, "no end to this sentence " * 900, None)]
    packed = pack_documents(
        make_documents_df(spark, rows), col("doc_id"), 1, WindowConfig(max_tokens=512)
    )
    chunks = sorted(
        collect_tuples(
            packed, "sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"
        )
    )

    documents, lengths = [], []
    for _, sequence in groupby(chunks, lambda chunk: chunk[0]):
        lengths.append(0)
        for _, offset, doc_id, start, doc_tokens, ids in sequence:
            documents += [(doc_id, doc_tokens, [])] * (start == 0)
            assert (offset, start) == (lengths[-1], len(documents[-1][2]))
            documents[-1][2].extend(np.frombuffer(ids, "<u4").tolist())
            lengths[-1] += len(ids) // 4
    expected = [
        (doc_id, len(ids := (*plain_ids(text), 1)), ids) for doc_id, text, _ in rows
    ]
    assert Counter((*metadata, tuple(ids)) for *metadata, ids in documents) == Counter(
        expected
    )
    assert [d[0] or 0 for d in documents] == sorted(row[0] or 0 for row in rows)
    assert max(lengths) <= 512 and np.mean(lengths) > 0.93 * 512


def test_skewed_sort_key_is_split_across_partitions_in_order(spark, monkeypatch):
    monkeypatch.setattr(histogram, "MIN_RANGE_BYTES", 3000)
    docs = make_documents_df(spark, [(n, "nine word " * 5, None) for n in range(300)])
    sort_key = expr("CASE WHEN doc_id < 10 THEN 0 WHEN doc_id < 290 THEN 1 ELSE 2 END")
    packed = pack_documents(docs, sort_key, 1).withColumn("task", spark_partition_id())
    chunks = sorted(collect_tuples(packed, "sequence_id", "offset", "doc_id", "task"))
    ids = [doc_id for _, _, doc_id, _ in chunks]
    assert ids[:10] + sorted(ids[10:290]) + ids[290:] == [*range(300)]
    assert max(Counter(partition_id for *_, partition_id in chunks).values()) < 90


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs = make_documents_df(spark, [(1, "a b c", None), (2, "a b c d e", None)])
    chunks = pack_documents(docs, col("doc_id"), 1, WindowConfig(max_tokens=8))
    sequences = sorted(
        collect_tuples(assemble_sequences(chunks, pad_id=7, max_tokens=8))
    )
    unpadded, padded = (np.frombuffer(ids, "<u4").tolist() for _, _, ids in sequences)
    assert (unpadded[3:], padded[5:]) == ([1], [1, 7, 7])


def test_stored_order_matches_write_sort_order(spark, tmp_path):
    ids = spark.range(500).toDF("doc_id")
    descending = ids.repartitionByRange(4, desc("doc_id")).sortWithinPartitions(
        desc("doc_id")
    )
    descending.write.option("maxRecordsPerFile", 50).parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    keyed = docs.select(stored_order(docs, col("doc_id")).alias("key"), "doc_id")
    assert [doc_id for _, doc_id in sorted(collect_tuples(keyed))] == [
        *range(499, -1, -1)
    ]


def test_packing_in_stored_order_is_independent_of_file_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(histogram, "MIN_RANGE_BYTES", 20_000)
    ordered = make_documents_df(
        spark, make_edge_case_rows(n_plain=200, long_words=3000), clashing=False
    ).coalesce(1)

    def write_and_pack(rows_per_file: int) -> list[tuple]:
        path = f"{tmp_path}/{rows_per_file}"
        ordered.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        docs = spark.read.parquet(path)
        packed = pack_documents(docs, stored_order(docs, col("doc_id")), 1)
        return sorted(
            collect_tuples(packed, "sequence_id", "offset", "doc_id", "start", "length")
        )

    assert write_and_pack(rows_per_file=17) == write_and_pack(rows_per_file=90)


def test_empty_input_produces_no_chunks(spark):
    docs = make_documents_df(spark, [])
    assert pack_documents(docs, stored_order(docs, col("doc_id")), 1).collect() == []
