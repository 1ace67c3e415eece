"""Tests for the quality ranker, using synthetic prose and deliberately corrupted variants."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from surgecast.llm import quality
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(20, 200)).split()
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join([words[0]] * len(words)),
    )
    return rng.choice(variants)


def test_text_features_are_independent_of_batch():
    texts = [text or "" for _, text, _ in make_edge_case_rows(5)]
    unbatched = np.concatenate(
        [quality.text_features(pa.array([text])) for text in texts]
    )
    assert np.isfinite(unbatched).all()
    np.testing.assert_array_equal(quality.text_features(pa.array(texts)), unbatched)


def test_drops_unlabelled_low_quality_docs_and_keeps_clean_docs(spark):
    rng = random.Random(1)
    clean_rows = make_edge_case_rows(n_plain=200)
    corrupted_rows = [
        (2000 + n, generate_low_quality_text(rng), None) for n in range(60)
    ]
    labels = [(n, 1) for n in range(100)] + [(2000 + n, 0) for n in range(30)]
    labels += [(0, 1), (None, 0), (101, None), (777, 0)]
    docs_df = make_documents_df(spark, clean_rows + corrupted_rows)
    filtered_df = quality.drop_low_quality(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    id_counts = Counter(doc_id for (doc_id,) in collect_tuples(filtered_df, "doc_id"))
    assert filtered_df.columns == docs_df.columns
    assert id_counts >= Counter([*range(200), 1, 1004, 1005, None])
    assert (
        id_counts.keys().isdisjoint(row[0] for row in corrupted_rows)
        and id_counts[1000] == id_counts[1001]
    )


def test_strengths_follow_transitive_pairwise_preferences(spark):
    docs_df = make_documents_df(
        spark, [(n, "word " * 30 + "#" * 5 * n, None) for n in range(8)]
    )
    pairs_df = spark.createDataFrame(
        [(n, n + 2) for n in range(5)], "winner long, loser long"
    )
    ranked_df = quality.with_strength(docs_df, quality.fit_ranker(docs_df, pairs_df))
    assert [n for _, n in sorted(collect_tuples(ranked_df, "strength", "doc_id"))] == [
        *range(7, -1, -1)
    ]


def test_quantile_threshold_does_not_split_ties(spark):
    strengths_df = spark.range(100).selectExpr("id", "double(id div 10) AS strength")
    threshold = quality.quantile_threshold(
        strengths_df, spark.createDataFrame([], LABELS_SCHEMA), reject_share=0.32
    )
    predictions = sorted(
        collect_tuples(
            quality.with_prediction(strengths_df, threshold), "id", "score", "predicted"
        )
    )
    assert [row[2] for row in predictions] == [0] * 30 + [1] * 70
    assert all(
        0 < score < 1 and predicted == (score >= 0.3)
        for _, score, predicted in predictions
    )


@pytest.mark.parametrize("n_docs", [0, 3])
def test_keeps_all_docs_when_a_label_class_is_missing(spark, n_docs):
    docs_df = make_documents_df(spark, make_edge_case_rows()[:n_docs])
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert quality.drop_low_quality(docs_df, labels_df).count() == n_docs


def test_fitting_does_not_materialize_features_for_all_pairs():
    rng = np.random.default_rng(0)
    features = rng.random((200, quality.N_FEATURES))
    features[:100, 0] += 2
    winners, losers = rng.integers(100, size=(2, 50_000)) + [[0], [100]]
    tracemalloc.start()
    try:
        ranker = quality._minimise_loss(features, winners, losers, 1e-3)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    strengths = features @ ranker.weights
    assert strengths[:100].min() > strengths[100:].max()
    assert peak_bytes < features[winners].nbytes / 4
