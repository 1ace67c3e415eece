"""Tests for the language model against a dictionary-based n-gram reference implementation."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from surgecast.llm import language_model
from surgecast.llm.language_model import fit_bucket_weights, score_documents
from surgecast.llm.support import word_blocks
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_tuples,
    split_words,
)


def trigrams(text):
    tokens = [0, 0, *split_words(text), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_scores(text, train_texts, weights):
    ngrams = [
        ngram[-n:] for doc in train_texts for ngram in trigrams(doc) for n in (1, 2, 3)
    ]
    counts = Counter(ngrams)
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in counts) + 1

    def interpolated_probability(ngram):
        prob = 1 / vocab_size
        for n in (1, 2, 3):
            if context_count := context_counts[ngram[-n:-1]]:
                weight = weights[n - 1][context_count.bit_length()]
                prob = weight * counts[ngram[-n:]] / context_count + (1 - weight) * prob
        return prob

    for doc_trigrams in map(trigrams, text):
        unigram_counts = [counts[ngram[-1:]] for ngram in doc_trigrams]
        baseline = sum(
            math.log10((c + 0.1) / (context_counts[()] + 0.1 * vocab_size))
            for c in unigram_counts
        )
        score = sum(
            math.log10(interpolated_probability(ngram)) for ngram in doc_trigrams
        )
        yield len(doc_trigrams), np.count_nonzero(unigram_counts), context_counts[
            ()
        ], baseline, score


def test_scores_match_reference_implementation(spark, monkeypatch):
    learned_weights = []
    original_learn_weights = language_model.learn_weights

    def capture_weights(*args):
        learned_weights.append(original_learn_weights(*args))
        return learned_weights[0]

    monkeypatch.setattr(language_model, "learn_weights", capture_weights)
    monkeypatch.setattr(word_blocks, "LANE_KEYS", 9000)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 9000)
    rows = make_edge_case_rows(n_plain=150)
    result = collect_tuples(
        score_documents(
            make_documents_df(spark, rows), col("doc_id") % 5 != 0, deleted_one_in=4
        )
    )

    train_texts = [
        text for doc_id, text, _ in rows if doc_id is not None and doc_id % 5
    ]
    scores = reference_scores(
        [text for _, text, _ in rows], train_texts, learned_weights[0]
    )
    expected = dict(zip((row[0] for row in rows), scores))
    assert Counter(row[0] for row in result) == Counter(row[0] for row in rows)
    for doc_id, *metrics in result:
        assert metrics == pytest.approx(expected[doc_id], rel=1e-9)


def test_learned_word_order_improves_held_out_score(spark):
    rng = np.random.default_rng(0)
    walks = [np.cumsum(rng.integers(1, 3, 60)) % 40 for _ in range(120)]
    walks.append(rng.permutation(walks[-1]))
    docs = make_documents_df(
        spark, [(n, " ".join(map(str, walk)), "s") for n, walk in enumerate(walks)]
    )
    result = sorted(collect_tuples(score_documents(docs, col("doc_id") < 119)))
    (*_, baseline, ordered_score), (*_, shuffled_score) = result[-2:]
    assert ordered_score > baseline / 2 and shuffled_score < baseline


def test_em_converges_to_maximum_likelihood_weight():
    ratios = np.array([0.0, 0.5, 30.0])
    token_counts = np.array([5000, 2000, 3000])
    grid = np.linspace(0.001, 0.999, 999)
    best_weight = grid[
        (np.log(grid[:, None] * ratios + 1 - grid[:, None]) @ token_counts).argmax()
    ]
    weights = fit_bucket_weights(np.array([3, 3, 3]), ratios, token_counts)
    assert weights[3] == pytest.approx(best_weight, abs=0.002)
    assert weights[0] == 0 and 0 < weights[9] < 1


def test_handles_empty_training_set_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b", None), (2, None, None)])
    assert sorted(collect_tuples(score_documents(docs, lit(False), order=1))) == [
        (1, 3, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]
    assert score_documents(docs.limit(0), lit(True), order=1).isEmpty()
