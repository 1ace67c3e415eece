"""Document scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability interpolates each order's maximum-likelihood estimate with the smoothed
estimate of the next lower order, down to a uniform distribution::

    P[n] = weight[n][bucket] * count / context + (1 - weight[n][bucket]) * P[n - 1]

Contexts are bucketed by the log2 of their count. To learn the weights, a subset of the training
documents is held out from the counts, and expectation-maximisation (EM) fits each order's weights
to maximise the held-out likelihood. Scoring then uses the counts of all training documents.
N-grams are never pruned, and their counts are never collected to the driver.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from surgecast.llm.support.arrays import counts_to_offsets
from surgecast.llm.support.columns import literal_array
from surgecast.llm.support.word_blocks import (
    Block,
    corpus_totals,
    count_distinct_keys,
    ngram_keys,
    map_blocks_with_totals,
    get_block_totals,
    build_word_blocks,
)
from surgecast.sources.scratch import materialize, scratch_tables

N_BUCKETS = 64
_SCORED_ONLY, _RETAINED, _DELETED = range(3)
_END_TOKEN = np.uint64(0x9E3779B97F4A7C15)
_BINS_PER_OCTAVE = 16
_EM_STEPS = 200


def score_documents(
    docs: DataFrame,
    is_train: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    additive: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_train`` is true, then score every row.

    Text is tokenized into words, with A-Z lowercased, followed by an end token. One in every
    ``deleted_one_in`` training documents, selected by id hash, is held out to learn the weights.
    The result contains the id column and:

    - ``score``: the text's log10 probability under the model;
    - ``base_score``: the same under a unigram model with pseudocount ``additive``;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (corpus total).

    Null or empty text consists of the end token only, and long text is never truncated. A null
    ``is_train`` is treated as false; with no training data, both scores are 0. Duplicate rows and
    rows with a null id are each counted and scored. Empty input gives an empty result. Other input
    columns are ignored, regardless of their names.
    """
    in_holdout = pmod(xxhash64(id_col), lit(deleted_one_in)) == 0
    split = (
        when(is_train & in_holdout, _DELETED)
        .when(is_train, _RETAINED)
        .otherwise(_SCORED_ONLY)
    )
    with scratch_tables(docs.sparkSession, "language-model") as checkpoint:
        blocks = checkpoint(build_word_blocks(docs, id_col, text_col, split))
        totals_by_order = [
            checkpoint(
                corpus_totals(
                    blocks, partial(_count_ngrams, n=n), ("training", "retained")
                )
            ).withColumn("n", lit(n))
            for n in range(1, order + 1)
        ]
        totals = reduce(DataFrame.unionByName, totals_by_order)
        vocab_size = count_distinct_keys(totals_by_order[0]) + 1
        train_size, retained_size = _corpus_sizes(blocks)

        is_held_out = col("part") == _DELETED
        events = map_blocks_with_totals(
            blocks.filter(is_held_out),
            totals.filter(is_held_out).drop("training"),
            partial(_held_out_events, order=order, size=retained_size),
            ", ".join(f"count{n} long, context{n} long" for n in range(1, order + 1)),
        )
        weights = learn_weights(checkpoint(events), order, 1 / vocab_size)

        scores = map_blocks_with_totals(
            blocks,
            totals.drop("retained"),
            partial(
                _score,
                weights=weights,
                size=train_size,
                outcomes=vocab_size,
                additive=additive,
            ),
            "id long, n_tokens long, n_known long, train_tokens long, base_score double, "
            "score double",
        )
        return materialize(
            scores.withColumnRenamed("id", id_col), "language-model-scores"
        )


def learn_weights(events: DataFrame, order: int, uniform: float) -> np.ndarray:
    """Fit a weight per order and bucket from the n-gram and context counts of held-out tokens.

    A token affects the fit only through the ratio of its current-order and lower-order estimates,
    so one pass per order aggregates all tokens into a fine-grained histogram of that ratio. The
    histogram's size is independent of the corpus size.
    """
    weights, lower_order_prob = [], lit(uniform)
    for n in range(1, order + 1):
        context_count = col(f"context{n}")
        bucket = when(context_count > 0, length(F.bin(context_count))).otherwise(0)
        mle_prob = col(f"count{n}") / greatest(context_count, lit(1))
        histogram = (
            events.select(
                bucket.alias("bucket"), (mle_prob / lower_order_prob).alias("ratio")
            )
            .filter("bucket > 0")
            .groupBy("bucket", floor(log2("ratio") * _BINS_PER_OCTAVE))
            .agg(avg("ratio").alias("mean_ratio"), count("*").alias("tokens"))
            .toArrow()
        )
        columns = (
            histogram[name].to_numpy() for name in ("bucket", "mean_ratio", "tokens")
        )
        weights.append(fit_bucket_weights(*columns))
        weight = get(literal_array(weights[-1].tolist(), "double"), bucket)
        lower_order_prob = weight * mle_prob + (1 - weight) * lower_order_prob
    return np.array(weights)


def fit_bucket_weights(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit one interpolation weight per bucket with EM. Bucket 0 (unseen contexts) gets weight 0.

    Each bucket is smoothed with one pseudo-observation at the global average, which keeps the
    weights of sparse and empty buckets stable and below 1.
    """
    weights = np.full(N_BUCKETS, 0.5)
    sizes = np.bincount(buckets, counts, N_BUCKETS)
    for _ in range(_EM_STEPS):
        weighted = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets, counts * weighted / (weighted + 1 - weights[buckets]), N_BUCKETS
        )
        weights = (
            expected_counts + (expected_counts.sum() + 0.5) / (sizes.sum() + 1)
        ) / (sizes + 1)
    weights[0] = 0
    return weights


def _corpus_sizes(blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(n_docs, n_tokens)`` for the full training set and for its retained split."""
    sizes = np.zeros((3, 2), np.int64)
    split_totals = blocks.groupBy("part").agg(F.sum(F.size("ids")), F.sum("n_words"))
    for split, n_docs, n_words in split_totals.collect():
        sizes[split] = n_docs, n_docs + n_words
    return sizes[_RETAINED] + sizes[_DELETED], sizes[_RETAINED]


def _token_keys(block: Block, n: int) -> np.ndarray:
    tokens = np.insert(block.words, np.cumsum(block.counts), _END_TOKEN)
    return ngram_keys(tokens, block.counts + 1, n)


def _count_ngrams(block: Block, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, counts = np.unique(_token_keys(block, n), return_counts=True)
    return keys, [
        counts * (block.part != _SCORED_ONLY),
        counts * (block.part == _RETAINED),
    ]


def _ngram_and_context_counts(
    block: Block, answers: pa.Table, count_col: str, order: int, size: np.ndarray
):
    """Yield the per-token n-gram counts and context counts for each order.

    A context is the (n-1)-gram ending at the previous token, so it needs no separate count.
    """
    n_docs, n_tokens = size
    offsets = counts_to_offsets(block.counts + 1)
    context_counts = np.full(offsets[-1], n_tokens)
    for n in range(1, order + 1):
        key_indices = np.unique(_token_keys(block, n), return_inverse=True)[1]
        counts = get_block_totals(answers.filter(pc.equal(answers["n"], n)), count_col)[
            key_indices
        ]
        yield counts, context_counts
        context_counts = np.roll(counts, 1)
        context_counts[offsets[:-1]] = n_docs


def _held_out_events(
    block: Block, answers: pa.Table, order: int, size: np.ndarray
) -> pa.Table:
    columns = {}
    for n, counts in enumerate(
        _ngram_and_context_counts(block, answers, "retained", order, size), 1
    ):
        columns[f"count{n}"], columns[f"context{n}"] = counts
    return pa.table(columns)


def _score(
    block: Block,
    answers: pa.Table,
    weights: np.ndarray,
    size: np.ndarray,
    outcomes: int,
    additive: float,
) -> pa.Table:
    counts_by_order = list(
        _ngram_and_context_counts(block, answers, "training", len(weights), size)
    )
    probs = 1 / outcomes
    for bucket_weights, (counts, context_counts) in zip(weights, counts_by_order):
        weight = bucket_weights[np.frexp(context_counts)[1]]
        probs = weight * counts / np.maximum(context_counts, 1) + (1 - weight) * probs

    unigram_counts = counts_by_order[0][0]
    n_tokens = size[1]
    base_probs = (unigram_counts + additive) / (n_tokens + additive * outcomes)
    doc_starts = counts_to_offsets(block.counts + 1)[:-1]
    return pa.table(
        {
            "id": block.ids,
            "n_tokens": block.counts + 1,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), n_tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
        }
    )
