"""Document quality classifier trained on preference pairs with the Bradley-Terry model.

Each document has a strength that is linear in its text features, and is preferred to another with
probability ``sigmoid(strength - other strength)``. The weights minimise the logistic loss on the
pairwise feature differences. Strengths only rank documents, so the filtering threshold is set
afterwards at a quantile of the strengths across the whole corpus.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    xxhash64,
)

from surgecast.llm.support.arrays import (
    counts_to_run_indices,
    slices_by_bytes,
    split_words,
    text_bytes,
)
from surgecast.llm.support.columns import temp_column_names, text_or_empty

MAX_EXAMPLES = 20_000
MAX_PAIRS = 100_000
KEEP_THRESHOLD = 0.3
_CHUNK_BYTES = 2 << 20
_PAIR_BATCH_SIZE = 2048
_STRENGTH_STEP = 1 / 256
_MAX_STRENGTH = 128.0

_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_CLASS = np.where(np.arange(256) < 128, len(_BYTE_GROUPS), len(_BYTE_GROUPS) + 1)
for _number, _group in enumerate(_BYTE_GROUPS):
    _BYTE_CLASS[list(_group.encode())] = _number
_WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 13, 21)
N_FEATURES = len(_BYTE_GROUPS) + 2 + len(_WORD_LENGTH_BINS) + 1 + 5


class Ranker(NamedTuple):
    """Linear ranking model: a document's strength is ``(features - centre) @ weights``."""

    centre: np.ndarray
    weights: np.ndarray


def preferences_from_labels(
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_pairs: int = MAX_PAIRS,
    seed: int = 0,
) -> DataFrame:
    """Sample random ``(winner, loser)`` pairs from ``(id, label)`` rows, preferring label 1 to 0.

    At most ``max_examples`` labelled rows, half per class, are sampled by a hash of their id.
    Other labels and nulls are ignored. The result is empty if either class is missing.
    """
    labels = labels.toDF("id", "label").dropna()

    def sample_ids(label: int) -> np.ndarray:
        ids = labels.filter(col("label") == label).select(col("id").cast("long"))
        sampled = ids.orderBy(xxhash64(lit(seed), "id"), "id").limit(max_examples // 2)
        return sampled.toArrow()["id"].to_numpy()

    positive_ids = sample_ids(1)
    negative_ids = sample_ids(0)
    n_pairs = min(len(positive_ids) * len(negative_ids), max_pairs)
    losers = np.random.default_rng(seed).permutation(np.resize(negative_ids, n_pairs))
    pairs = pa.table({"winner": np.resize(positive_ids, n_pairs), "loser": losers})
    return labels.sparkSession.createDataFrame(pairs)


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` ``(winner, loser)`` id pairs, sampled by hash.

    Pairs that reference a missing document are ignored; if none remain, every strength is 0.
    Duplicate ids are resolved by keeping the row with the smallest feature vector.
    """
    pairs = preferences.select(
        *(col(c).cast("long") for c in ("winner", "loser"))
    ).dropna()
    pairs = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    train_ids = pc.unique(
        pa.chunked_array(pairs["winner"].chunks + pairs["loser"].chunks, pa.int64())
    )
    train_ids_df = docs.sparkSession.createDataFrame(pa.table({"id": train_ids}))
    texts = docs.select(
        col(id_col).cast("long").alias("id"), col(text_col).alias("text")
    )

    @arrow_udf("array<double>")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.array(list(text_features(batch)), pa.list_(pa.float64()))

    examples = (
        texts.join(broadcast(train_ids_df), "id", "left_semi")
        .select("id", extract_features(text_or_empty("text")).alias("features"))
        .groupBy("id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, N_FEATURES)
    indices = pa.table(
        {c: pc.index_in(pairs[c], examples["id"]) for c in pairs.column_names}
    )
    return _minimise_loss(
        features, *(c.to_numpy() for c in indices.drop_null().columns), l2_penalty
    )


def with_strength(
    docs: DataFrame,
    ranker: Ranker,
    text_col: str = "text",
    strength_col: str = "strength",
) -> DataFrame:
    """Add or replace the strength column, scoring the full text. Null text is treated as empty."""

    @arrow_udf("double")
    def compute_strength(batch: pa.Array) -> pa.Array:
        strengths = ((text_features(batch) - ranker.centre) * ranker.weights).sum(
            axis=1
        )
        return pa.array(np.clip(strengths, -_MAX_STRENGTH, _MAX_STRENGTH))

    return docs.withColumn(strength_col, compute_strength(text_or_empty(text_col)))


def quantile_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> float:
    """Return the strength at the ``reject_share`` quantile of the ``(id, strength)`` rows.

    If ``reject_share`` is None, choose the quantile with the lowest misclassification cost on the
    ``(id, label)`` rows: ``KEEP_THRESHOLD`` per false positive (bad document kept) and
    ``1 - KEEP_THRESHOLD`` per false negative. Ties go to the threshold in the widest gap, and
    nothing is rejected if no row is labelled 0. All rows are counted in a histogram with a bin
    width of 1/256; rows in the same bin, including ties, fall on the same side of the threshold.
    """
    deduped_labels = (
        labels.toDF("id", "label").groupBy("id").agg(F.max("label").alias("label"))
    )
    histogram = (
        strengths.toDF("id", "strength")
        .join(deduped_labels, "id", "left")
        .groupBy(floor(col("strength") / _STRENGTH_STEP).alias("step"))
        .agg(count("*"), count_if(col("label") == 1), count_if(col("label") == 0))
        .toArrow()
        .sort_by("step")
    )
    bins, *counts = (column.to_numpy() for column in histogram.columns)
    if not len(bins):
        return 0.0
    thresholds = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + bins[1:] + 1) / 2, bins[-1:] + 1]
    )
    cum_total, cum_pos, cum_neg = (np.concatenate([[0], np.cumsum(n)]) for n in counts)
    if reject_share is None:
        costs = ((1 - KEEP_THRESHOLD) * cum_pos - KEEP_THRESHOLD * cum_neg).round(6)
        gaps = np.concatenate([[0], np.diff(bins), [0]])
        reject_share = (
            cum_total[np.lexsort((-gaps, costs))[0]] / cum_total[-1]
            if cum_neg[-1]
            else 0
        )
    return float(
        thresholds[np.abs(cum_total - reject_share * cum_total[-1]).argmin()]
        * _STRENGTH_STEP
    )


def with_prediction(
    strengths: DataFrame, cutoff: float, keep_threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Add ``predicted`` and a ``score`` in [0, 1] that equals ``keep_threshold`` at ``cutoff``."""
    log_odds = (
        col("strength") - cutoff + math.log(keep_threshold / (1 - keep_threshold))
    )
    scored = strengths.withColumn("score", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("predicted", (col("score") >= keep_threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the ``(id, label)`` rows and keep the documents at or above the strength cutoff.

    Predictions depend only on the text, so null and empty texts get the same result, as do
    duplicate rows. Long texts are not truncated. Rows with a null id are scored but not used for
    training. All documents are kept unless both classes occur among them. Empty input gives an
    empty result, and all input columns are returned unchanged, regardless of their names.
    """
    ranker = fit_to_labels(docs, labels, id_col, text_col)
    if not ranker.weights.any():
        return docs
    (strength_col,) = temp_column_names(docs, "strength")
    scored = with_strength(docs, ranker, text_col, strength_col)
    cutoff = quantile_threshold(
        scored.select(id_col, strength_col), labels, reject_share
    )
    return scored.filter(col(strength_col) >= cutoff).drop(strength_col)


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> Ranker:
    """Fit a ranker on pairs sampled from the ``(id, label)`` rows that match a document."""
    matched_labels = labels.toDF("id", "label").join(
        docs.select(id_col).toDF("id"), "id", "left_semi"
    )
    return fit_ranker(
        docs, preferences_from_labels(matched_labels), id_col=id_col, text_col=text_col
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature row per text: character and word-length frequencies, repetition, length."""
    chunks = [_features(texts[rows]) for rows in slices_by_bytes(texts, _CHUNK_BYTES)]
    return np.concatenate([np.empty((0, N_FEATURES)), *chunks])


def _features(texts: pa.Array) -> np.ndarray:
    def count_per_doc(
        doc_idx: np.ndarray, classes: np.ndarray | int, n_classes: int = 1
    ) -> np.ndarray:
        counts = np.bincount(
            doc_idx * n_classes + classes, minlength=len(texts) * n_classes
        )
        return counts.reshape(len(texts), n_classes)

    data, offsets = text_bytes(texts)
    n_bytes = np.diff(offsets)
    char_counts = count_per_doc(
        counts_to_run_indices(n_bytes), _BYTE_CLASS[data], len(_BYTE_GROUPS) + 2
    )

    words = split_words(texts)
    doc_idx = counts_to_run_indices(words.counts)
    radix = len(words.vocabulary) + 1
    length_bins = np.digitize(
        pc.utf8_length(words.vocabulary).to_numpy(), _WORD_LENGTH_BINS
    )
    keys = doc_idx * radix + words.indices
    bigram_starts = np.flatnonzero(doc_idx[1:] == doc_idx[:-1])
    unique_keys, term_freqs = np.unique(keys, return_counts=True)
    max_term_freq = np.ones(len(texts), np.int64)
    np.maximum.at(max_term_freq, unique_keys // radix, term_freqs)
    bigrams = np.sort(keys[bigram_starts] * radix + words.indices[bigram_starts + 1])
    word_counts = [
        count_per_doc(doc_idx, length_bins[words.indices], len(_WORD_LENGTH_BINS) + 1),
        words.counts[:, None] - count_per_doc(unique_keys // radix, 0),
        max_term_freq - 1,
        count_per_doc(
            doc_idx[bigram_starts[keys[bigram_starts] == keys[bigram_starts + 1]]], 0
        ),
        count_per_doc(bigrams[1:][bigrams[1:] == bigrams[:-1]] // radix**2, 0),
    ]
    return np.column_stack(
        [
            np.sqrt(char_counts / np.maximum(n_bytes, 1)[:, None]),
            np.sqrt(
                np.column_stack(word_counts) / np.maximum(words.counts, 1)[:, None]
            ),
            np.log1p(words.counts),
        ]
    )


def _minimise_loss(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
):
    """Minimise the mean pairwise logistic loss plus an L2 penalty using Newton's method."""
    weights = np.zeros(N_FEATURES)
    if not len(winners):
        return Ranker(weights, weights)
    scale = np.maximum(features.std(axis=0), 0.05)
    for _ in range(50):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(N_FEATURES)
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            diffs = (features[winners[batch]] - features[losers[batch]]) / scale
            error_probs = np.exp(-np.logaddexp(0, diffs @ weights))
            gradient -= error_probs @ diffs / len(winners)
            hessian += (
                (diffs.T * (error_probs * (1 - error_probs))) @ diffs / len(winners)
            )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.linalg.norm(step))
        if np.abs(step).max() < 1e-8:
            break
    return Ranker(features.mean(axis=0), weights / scale)
