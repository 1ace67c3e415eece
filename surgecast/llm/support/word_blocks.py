"""Encode a corpus as compact word blocks and compute corpus-wide counts of each block's n-grams.

Naively counting n-grams and joining the counts back to the text takes two shuffles of one row per
word. Instead, each block sends its *distinct* n-gram hashes as packed arrays to buckets that
partition the hash range (the ``lane`` column). Each bucket sums the counts and returns the totals
in input order, so the keys are not shuffled back. An n-gram is sent at most once per block,
regardless of its frequency.

N-grams are identified by 64-bit hashes. With ``n`` distinct n-grams, each has a probability of
about ``n / 2**64`` of colliding with another and sharing its count.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from surgecast.llm.support.arrays import (
    binary_slices,
    concat_ranges,
    counts_to_offsets,
    splitmix64,
    slices_by_bytes,
    split_words,
    text_bytes,
)
from surgecast.llm.support.columns import text_or_empty

BLOCK_BYTES = 7 << 20
LANE_KEYS = 1_500_000
_TASKS_PER_SHUFFLE_PARTITION = 4


class Block(NamedTuple):
    """A block of documents from one ``part``: ids, word counts and concatenated word hashes."""

    part: int
    ids: pa.Array
    counts: np.ndarray
    words: np.ndarray


KeyCounter = Callable[[Block], tuple[np.ndarray, Sequence[np.ndarray]]]


def build_word_blocks(
    docs: DataFrame, id_col: str, text_col: str, part: Column
) -> DataFrame:
    """Return one row per block of whole documents with the same ``part``, a small integer.

    Block assignment depends on input order and batching, so materialize the result before use.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], BLOCK_BYTES):
                parts = batch["part"][row_slice].to_numpy()
                for part_id in np.unique(parts):
                    yield _encode_block(batch[row_slice].filter(parts == part_id))

    input_df = docs.select(
        col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
        part.cast("int").alias("part"),
    )
    schema = (
        "part int, n_words long, ids array<long>, counts array<long>, vocabulary binary, "
        "planes array<binary>"
    )
    return input_df.mapInArrow(encode_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def ngram_keys(word_hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word, using fewer words at the start of a document."""
    positions = concat_ranges(0, counts)
    keys = word_hashes
    for lag in range(1, n):
        keys = splitmix64(keys) + np.where(
            positions >= lag, np.roll(word_hashes, lag), 0
        )
    return keys


def corpus_totals(
    blocks: DataFrame, count_keys: KeyCounter, count_names: Sequence[str]
) -> DataFrame:
    """Sum per-key counts across all blocks and return the totals for each block's keys.

    ``count_keys`` returns a block's distinct keys in ascending order and one count array per name
    in ``count_names``. The result has one row per block and bucket; read it with
    :func:`map_blocks_with_totals` and :func:`get_block_totals`. A large corpus has more buckets
    than a shuffle can have tasks, so each task processes several buckets sequentially.
    """
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = n_words // LANE_KEYS + 1
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_width = np.uint64(-(-(1 << 63) // n_buckets))

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            keys, counts = count_keys(_decode_block(row))
            buckets, sizes = np.unique((keys >> 1) // bucket_width, return_counts=True)
            offsets = counts_to_offsets(sizes)
            yield pa.record_batch(
                {name: pa.repeat(row[name], len(buckets)) for name in ("block", "part")}
                | {
                    "lane": buckets.astype(np.int32),
                    "keys": binary_slices(keys, offsets),
                }
                | {
                    n: binary_slices(c.astype(np.uint32), offsets)
                    for n, c in zip(count_names, counts)
                }
            )

    def aggregate_bucket(partials: pa.Table) -> pa.Table:
        packed_keys, byte_offsets = text_bytes(partials["keys"].combine_chunks())
        key_indices = np.unique(packed_keys.view(np.uint64), return_inverse=True)[1]
        counts = (
            text_bytes(partials[name].combine_chunks())[0].view(np.uint32)
            for name in count_names
        )
        sums = [np.bincount(key_indices, weights) for weights in counts]
        dtype = np.min_scalar_type(int(max(total.max() for total in sums)))
        return pa.table(
            {name: partials[name] for name in ("block", "part", "lane")}
            | {"width": np.full(len(partials), dtype.itemsize)}
            | {"lane_keys": np.full(len(partials), np.count_nonzero(sums[0]))}
            | {
                n: binary_slices(s.astype(dtype)[key_indices], byte_offsets // 8)
                for n, s in zip(count_names, sums)
            }
        )

    id_fields = "block long, part int, lane int"
    count_fields = ", ".join(f"{n} binary" for n in count_names)
    return (
        blocks.mapInArrow(
            emit_partial_counts, f"{id_fields}, keys binary, {count_fields}"
        )
        .repartitionById(
            min(n_buckets, _TASKS_PER_SHUFFLE_PARTITION * n_partitions), "lane"
        )
        .groupBy("lane")
        .applyInArrow(
            aggregate_bucket, f"{id_fields}, width long, lane_keys long, {count_fields}"
        )
    )


def count_distinct_keys(totals: DataFrame) -> int:
    """Count the distinct keys in the corpus whose first count is positive."""
    bucket_counts = totals.select("lane", "lane_keys").distinct()
    return bucket_counts.agg(F.sum("lane_keys")).first()[0] or 0


def map_blocks_with_totals(
    blocks: DataFrame,
    totals: DataFrame,
    func: Callable[[Block, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its matching rows in ``totals``."""

    def decode_and_apply(encoded_block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return func(
            _decode_block(encoded_block.to_struct_array()[0]),
            block_totals.sort_by("lane"),
        )

    cogrouped = blocks.groupBy("block").cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(decode_and_apply, schema)


def get_block_totals(block_totals: pa.Table, count_name: str) -> np.ndarray:
    """Return the corpus-wide totals for one block's keys, in key order."""
    widths = block_totals["width"].to_pylist()
    buffers = block_totals[count_name].to_pylist()
    arrays = [
        np.frombuffer(buffer, f"u{width}") for width, buffer in zip(widths, buffers)
    ]
    return np.concatenate(arrays or [[]], dtype=np.int64, casting="unsafe")


def _encode_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Encode words as frequency ranks, split into byte planes for better compression."""
    words = split_words(docs["text"])
    by_frequency = np.argsort(-np.bincount(words.indices), kind="stable")
    ranks = np.argsort(by_frequency).astype("<u4")[words.indices]
    vocabulary = words.vocabulary.take(by_frequency).cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    planes = ranks.view(np.uint8).reshape(-1, 4).T
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "n_words": [len(ranks)],
            "ids": pa.ListArray.from_arrays([0, len(docs)], docs["id"]),
            "counts": [words.counts],
            "vocabulary": [hashes.tobytes()],
            "planes": [[zstandard.compress(plane.tobytes(), 1) for plane in planes]],
        }
    )


def _decode_block(row: pa.StructScalar) -> Block:
    planes = [
        np.frombuffer(zstandard.decompress(p), np.uint8) for p in row["planes"].as_py()
    ]
    ranks = np.stack(planes, axis=1).ravel().view("<u4")
    word_hashes = np.frombuffer(row["vocabulary"].as_py(), np.uint64)[ranks]
    return Block(
        row["part"].as_py(),
        row["ids"].values,
        row["counts"].values.to_numpy(),
        word_hashes,
    )
