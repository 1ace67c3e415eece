"""Pack documents into training sequences with dynamic programming, preserving their order.

The documents' token ids are concatenated into one stream and cut into windows of at most
``max_tokens``. A cut between documents is free, a cut between sentences has a penalty, and a cut
inside a sentence has a higher one. The cuts minimise padding plus penalties. Padding is linear in a
window's length, so the best start for a window is a sliding-window minimum, which a monotonic queue
provides in constant time.

The stream is range-partitioned by its sort key, one range per task, and each partition is split
into blocks of a few million tokens. Each block is solved exactly, so the only overhead of splitting
is the last window of each block.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    rpad,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from surgecast.llm.support.arrays import (
    binary_slices,
    concat_ranges,
    counts_to_offsets,
    release_freed_memory,
    slices_by_bytes,
)
from surgecast.llm.support.columns import (
    binary_search_floor,
    literal_array,
    text_or_empty,
    bind_once,
)
from surgecast.llm.support.histogram import (
    balanced_ranges,
    target_range_bytes,
    range_index,
)
from surgecast.llm.tokenizing import Encoder, broadcast_tokenizer

BLOCK_TOKENS = 4_000_000
_ENCODE_CHUNK_BYTES = 4 << 20
_SEQUENCE_BITS = 32
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d{3})\."
_PIECES_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WindowConfig(NamedTuple):
    """The sequence length and the penalties for cutting a document, measured in padding tokens.

    A sentence longer than ``stride`` tokens may also be cut every ``stride`` tokens.
    """

    max_tokens: int = 2048
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 128
    stride: int = 64


def pack_documents(
    docs: DataFrame,
    order: Column,
    eos_id: int,
    config: WindowConfig = WindowConfig(),
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and pack them sorted by the integer ``order``.

    The result has one row per document piece: the document id, ``start`` within the document,
    ``length``, ``ids`` (little-endian uint32), the document's ``doc_tokens``, ``sequence_id`` and
    the ``offset`` in that sequence, where pieces are contiguous. Sequence ids increase with
    ``order`` but are not consecutive. They depend only on the rows, not on their partitioning.

    A null or empty text yields only ``eos_id``, and a very long text spans as many sequences as it
    needs. A null order is treated as 0, and ties are broken by id and then by a hash of the text;
    keys too large for one task are first salted across several by a hash of both. Duplicate rows
    and rows with a null id are each packed. Empty input gives an empty result. Other input columns
    are ignored, whatever their names.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_freed_memory()
        encoder = Encoder(tokenizer_broadcast)
        n_sequences = 0
        for block in _group_into_blocks(_encode_documents(batches, encoder)):
            release_freed_memory()
            pieces = _pack_block(block, encoder, eos_id, config, n_sequences)
            n_sequences = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    keyed_docs = docs.select(
        coalesce(order.cast("long"), lit(0)).alias("key"),
        col(id_col).cast("long").alias("id"),
        text_or_empty(text_col).alias("text"),
    )
    first_sequence_id = shiftleft(spark_partition_id().cast("long"), _SEQUENCE_BITS)
    return (
        keyed_docs.repartitionById(*_assign_tasks(keyed_docs))
        .sortWithinPartitions("key", "id", xxhash64("text"))
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
        .withColumn("sequence_id", first_sequence_id + col("sequence_id"))
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``n_tokens`` and ``ids``.

    Sequences are padded to ``max_tokens`` unless their length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    n_tokens = F.sum("length")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(max_tokens).cast("int")
    )
    padded = rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        n_tokens.alias("n_tokens"), padded.alias("ids")
    )


def stored_order(docs: DataFrame, fallback: Column) -> Column:
    """Return each Parquet row's index in Spark's write order, or ``fallback`` for other rows.

    Spark does not preserve that order when it assigns files to tasks. The index is continuous
    across files, so it does not depend on the file boundaries chosen by a sort's sampling.
    Computing it collects one row per file to the driver.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata.row_index)
    except AnalysisException:
        return fallback
    name_parts = (
        regexp_extract(metadata.file_name, _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    task_id, file_index = (part.try_cast("long") for part in name_parts)
    file_key = task_id * 1000 + file_index
    rows = docs.select(
        file_key.alias("place"), metadata.row_index.alias("row")
    ).dropna()
    files = (
        rows.groupBy("place")
        .agg((F.max("row") + 1).alias("rows"))
        .toArrow()
        .sort_by("place")
    )
    offsets = literal_array(
        counts_to_offsets(files["rows"].to_pylist()).tolist(), "long"
    )
    file_offset = bind_once(
        file_key,
        lambda key: get(offsets, binary_search_floor(key, files["place"].to_pylist())),
    )
    return when(file_key.isNotNull(), file_offset + metadata.row_index).otherwise(
        fallback
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_tokens: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of the ascending ``positions``.

    A window's cost is its padding plus the penalty at its end position. Ties go to the latest
    start, which fills earlier windows first.
    """
    starts = deque([(positions[0], positions[0], 0)])
    backpointers = [0] * len(positions)
    for i in range(1, len(positions)):
        while starts[0][1] < positions[i] - max_tokens:
            starts.popleft()
        # Score each start as its cost plus its position, so that the window's end cancels out.
        score, _, backpointers[i] = starts[0]
        score += max_tokens + penalties[i]
        while starts and starts[-1][0] >= score:
            starts.pop()
        starts.append((score, positions[i], i))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    return [positions[i] for i in reversed(path)]


def _assign_tasks(keyed_docs: DataFrame) -> tuple[int, Column]:
    """Return the task count and each row's task id: one per key range, several for a hot key."""
    ranges = balanced_ranges(keyed_docs, col("key"), octet_length("text") + 1)
    target_bytes = target_range_bytes(ranges)
    task_counts = [min(-(-r.size // target_bytes), r.rows) for r in ranges] or [1]

    def get_task_id(range_id: Column) -> Column:
        first_task = get(
            literal_array(counts_to_offsets(task_counts).tolist(), "int"), range_id
        )
        salt = pmod(
            xxhash64("id", "text"), get(literal_array(task_counts, "int"), range_id)
        )
        return first_task + salt.cast("int")

    return sum(task_counts), bind_once(range_index(col("key"), ranges), get_task_id)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple]:
    for batch in batches:
        for rows in slices_by_bytes(batch["text"], _ENCODE_CHUNK_BYTES):
            yield from zip(
                batch["id"][rows].to_pylist(), encoder.encode(batch["text"][rows])
            )


def _group_into_blocks(documents: Iterable[tuple]) -> Iterator[list[tuple]]:
    block, n_tokens = [], 0
    for document in documents:
        block.append(document)
        n_tokens += len(document[1]) + 1
        if n_tokens >= BLOCK_TOKENS:
            yield block
            block, n_tokens = [], 0
    if block:
        yield block


def _pack_block(
    block: list[tuple],
    encoder: Encoder,
    eos_id: int,
    config: WindowConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    doc_ids, encoded_docs = zip(*block)
    eos = np.array([eos_id], "<u4")
    token_ids = np.concatenate(
        [part for tokens in encoded_docs for part in (tokens, eos)]
    )
    doc_bounds = counts_to_offsets([len(tokens) + 1 for tokens in encoded_docs])
    positions, penalties = _candidate_cuts(
        doc_bounds, encoder.sentence_starts(token_ids), config
    )
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.max_tokens)
    )

    piece_bounds = np.union1d(doc_bounds, cuts)
    doc_index = np.searchsorted(doc_bounds, piece_bounds[:-1], side="right") - 1
    sequence_index = np.searchsorted(cuts, piece_bounds[:-1], side="right") - 1
    return pa.record_batch(
        {
            "id": pa.array(doc_ids, pa.int64()).take(doc_index),
            "start": piece_bounds[:-1] - doc_bounds[doc_index],
            "length": np.diff(piece_bounds),
            "ids": binary_slices(token_ids, piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_index],
            "sequence_id": first_sequence_id + sequence_index,
            "offset": piece_bounds[:-1] - cuts[sequence_index],
        }
    )


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_starts: np.ndarray, config: WindowConfig
):
    """Return all positions where a window may end, and the penalty for cutting at each."""
    stride = min(config.stride, config.max_tokens)
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_starts], penalties[doc_bounds] = config.sentence_penalty, 0
    boundaries = np.flatnonzero(penalties >= 0)
    n_inner_cuts = (np.diff(boundaries) - 1) // stride
    inner_cuts = np.repeat(boundaries[:-1], n_inner_cuts) + stride * concat_ranges(
        1, n_inner_cuts
    )
    penalties[inner_cuts] = config.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]
