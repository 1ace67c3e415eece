"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Dictionary-encoded words: the word count per text and a flat array of vocabulary indices."""

    counts: np.ndarray
    indices: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    doc_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    counts = np.bincount(doc_idx, minlength=len(texts))
    return Words(counts, words.indices.to_numpy(), words.dictionary)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping null to the empty string and invalid UTF-8 to U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in raw]


def slices_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive slices that each cover at most ``max_bytes`` bytes plus one text."""
    starts = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*boundaries.tolist(), len(texts)])
    )


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, since neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def counts_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes of ``values`` between consecutive offsets as an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)
