"""Byte-level BPE tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer pre-tokenizes text with a regex and never merges across a space followed
by a non-whitespace character. Splitting at those boundaries yields words whose token ids can be
cached and reused, giving exactly the same result as tokenizing the whole text.
"""

import json
import os
import re
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from surgecast.llm.support.arrays import (
    binary_slices,
    counts_to_offsets,
    text_bytes,
    to_strings,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# About 1.5 million words. Arrow holds them in a quarter of the memory that a dict would take.
MAX_CACHE_BYTES = 64 << 20
_CACHE_SCHEMA = pa.schema([("word", pa.large_binary()), ("ids", pa.large_binary())])
_MAX_CHUNKS = 128
_WORDS_PER_RUN = 128
_SENTENCE_END_PATTERN = re.compile(r"""[.!?]["')]*\Z""")

# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the contents of a tokenizer file for use by :class:`Encoder`.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Python workers
    retain broadcasts between tasks, so the loaded tokenizer and its word cache are reused. The
    tokenizer is loaded only on workers, because a process never reclaims the memory it uses.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_bytes()
    _require_plain_byte_level(json.loads(definition), path)
    return spark.sparkContext.broadcast({"definition": definition})


class Encoder:
    """Encodes texts as token ids within a task, treating special token strings as plain text."""

    def __init__(self, shared: Broadcast):
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._shared = shared.value
        if "tokenizer" not in self._shared:
            self._shared.update(_load_tokenizer(self._shared["definition"]))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        data, offsets = text_bytes(pa.array(to_strings(texts), pa.large_string()))
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = binary_slices(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary.cast(pa.large_binary()))
        packed, word_offsets = text_bytes(encoded.take(words.indices))
        return np.split(
            packed.view("<u4"),
            word_offsets[np.searchsorted(boundaries, offsets[1:-1])] // 4,
        )

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return token positions after a newline or sentence-ending punctuation before a space."""
        shared = self._shared
        ends = np.flatnonzero((shared["ends_line"] | shared["ends_clause"])[ids[:-1]])
        return (
            ends[shared["ends_line"][ids[ends]] | shared["starts_word"][ids[ends + 1]]]
            + 1
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct words, using the cache where possible.

        The cache has no eviction: it keeps the words seen first, which tend to be the most common.
        """
        cache = self._shared["remembered"]
        positions = pc.index_in(cache["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._merge(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(new_ids, pa.large_binary())
        if len(misses) and cache.nbytes < MAX_CACHE_BYTES:
            updated = pa.concat_tables(
                [cache, pa.table([new_words, new_ids], schema=_CACHE_SCHEMA)]
            )
            is_fragmented = updated["word"].num_chunks > _MAX_CHUNKS
            self._shared["remembered"] = (
                updated.combine_chunks() if is_fragmented else updated
            )
        encoded = pa.concat_arrays(
            [*cache["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        return encoded.take(np.argsort(np.concatenate([hits, misses])))

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Apply BPE merges and return the packed token ids of each word.

        Words that start at a safe boundary are concatenated and tokenized in runs. The ids are
        then split back into words by byte length.
        """
        joined = b"".join(words)
        offsets = counts_to_offsets(list(map(len, words)))
        data = np.frombuffer(joined + b" ", np.uint8)
        starts = offsets[:-1]
        continues_run = (data[starts] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE[
            data[starts + 1]
        ]
        continues_run &= np.diff(offsets) > 1
        continues_run[::_WORDS_PER_RUN] = False
        runs = (
            joined[a:b].decode()
            for a, b in pairwise([*starts[~continues_run], len(joined)])
        )

        encode = self._shared["tokenizer"].encode_batch_fast
        ids_per_run = (encode([run], add_special_tokens=False)[0].ids for run in runs)
        ids = np.fromiter(chain.from_iterable(ids_per_run), "<u4")
        id_offsets = 4 * np.searchsorted(
            counts_to_offsets(self._shared["byte_lengths"][ids]), offsets
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(id_offsets.tolist())]


def _load_tokenizer(definition: bytes) -> dict:
    """Load the tokenizer and build its per-token lookup tables and an empty word cache."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    ids = range(tokenizer.get_vocab_size())
    token_texts = [tokenizer.decode([n], skip_special_tokens=False) for n in ids]
    return {
        "tokenizer": tokenizer,
        "byte_lengths": np.array([len(tokenizer.id_to_token(n)) for n in ids]),
        "ends_line": np.array([text.endswith("\n") for text in token_texts]),
        "ends_clause": np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in token_texts]
        ),
        "starts_word": np.array([text.startswith(" ") for text in token_texts]),
        "remembered": _CACHE_SCHEMA.empty_table(),
    }


def _require_plain_byte_level(config: dict, path: str) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    splits_by_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = pre_tokenizer.get("add_prefix_space") or any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    )
    if (
        modifies_text
        or not splits_by_regex
        or not all(token["special"] for token in added_tokens)
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that leaves its text unchanged"
        )
