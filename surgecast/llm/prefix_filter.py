"""Prefix filtering with multiple global orderings, applied to the shingle sets within one task.

Two sets that meet a Jaccard threshold share a prefix token under *any* global ordering. Each
ordering is therefore a filter with no false negatives, and only pairs that pass all of them are
verified. Every ordering starts with the shingles that occur in a single document; these can never
match, so only their count is stored. Ordering 0 sorts the rest by ascending document frequency,
and each additional ordering sorts them by an independent hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from surgecast.llm.support.arrays import splitmix64


class SimilarityConfig(NamedTuple):
    """Jaccard threshold in percent, shingle width in words, and number of global orderings."""

    percent: int = 75
    width: int = 5
    orders: int = 3

    def least_overlap(self, size):
        """Return the minimum shingle overlap a set of this size needs to meet the threshold."""
        return -(-size * self.percent // 100)


class SetRecord(NamedTuple):
    """A shingle set within a task.

    ``is_host`` marks the build (indexed) side and ``is_guest`` the probe side. Records with equal
    ``rank`` are already known to be connected.
    """

    node: int
    rank: int
    is_host: bool
    is_guest: bool
    size: int
    shared: np.ndarray


def permute_shingles(shingles: np.ndarray, order: int) -> np.ndarray:
    """Rehash shingles so that sorting them ascending gives global ordering number ``order``."""
    return splitmix64(shingles.view(np.uint64) + np.uint64(order))


class _PrefixIndex:
    """One inverted index per ordering, mapping each prefix token to a bitset of indexed records."""

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self.members: list[SetRecord] = []
        self.sorted_sets: list[np.ndarray] = []
        self.indexes: list[dict[int, int]] = [{} for _ in range(similarity.orders)]

    def prefixes(self, record: SetRecord) -> list[list[int]]:
        prefix_length = (
            len(record.shared) - self.similarity.least_overlap(record.size) + 1
        )
        permuted = (
            np.sort(permute_shingles(record.shared, n))
            for n in range(1, len(self.indexes))
        )
        return [
            tokens[:prefix_length].tolist() for tokens in (record.shared, *permuted)
        ]

    def add(self, record: SetRecord, prefixes: list[list[int]]) -> int:
        bit = 1 << len(self.members)
        self.members.append(record)
        self.sorted_sets.append(np.sort(record.shared))
        for index, prefix in zip(self.indexes, prefixes):
            for token in prefix:
                index[token] = index.get(token, 0) | bit
        return bit

    def candidates(self, prefixes: list[list[int]]) -> int:
        """Return a bitset of the indexed records that share a prefix token in every ordering."""
        candidate_bits = -1
        for index, prefix in zip(self.indexes, prefixes):
            match_bits = 0
            for token in index.keys() & prefix:
                match_bits |= index[token]
            candidate_bits &= match_bits
        return candidate_bits

    def verify(self, idx: int, size: int, sorted_set: np.ndarray) -> bool:
        merged = np.sort(
            np.concatenate([self.sorted_sets[idx], sorted_set]), kind="stable"
        )
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * overlap >= self.similarity.percent * (
            size + self.members[idx].size - overlap
        )


def all_links(
    members: list[SetRecord], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield every match between a probe record and an earlier indexed record of higher rank."""
    index = _PrefixIndex(similarity)
    for record in members:
        prefixes = index.prefixes(record)
        sorted_set = np.sort(record.shared)
        candidate_bits = index.candidates(prefixes) if record.is_guest else 0
        while candidate_bits:
            idx = _lowest_set_bit(candidate_bits)
            candidate_bits ^= 1 << idx
            if index.members[idx].rank > record.rank and index.verify(
                idx, record.size, sorted_set
            ):
                yield record.node, index.members[idx].node
        if record.is_host:
            index.add(record, prefixes)


def spanning_links(
    members: list[SetRecord], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matches between probe records and earlier indexed records.

    Candidates already in the same component are skipped, so each near duplicate is verified once.
    """
    index = _PrefixIndex(similarity)
    parents = {record.rank: record.rank for record in members}
    component_bits = dict.fromkeys(parents, 0)

    def find_root(rank: int) -> int:
        while parents[rank] != rank:
            parents[rank] = parents[parents[rank]]
            rank = parents[rank]
        return rank

    for record in members:
        prefixes = index.prefixes(record)
        sorted_set = np.sort(record.shared)
        root = find_root(record.rank)
        candidate_bits = index.candidates(prefixes) if record.is_guest else 0
        while candidate_bits := candidate_bits & ~component_bits[root]:
            idx = _lowest_set_bit(candidate_bits)
            candidate_bits ^= 1 << idx
            if index.verify(idx, record.size, sorted_set):
                new_root = parents[root] = find_root(index.members[idx].rank)
                component_bits[new_root] |= component_bits.pop(root)
                root = new_root
                yield record.node, index.members[idx].node
        if record.is_host:
            component_bits[root] |= index.add(record, prefixes)


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
