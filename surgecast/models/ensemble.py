"""Data structures and batch prediction for boosted tree models.

Batches are float32 matrices with one row per feature and one column per example.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

LEAF = -1
# Number of (tree, example) pairs that a forest evaluates at a time.
_ROUTING_BATCH_SIZE = 1 << 14


class Tree(NamedTuple):
    """A regression tree. Every field has one entry per node, and node 0 is the root."""

    split_feature: tuple[int, ...]
    threshold: tuple[float, ...]
    yes_child: tuple[int, ...]
    no_child: tuple[int, ...]
    leaf_value: tuple[float, ...]
    gain: tuple[float, ...]
    cover: tuple[int, ...]

    @property
    def splits(self) -> tuple:
        """The split structure. Trees with equal splits route every example to the same leaf."""
        return self.split_feature, self.threshold, self.yes_child, self.no_child

    @property
    def leaves(self) -> list[int]:
        return [
            node for node, feature in enumerate(self.split_feature) if feature == LEAF
        ]

    def route(self, batch: np.ndarray) -> np.ndarray:
        """Return the leaf each example reaches, as an index into :attr:`leaves`."""
        leaf_indices = {node: np.int16(index) for index, node in enumerate(self.leaves)}

        def traverse(node: int):
            if node in leaf_indices:
                return leaf_indices[node]
            yes = traverse(self.yes_child[node])
            no = traverse(self.no_child[node])
            return no + (batch[self.split_feature[node]] < self.threshold[node]) * (
                yes - no
            )

        return (
            traverse(0)
            if len(leaf_indices) > 1
            else np.zeros(batch.shape[1], dtype=np.int16)
        )

    def predict(self, batch: np.ndarray) -> np.ndarray:
        return np.take(self.leaf_value, self.leaves).take(self.route(batch))


class Forest(NamedTuple):
    """Concatenated trees: ``nodes`` has one array per field, ``ends`` each tree's end offset.

    This layout traverses many trees at once, which suits small batches such as a single series.
    """

    nodes: Tree
    ends: np.ndarray

    def trees(self) -> tuple[Tree, ...]:
        fields = [tuple(field.tolist()) for field in self.nodes]
        bounds = pairwise([0, *self.ends.tolist()])
        return tuple(
            Tree(*[field[start:stop] for field in fields]) for start, stop in bounds
        )

    def predict(self, batch: np.ndarray, base_score: float) -> np.ndarray:
        """Return ``base_score`` plus the leaf value reached in each tree, summed in tree order."""
        nodes, n_examples = self.nodes, batch.shape[1]
        sizes = np.diff(self.ends, prepend=0)
        roots = self.ends - sizes
        is_leaf = nodes.split_feature == LEAF
        # Leaves point to themselves, so finished examples stay in place while others descend.
        children = np.array([nodes.no_child, nodes.yes_child]) + np.repeat(roots, sizes)
        children = np.where(is_leaf, np.arange(len(is_leaf)), children).T.ravel()
        feature_offsets = nodes.split_feature.clip(0).astype(np.intp) * n_examples

        output = np.full(n_examples, base_score, np.float64)
        example_indices = np.arange(n_examples)
        step = 1 + _ROUTING_BATCH_SIZE // (1 + n_examples)
        for start in range(0, len(roots), step):
            node = roots[start : start + step, None]
            while not is_leaf.take(node).all():
                values = batch.take(feature_offsets.take(node) + example_indices)
                node = children.take(
                    node + node + (values < nodes.threshold.take(node))
                )
            for leaf_values in nodes.leaf_value.take(node):
                output += leaf_values
        return output


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive model that predicts ``base_score`` plus the leaf value reached in each tree."""

    features: tuple[str, ...]
    base_score: float
    trees: tuple[Tree, ...] = ()

    def predict(self, batch: np.ndarray) -> np.ndarray:
        """Return predictions for a batch whose rows are in :attr:`features` order."""
        output = np.full(batch.shape[1], self.base_score, dtype=np.float64)
        for tree in self.trees:
            output += tree.predict(batch)
        return output

    def extended(self, trees: Iterable[Tree]) -> "TreeEnsemble":
        return TreeEnsemble(self.features, self.base_score, (*self.trees, *trees))

    def condensed(self) -> "TreeEnsemble":
        """Merge trees with identical splits and cover by summing their leaf values.

        The returned ensemble gives the same predictions and attributions.
        """
        merged: dict[tuple, Tree] = {}
        for tree in self.trees:
            structure = (tree.splits, tree.cover)
            if structure in merged:
                summed = np.add(merged[structure].leaf_value, tree.leaf_value)
                tree = tree._replace(leaf_value=tuple(summed.tolist()))
            merged[structure] = tree
        return TreeEnsemble(self.features, self.base_score, tuple(merged.values()))


def tree_from_fields(fields) -> Tree:
    """Build a tree from a row or mapping of field names to per-node lists."""
    return Tree(*(tuple(fields[name]) for name in Tree._fields))
