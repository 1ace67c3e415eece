"""Naive reference implementations of tree scoring and Shapley values, plus random test models."""

from itertools import combinations
from math import comb

import numpy as np

from surgecast.models.ensemble import LEAF, Tree, TreeEnsemble


def expected_tree_output(
    tree: Tree, values, known_features=None, node: int = 0
) -> float:
    """Return the expected tree output given the values of ``known_features`` (default: all)."""
    feature = tree.split_feature[node]
    yes_child = tree.yes_child[node]
    no_child = tree.no_child[node]
    if feature == LEAF:
        return tree.leaf_value[node]
    if known_features is None or feature in known_features:
        below_threshold = values[feature] < tree.threshold[node]
        return expected_tree_output(
            tree, values, known_features, yes_child if below_threshold else no_child
        )
    weighted_outputs = (
        tree.cover[child] * expected_tree_output(tree, values, known_features, child)
        for child in (yes_child, no_child)
    )
    return sum(weighted_outputs) / tree.cover[node]


def expected_model_output(model: TreeEnsemble, values, known_features=None) -> float:
    values = np.float32(values).tolist()
    return model.base_score + sum(
        expected_tree_output(tree, values, known_features) for tree in model.trees
    )


def shapley_values(model: TreeEnsemble, values) -> np.ndarray:
    """Compute exact Shapley values per tree as weighted marginal contributions over all subsets."""
    values = np.float32(values).tolist()
    result = np.zeros(len(model.features))
    for tree in model.trees:
        split_features = set(tree.split_feature) - {LEAF}
        n = len(split_features)
        subsets = (
            frozenset(combo)
            for k in range(n + 1)
            for combo in combinations(split_features, k)
        )
        subset_outputs = {
            subset: expected_tree_output(tree, values, subset) for subset in subsets
        }
        for subset, output in subset_outputs.items():
            for feature in split_features - subset:
                weight = 1 / (n * comb(n - 1, len(subset)))
                result[feature] += weight * (
                    subset_outputs[subset | {feature}] - output
                )
    return result


def random_model(
    seed: int, n_features: int = 5, n_trees: int = 6, depth: int = 4
) -> TreeEnsemble:
    """Generate unbalanced trees that reuse features and thresholds; some are a single leaf."""
    rng = np.random.default_rng(seed)

    def build_subtree(nodes: list, remaining_depth: int) -> int:
        node = len(nodes)
        nodes.append(
            (LEAF, 0.0, LEAF, LEAF, rng.normal(), 0.0, int(rng.integers(1, 50)))
        )
        if remaining_depth and rng.random() < 0.8:
            yes_child = build_subtree(nodes, remaining_depth - 1)
            no_child = build_subtree(nodes, remaining_depth - 1)
            split = int(rng.integers(n_features)), float(rng.integers(-2, 3))
            nodes[node] = (
                *split,
                yes_child,
                no_child,
                0.0,
                1.0,
                nodes[yes_child][-1] + nodes[no_child][-1],
            )
        return node

    trees = []
    for _ in range(n_trees):
        build_subtree(nodes := [], depth)
        trees.append(Tree(*zip(*nodes)))
    return TreeEnsemble(
        tuple(f"x{n}" for n in range(n_features)), 0.5, (*trees, trees[0])
    )
