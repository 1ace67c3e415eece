"""Cover trees over integer vectors, with dual-tree maximum inner product search (MIPS)."""

import io
from typing import NamedTuple

import numpy as np

from surgecast.llm.support.arrays import concat_ranges

LEAF_SIZE = 32
SCALE_RATIO = 1.3
NO_SCORE = -np.iinfo(np.int64).max
_MAX_EXACT_DOUBLE = 2.0**52


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays.

    Node ``n`` covers ``points[start[n]:stop[n]]``. The first of these points is its centre, and all
    lie within ``radius[n]`` of it. Children are stored contiguously, and the first child shares its
    parent's centre. Child centres are separated by more than the next smaller scale, and every
    point in the node is within that scale of a child centre.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    """Build a cover tree top-down. Requires at least one point."""
    order = np.arange(len(ids))
    spans = [(0, len(ids))]
    nodes = []
    for start, stop in spans:
        offsets = (points[order[start:stop]] - points[order[start]]).astype(float)
        sq_dists = np.einsum("ij,ij->i", offsets, offsets)
        first_child = len(spans)
        if stop - start > LEAF_SIZE and sq_dists.any():
            nearest, centres = _greedy_net(
                offsets, sq_dists, sq_dists.max() / SCALE_RATIO**2
            )
            is_non_centre = ~np.isin(np.arange(stop - start), centres)
            order[start:stop] = order[start:stop][np.lexsort((is_non_centre, nearest))]
            ends = start + np.cumsum(np.bincount(nearest))
            spans += zip([start, *ends[:-1]], ends)
        nodes.append(
            (
                start,
                stop,
                np.sqrt(sq_dists.max()),
                first_child,
                len(spans) - first_child,
            )
        )
    min_dtype = np.min_scalar_type(-int(np.abs(points).max(initial=0)) - 1)
    return CoverTree(
        ids[order], points[order].astype(min_dtype), *map(np.array, zip(*nodes))
    )


def tree_to_bytes(tree: CoverTree) -> bytes:
    """Serialize a tree to NumPy's ``.npz`` format."""
    archive = io.BytesIO()
    np.savez(archive, **tree._asdict())
    return archive.getvalue()


def tree_from_bytes(serialized: bytes) -> CoverTree:
    """Deserialize a tree written by :func:`tree_to_bytes`."""
    return CoverTree(**np.load(io.BytesIO(serialized)))


class DualTreeSearch:
    """Tracks the running top-``k`` ``scores`` and ``ids`` for each point in a query tree.

    Results accumulate across data trees, so later trees are pruned more aggressively. A query never
    matches its own id, and ties are broken by the smaller id.
    """

    def __init__(self, queries: CoverTree, k: int):
        self.queries = queries._replace(points=queries.points.astype(float))
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_scored = 0
        self._lengths = np.linalg.norm(self.queries.points, axis=1)

    def search(self, data: CoverTree) -> None:
        """Traverse the query and data trees, scoring each data node's centre when it is reached."""
        queries = self.queries
        data = data._replace(
            points=_pad_or_truncate(data.points, queries.points.shape[1])
        )
        norms = np.linalg.norm(data.points, axis=1)
        exact_dtype = (
            float if norms.max() * self._lengths.max() < _MAX_EXACT_DOUBLE else np.int64
        )

        self._score(slice(None), data, np.array([0]), exact_dtype)
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            rows = slice(queries.start[query_node], queries.stop[query_node])
            n_children = queries.n_children[query_node]
            while len(nodes):
                bounds = self._bounds(query_node, data, nodes, norms)
                by_bound = np.argsort(-bounds)
                nodes = nodes[by_bound[bounds[by_bound] >= self.scores[rows, -1].min()]]
                # Descend on the side with the larger radius. Among data nodes, expand the half
                # with the highest bounds first.
                is_wider = data.radius[nodes] >= queries.radius[query_node]
                expandable = np.flatnonzero(is_wider | (not n_children))
                if not len(expandable):
                    break
                to_expand = expandable[: max(len(expandable) // 2, 8)]
                point_indices, children = _expand_nodes(data, nodes[to_expand])
                self._score(rows, data, point_indices, exact_dtype)
                nodes = np.concatenate([np.delete(nodes, to_expand), children])
            if len(nodes):
                stack += (
                    (queries.first_child[query_node] + n, nodes)
                    for n in range(n_children)
                )

    def _bounds(
        self, query_node: int, data: CoverTree, nodes: np.ndarray, norms: np.ndarray
    ):
        """Return the query node's score upper bound per data node, with a rounding tolerance."""
        centre = self.queries.start[query_node]
        radius = self.queries.radius[query_node]
        centres = data.start[nodes]
        radii = data.radius[nodes]
        query_norm = self._lengths[centre]
        margin = radius * norms[centres] + radii * (query_norm + radius)
        tolerance = 1e-9 * (margin + query_norm * norms[centres])
        return data.points[centres] @ self.queries.points[centre] + margin + tolerance

    def _score(
        self, rows: slice, data: CoverTree, indices: np.ndarray, dtype: type
    ) -> None:
        top_scores = self.scores[rows]
        top_ids = self.ids[rows]
        ids = data.ids[indices]
        products = (
            self.queries.points[rows].astype(dtype)
            @ data.points[indices].astype(dtype).T
        )
        scores = products.astype(np.int64)
        self.n_scored += scores.size
        row, col = np.nonzero(
            (scores >= top_scores[:, -1:]) & (self.queries.ids[rows, None] != ids)
        )
        if not len(row):
            return
        query_rows = np.concatenate([np.indices(top_scores.shape)[0].ravel(), row])
        candidate_scores = np.concatenate([top_scores.ravel(), scores[row, col]])
        candidate_ids = np.concatenate([top_ids.ravel(), ids[col]])
        ranked = np.lexsort((candidate_ids, -candidate_scores, query_rows))
        row_starts = np.searchsorted(query_rows[ranked], np.arange(len(top_scores)))
        top_k = ranked[row_starts[:, None] + np.arange(top_scores.shape[1])]
        top_scores[:], top_ids[:] = candidate_scores[top_k], candidate_ids[top_k]


def _greedy_net(points: np.ndarray, sq_norms: np.ndarray, sq_scale: float):
    """Select centres by farthest-point sampling until every point is within the scale of one."""
    min_sq_dists = sq_norms.copy()
    nearest = np.zeros(len(points), np.intp)
    centres = [0]
    while min_sq_dists[farthest := min_sq_dists.argmax()] > sq_scale:
        sq_dists = sq_norms - 2 * (points @ points[farthest]) + sq_norms[farthest]
        nearest[sq_dists < min_sq_dists] = len(centres)
        np.minimum(min_sq_dists, sq_dists, out=min_sq_dists)
        centres.append(farthest)
    return nearest, centres


def _expand_nodes(tree: CoverTree, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of newly reached points and the child nodes with more than one point."""
    leaves = nodes[tree.n_children[nodes] == 0]
    inner = nodes[tree.n_children[nodes] > 0]
    leaf_points = concat_ranges(
        tree.start[leaves] + 1, tree.stop[leaves] - tree.start[leaves] - 1
    )
    other_children = concat_ranges(
        tree.first_child[inner] + 1, tree.n_children[inner] - 1
    )
    children = np.concatenate([tree.first_child[inner], other_children])
    has_multiple_points = tree.stop[children] - tree.start[children] > 1
    return (
        np.concatenate([leaf_points, tree.start[other_children]]),
        children[has_multiple_points],
    )


def _pad_or_truncate(points: np.ndarray, width: int) -> np.ndarray:
    padding = max(width - points.shape[1], 0)
    return np.pad(points[:, :width].astype(float), ((0, 0), (0, padding)))
