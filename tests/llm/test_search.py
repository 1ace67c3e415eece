"""Tests that compare dual-tree search with brute-force scoring of all pairs."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import lit

from surgecast.llm.cover_tree import SCALE_RATIO, DualTreeSearch, build_tree
from surgecast.llm.search import quantize, top_inner_products
from tests.llm.corpus import collect_tuples


def make_clustered_vectors(n_points, n_dims=8):
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (25, n_dims))
    return centres[rng.integers(0, 25, n_points)] + rng.integers(
        -9, 9, (n_points, n_dims)
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(map(mul, query, v)), vec_id)
            for vec_id, v in candidates.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(np.arange(2000), make_clustered_vectors(2000))
    points = tree.points.astype(float)
    for start, stop, radius, first_child, n_children in zip(*tree[2:]):
        assert (
            np.linalg.norm(points[start:stop] - points[start], axis=1).max()
            <= radius + 1e-9
        )
        if n_children:
            children = slice(first_child, first_child + n_children)
            centres = points[tree.start[children]]
            i, j = np.triu_indices(n_children, 1)
            distances = np.linalg.norm(centres[i] - centres[j], axis=1)
            assert tree.start[first_child] == start
            assert (
                tree.radius[children].max()
                <= radius / SCALE_RATIO + 1e-9
                < distances.min() + 2e-9
            )


@pytest.mark.parametrize(
    ("points", "most_scored"),
    [
        (make_clustered_vectors(3000), 0.2),
        (np.random.default_rng(2).integers(-128, 129, (900, 40)), 1.0),
        (np.random.default_rng(3).integers(-1, 2, (900, 2)), 1.0),
        (np.random.default_rng(4).integers(2**29, 2**29 + 3, (300, 3)), 1.0),
    ],
    ids=["clustered", "uniform", "full of ties", "beyond doubles"],
)
def test_dual_tree_search_is_exact_and_prunes_clustered_data(points, most_scored):
    ids = np.arange(len(points))
    searcher = DualTreeSearch(build_tree(ids[::5], points[::5]), k=4)
    for block in (slice(0, None, 2), slice(1, None, 2)):
        searcher.search(build_tree(ids[block], points[block]))
    for query_id, top_ids in zip(searcher.queries.ids, searcher.ids):
        ranked = np.lexsort((ids, -(points @ points[query_id])))
        assert top_ids.tolist() == ranked[ranked != query_id][:4].tolist()
    assert searcher.n_scored <= most_scored * len(searcher.ids) * len(points)


def test_search_handles_multiple_blocks_and_edge_case_rows(spark):
    valid_vectors = dict(enumerate(make_clustered_vectors(150).tolist())) | {
        150: [],
        151: [5000],
        153: [1] * 12,
    }
    invalid_rows = [(156, None), (159, [1, None]), (162, [2**40]), (None, [9000] * 8)]
    duplicate_id_rows = [(0, valid_vectors[0]), (151, [9000] * 8)]
    rows = [
        (*row, "extra")
        for row in [*valid_vectors.items(), *invalid_rows, *duplicate_id_rows]
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>, score string"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 3 = 0"), vectors_df, k=3, block_numbers=400
    )
    queries = {
        vec_id: vector for vec_id, vector in valid_vectors.items() if vec_id % 3 == 0
    }
    assert sorted(collect_tuples(result_df)) == list(
        brute_force_top_k(queries, valid_vectors, 3)
    )


def test_search_handles_non_finite_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [float("nan")]),
        (3, [float("-inf"), 0.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = embeddings_df.select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    result_df = top_inner_products(vectors_df, vectors_df, k=5)
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 127 * 256),
        (1, 1, 0, 127 * 256),
    ]
    assert (
        top_inner_products(vectors_df, vectors_df.filter(lit(False)), k=5).collect()
        == []
    )
