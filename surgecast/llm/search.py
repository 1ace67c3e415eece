"""Exact top-k inner product search, using cover trees over both the queries and the data.

Queries and data are each hash-partitioned into blocks of bounded size, and every block is indexed
once. Each task holds one query tree and streams through one bucket (``lane``) of data trees. It
prunes node pairs whose covering radii show that no score can beat the query node's worst kth score
(:mod:`surgecast.llm.cover_tree`). Each task emits at most ``k`` rows per query.

Pruning depends on the data: it removes most of the work for clustered vectors, and almost none for
vectors spread uniformly over many dimensions. The result is exact either way.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from surgecast.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    build_tree,
    tree_from_bytes,
    tree_to_bytes,
)
from surgecast.llm.support.arrays import concat_ranges, counts_to_run_indices

VALUES_PER_BLOCK = 1 << 19
MAX_TREES_PER_LANE = 64
_MAX_SQUARED_LENGTH = 2.0**62


def quantize(vector: str | Column, scale: float) -> Column:
    """Quantize each component as ``floor(scale * x)``. Return null if any is null or non-finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(
        doubles, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_numbers: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` rows of ``data`` as ``query_id``, ``rank``, id and ``score``.

    Vectors are integer arrays. A query never matches its own id, ties go to the smaller id, and all
    candidates are returned if there are fewer than ``k``. ``block_numbers`` is the number of vector
    components per tree and does not affect the result.

    Rows with a null id, vector or component are dropped, as are vectors with a norm above 2**31,
    whose scores could overflow 64 bits. Vectors with fewer dimensions, including empty ones, are
    zero-padded. Duplicate ids are resolved by keeping the lexicographically smallest vector. The
    result is empty if either input is. Other input columns are ignored, regardless of their names.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_trees, n_groups = _build_index(queries, id_col, vector_col, block_numbers)
    data_trees, n_trees = _build_index(data, id_col, vector_col, block_numbers)
    cores_per_group = data.sparkSession.sparkContext.defaultParallelism // n_groups
    n_lanes = min(n_trees, max(cores_per_group, n_trees // MAX_TREES_PER_LANE + 1))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = None
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if row["is_query"].as_py():
                searcher = DualTreeSearch(tree_from_bytes(row["tree"].as_py()), k)
            elif searcher:
                searcher.search(tree_from_bytes(row["tree"].as_py()))
        if searcher:
            has_score = searcher.scores != NO_SCORE
            query_ids = np.repeat(searcher.queries.ids, has_score.sum(axis=1))
            columns = [query_ids, searcher.ids[has_score], searcher.scores[has_score]]
            yield pa.record_batch(columns, ["query_id", "id", "score"])

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    query_side = query_trees.select("block", explode_range(n_lanes), lit(True), "tree")
    data_side = data_trees.select(
        explode_range(n_groups), col("block") % n_lanes, lit(False), "tree"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        query_side.union(data_side)
        .toDF("group", "lane", "is_query", "tree")
        .repartitionById(
            n_groups * n_lanes, (col("group") * n_lanes + col("lane")).cast("int")
        )
        .sortWithinPartitions(desc("is_query"))
        .mapInArrow(search_partition, "query_id long, id long, score long")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id_col), "score")
    )


def _build_index(df: DataFrame, id_col: str, vector_col: str, block_numbers: int):
    """Build one cover tree per block of valid rows. Return the trees and the block count."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    ).dropna()
    n_blocks = (
        vectors.agg(F.sum(size("vector") + 1)).first()[0] or 0
    ) // block_numbers + 1
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    blocks = (
        vectors.filter(squared_norm <= _MAX_SQUARED_LENGTH)
        .withColumn("block", pmod(xxhash64("id"), lit(n_blocks)).cast("int"))
        .repartitionById(n_blocks, "block")
    )
    return (
        blocks.groupBy("block").applyInArrow(
            _build_block_tree, "block int, tree binary"
        ),
        n_blocks,
    )


def _build_block_tree(block: pa.Table) -> pa.Table:
    ids = block["id"].to_numpy()
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    points = np.zeros((len(ids), max(lengths.max(), 1)), np.int64)
    points[counts_to_run_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        block["vector"]
    )
    order = np.lexsort((*points.T[::-1], ids))
    unique_idx = order[np.unique(ids[order], return_index=True)[1]]
    tree = tree_to_bytes(build_tree(ids[unique_idx], points[unique_idx]))
    return pa.table({"block": block["block"][:1], "tree": [tree]})
