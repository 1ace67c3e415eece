"""Exact Jaccard self-join on word shingles, using prefix filters under multiple global orderings.

1. Compute each shingle's document frequency across the corpus. Prune documents with too many unique
   shingles to match anything, and deduplicate identical sets.
2. Partition the sets into bounded-size tasks, where :mod:`surgecast.llm.prefix_filter` intersects
   the filters of all orderings and verifies the remaining candidates. The first pass compares sets
   with the same first shingle under a hashed ordering, which links most near-duplicates in linear
   time.
3. In the second pass, each set probes every cell (bucket of sets) where a prefix token could still
   link it to another component. Candidates are never capped, so no cross-component link is missed.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from surgecast.llm.prefix_filter import (
    SetRecord,
    SimilarityConfig,
    all_links,
    permute_shingles,
    spanning_links,
)
from surgecast.llm.support.arrays import counts_to_offsets
from surgecast.llm.support.columns import temp_column_names, repartition_for_skew_join
from surgecast.llm.support.components import connected_components
from surgecast.llm.support.word_blocks import (
    Block,
    corpus_totals,
    ngram_keys,
    map_blocks_with_totals,
    get_block_totals,
    build_word_blocks,
)
from surgecast.sources.scratch import materialize, scratch_tables

CELL_SHINGLES = 250_000
NEAR_DUPLICATE = SimilarityConfig()

_PROFILE_ARROW_SCHEMA = pa.schema(
    [
        ("node", pa.int64()),
        ("size", pa.int64()),
        ("signature", pa.binary()),
        ("rarity", pa.float64()),
        ("families", pa.list_(pa.int64())),
        ("shared", pa.list_(pa.int64())),
    ]
)
_PROFILE_SPARK_SCHEMA = (
    "node long, size long, signature binary, rarity double, families array<long>, "
    "shared array<long>"
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than the shingle width
    forms one shingle, null or empty text has none and matches nothing, and long text is never
    truncated. The threshold is inclusive. Rows with the same id form one node with all their links,
    and rows with a null id match nothing and get a null component. Empty input gives an empty
    result. Other input columns are ignored, regardless of their names. ``cell_shingles`` controls
    task size and does not affect the result.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as checkpoint:
        profiles = _build_profiles(docs, id_col, text_col, similarity, checkpoint)
        sets = checkpoint(_deduplicate_sets(profiles))
        find_links = partial(
            _join_within_cells,
            sets,
            find=partial(spanning_links, similarity=similarity),
        )

        memberships = checkpoint(_assign_families(sets, cell_shingles))
        initial_parents = connected_components(
            find_links(_family_join_tasks(memberships)), checkpoint
        )
        home_cells = checkpoint(
            _assign_home_cells(memberships, _component_ranks(sets, initial_parents))
        )
        probes = checkpoint(_find_probe_cells(sets, home_cells, similarity))
        probe_links = find_links(_probe_join_tasks(home_cells, probes, cell_shingles))
        parents = connected_components(initial_parents.union(probe_links), checkpoint)

        components = sets.join(parents, "node", "left").select(
            "signature", coalesce("parent", "node").alias("component_id")
        )
        candidates = profiles.join(components, "signature").select(
            "node", "size", "component_id"
        )
        singletons = profiles.filter("signature IS NULL").select("node", "size", "node")
        groups = candidates.union(singletons).toDF(id_col, "n_shingles", "component_id")
        return materialize(groups, "near-duplicate-groups")


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE,
    id_col: str = "doc_id",
    text_col: str = "text",
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Return all similar pairs as ``(first_id, second_id, same_set)``, with the smaller id first.

    Documents with identical shingle sets are paired only with the smallest id among them, which
    represents them in pairs with other sets. Output size is quadratic in the size of a
    near-duplicate group. :func:`near_duplicate_groups` avoids this and documents the edge cases.
    """
    with scratch_tables(docs.sparkSession, "jaccard-join") as checkpoint:
        profiles = _build_profiles(docs, id_col, text_col, similarity, checkpoint)
        sets = checkpoint(_deduplicate_sets(profiles))
        ranks = sets.select("node", col("node").alias("rank"))
        home_cells = checkpoint(
            _assign_home_cells(_assign_families(sets, cell_shingles), ranks)
        )
        tasks = _probe_join_tasks(
            home_cells,
            checkpoint(_find_probe_cells(sets, home_cells, similarity)),
            cell_shingles,
        )
        links = _join_within_cells(
            sets, tasks, partial(all_links, similarity=similarity)
        )
        duplicates = sets.select("signature", col("node").alias("first")).join(
            profiles, "signature"
        )
        pairs = links.select("*", lit(False)).union(
            duplicates.select("first", "node", lit(True))
        )
        pairs = pairs.toDF("first_id", "second_id", "same_set").filter(
            "first_id < second_id"
        )
        return materialize(pairs.distinct(), "similar-pairs")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Apart from that, documents with no words or a
    null id belong to no group and are retained.
    """
    groups = near_duplicate_groups(docs, similarity, id_col, text_col)
    duplicate_ids = groups.filter(col(id_col) != col("component_id")).select(id_col)
    key_col, dedup_col = temp_column_names(docs, "key", "repeat")
    is_duplicate = (col(key_col) == col(dedup_col)) & col(id_col).isNotNull()
    dedup_window = Window.partitionBy(key_col, id_col, xxhash64(text_col)).orderBy(
        id_col
    )
    # Partition rows with a null id by text hash to avoid skewing them all into one task.
    return (
        docs.withColumn(key_col, coalesce(col(id_col).cast("long"), xxhash64(text_col)))
        .join(duplicate_ids.toDF(dedup_col), is_duplicate, "left_anti")
        .withColumn(dedup_col, F.row_number().over(dedup_window))
        .filter(col(dedup_col) == 1)
        .drop(key_col, dedup_col)
    )


def _build_profiles(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
    checkpoint: Callable,
) -> DataFrame:
    """Compute each document's shingle count and, for match candidates, its shared shingles."""
    if (
        not 0 < similarity.percent <= 100
        or similarity.orders < 2
        or similarity.width < 1
    ):
        raise ValueError(
            "a join needs 1 to 100 percent, two or more orders and a positive width"
        )

    def count_shingles(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, counts = np.unique(
            np.concatenate(_shingle_sets(block, similarity)), return_counts=True
        )
        return keys, [counts]

    def profile_block(block: Block, block_totals: pa.Table) -> pa.Table:
        sets = _shingle_sets(block, similarity)
        key_indices = np.unique(np.concatenate(sets), return_inverse=True)[1]
        offsets = counts_to_offsets([len(shingles) for shingles in sets])
        frequencies = np.split(
            get_block_totals(block_totals, "documents")[key_indices], offsets[1:-1]
        )
        rows = zip(block.ids.to_pylist(), sets, frequencies)
        return pa.Table.from_pylist(
            [_build_profile(*row, similarity) for row in rows], _PROFILE_ARROW_SCHEMA
        )

    with scratch_tables(docs.sparkSession, "shingle-counts") as temp_checkpoint:
        blocks = temp_checkpoint(build_word_blocks(docs, id_col, text_col, lit(0)))
        totals = temp_checkpoint(corpus_totals(blocks, count_shingles, ["documents"]))
        return checkpoint(
            map_blocks_with_totals(blocks, totals, profile_block, _PROFILE_SPARK_SCHEMA)
        )


def _shingle_sets(block: Block, similarity: SimilarityConfig) -> list[np.ndarray]:
    keys = ngram_keys(block.words, block.counts, similarity.width)
    sets = []
    for doc_keys in np.split(keys, np.cumsum(block.counts)[:-1]):
        shingles = np.sort(doc_keys[min(similarity.width, len(doc_keys)) - 1 :])
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _build_profile(
    node: int | None, shingles: np.ndarray, frequencies: np.ndarray, similarity
) -> dict:
    size = len(shingles)
    n_shared = np.count_nonzero(frequencies > 1)
    if node is None or n_shared < max(similarity.least_overlap(size), 1):
        return {"node": node, "size": size}
    shared = shingles[np.argsort(frequencies, kind="stable")[-n_shared:]].view(np.int64)
    min_hashes = [
        permute_shingles(shared, order).min() for order in range(1, similarity.orders)
    ]
    return {
        "node": node,
        "size": size,
        "signature": xxhash.xxh3_128_digest(shingles.tobytes()),
        "rarity": np.mean(1 / frequencies),
        "families": np.array(min_hashes).view(np.int64),
        "shared": shared,
    }


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep one row per signature. Spark applies this limit both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("signature").orderBy("node"))
    candidates = profiles.filter("signature IS NOT NULL")
    return candidates.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _salt_count(cell_shingles: int) -> Column:
    return least(ceil(F.sum("size") / cell_shingles), count("*")).alias("lanes")


def _node_salt() -> Column:
    return pmod(xxhash64("node"), col("lanes"))


def _all_salts() -> Column:
    return sequence(lit(0), col("lanes") - 1)


def _assign_families(sets: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign each set to one family (sets with the same MinHash) per hashed ordering.

    Large families are salted into ``lanes`` buckets. A family's anchor is the member with the most
    frequent shingles, since it is the most likely to match the others.
    """
    memberships = sets.select(
        "node", "size", "rarity", posexplode("families").alias("order", "family")
    )
    families = memberships.groupBy("family").agg(
        _salt_count(cell_shingles),
        count("*").alias("members"),
        F.min(struct("rarity", "node"))["node"].alias("anchor"),
    )
    return memberships.join(repartition_for_skew_join(families), "family")


def _family_join_tasks(memberships: DataFrame) -> DataFrame:
    salts = when(col("node") == col("anchor"), _all_salts()).otherwise(
        array(_node_salt())
    )
    return memberships.filter("members > 1").select(
        col("family").alias("cell"),
        explode(salts).alias("lane"),
        "node",
        col("node").alias("rank"),
        lit(True).alias("is_host"),
        lit(True).alias("is_guest"),
    )


def _component_ranks(sets: DataFrame, parents: DataFrame) -> DataFrame:
    """Rank components by log2 size, then by root hash, so small components probe larger ones."""
    sizes = parents.groupBy(col("parent").alias("root")).count()
    roots = sets.select("node").join(parents, "node", "left")
    roots = roots.select("node", coalesce("parent", "node").alias("root"))
    log_size = floor(log2(coalesce("count", lit(0)) + 1))
    rank = shiftleft(log_size, 57).bitwiseOR(shiftrightunsigned(xxhash64("root"), 7))
    return roots.join(repartition_for_skew_join(sizes), "root", "left").select(
        "node", rank.alias("rank")
    )


def _assign_home_cells(memberships: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each set's rank and home cell, which is a hash of its first family and its salt."""
    cell = xxhash64("family", _node_salt()).alias("cell")
    return (
        memberships.filter("order = 0").select("node", "size", cell).join(ranks, "node")
    )


def _find_probe_cells(
    sets: DataFrame, home_cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the cells each set must probe because they may contain a higher-ranked match.

    ``reach`` is the maximum size of a matching set, assuming this token is the first they share.
    A token whose sets are all in one component generates no probes, however frequent it is.
    """
    percent = similarity.percent
    prefix_len = F.size("shared") - expr(f"(size * {percent} + 99) div 100") + 1
    prefixes = sets.select(
        "node",
        "size",
        F.size("shared").alias("n"),
        F.slice("shared", 1, prefix_len).alias("prefix"),
    )
    postings = (
        prefixes.join(home_cells, ["node", "size"])
        .select(
            "node",
            "size",
            "rank",
            "cell",
            "n",
            posexplode("prefix").alias("at", "token"),
        )
        .withColumn("reach", expr(f"(n - at) * {100 + percent}L div {percent} - size"))
    )
    multi_rank_tokens = (
        postings.groupBy("token")
        .agg(F.min("rank").alias("bottom"), F.max("rank").alias("top"))
        .filter("bottom < top")
    )
    postings = repartition_for_skew_join(
        postings.join(repartition_for_skew_join(multi_rank_tokens), "token")
    )
    cell_bounds = postings.groupBy("token", "cell").agg(
        F.max("rank").alias("host_rank"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    return (
        postings.filter("rank < top")
        .drop("cell")
        .join(cell_bounds, "token")
        .filter("rank < host_rank AND host_size <= reach AND size <= host_reach")
        .select("cell", "node", "rank", "size")
        .distinct()
    )


def _probe_join_tasks(
    home_cells: DataFrame, probes: DataFrame, cell_shingles: int
) -> DataFrame:
    """Salt the probe side (guests) of hot cells and replicate the build side (hosts) per salt."""
    salt_counts = probes.groupBy("cell").agg(_salt_count(cell_shingles))
    build_side = home_cells.join(salt_counts, "cell").withColumn(
        "lane", explode(_all_salts())
    )
    probe_side = probes.join(repartition_for_skew_join(salt_counts), "cell").withColumn(
        "lane", _node_salt()
    )
    return (
        build_side.withColumn("is_host", lit(True))
        .unionByName(probe_side.withColumn("is_host", lit(False)))
        .select(
            "cell",
            "lane",
            "node",
            "rank",
            "is_host",
            (~col("is_host")).alias("is_guest"),
        )
    )


def _join_within_cells(
    sets: DataFrame, meetings: DataFrame, find: Callable
) -> DataFrame:
    """Run ``find`` on the sets in each ``(cell, lane)`` group of ``meetings``, returning links."""

    def iter_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, SetRecord]]:
        for batch in batches:
            columns = batch.drop_columns("shared").to_pydict().values()
            for cell, salt, *fields, shared in zip(*columns, batch["shared"]):
                yield (cell, salt), SetRecord(*fields, shared.values.to_numpy())

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(iter_records(batches), itemgetter(0)):
            if links := list(find([record for _, record in group])):
                yield pa.record_batch(list(map(list, zip(*links))), ["guest", "host"])

    return (
        meetings.join(sets, "node")
        .repartition("cell", "lane")
        .sortWithinPartitions("cell", "lane", desc("is_host"), "rarity", "node")
        .select("cell", "lane", *SetRecord._fields)
        .mapInArrow(find_links, "guest long, host long")
    )
