"""Size-balanced sharding by histogram sort, using only DataFrame operations.

Candidate key boundaries are evaluated with exact byte counts from all partitions and refined until
each splitter is within the tolerance of its target offset. The rows are then shuffled once. The
same counts split each shard into task-sized ranges and determine each range's first slot, so no
single task has to process a whole shard.
"""

from bisect import bisect_right
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from surgecast.llm.support.columns import (
    literal_array,
    temp_column_names,
    text_or_empty,
)
from surgecast.llm.support.histogram import (
    KeyRange,
    merge_cells,
    target_range_bytes,
    range_index,
    refined_histogram,
)

_MIN_KEY = -(1 << 63)


def stored_size(text_col: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for its separator, or 1 for null."""
    return octet_length(text_or_empty(text_col)).cast("long") + 1


def content_key(text_col: str = "text", id_col: str = "doc_id") -> Column:
    """Return a hash sort key that keeps equal texts adjacent, salted by id to allow balancing."""
    text_hash = shiftleft(xxhash64(text_or_empty(text_col)), 32)
    return text_hash.bitwiseOR(shiftrightunsigned(xxhash64(id_col), 32))


def assign_shards(
    df: DataFrame, key: Column, size: Column, n_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Range-partition ``df`` by an integer ``key``, adding ``shard`` and a consecutive ``slot``.

    Each splitter is within ``tolerance`` times the mean shard size of its target offset, or at the
    nearest boundary between two keys. ``key`` and ``size`` must be deterministic.

    Null keys sort first, and sizes that are null or below 1 count as 1. Rows with equal keys,
    including duplicates, get consecutive slots in the same shard, so salt hot keys as
    :func:`content_key` does. Oversized rows are never split, which may leave a shard empty. Empty
    input gives an empty result. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key = coalesce(key.cast("long"), lit(_MIN_KEY))
    size = greatest(size.cast("long"), lit(1))
    cells = refined_histogram(
        df, key, size, lambda c: _cell_byte_limits(c, n_shards, tolerance)
    )
    ranges, shards, first_slots = _plan_shard_layout(cells, n_shards)

    key_col, range_col = temp_column_names(df, "key", "range")
    row_offset = row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    return (
        df.withColumn(key_col, key)
        .withColumn(range_col, range_index(col(key_col), ranges))
        .repartitionById(max(len(ranges), 1), range_col)
        .withColumn("shard", get(literal_array(shards, "int"), range_col))
        .withColumn(
            "slot", get(literal_array(first_slots, "long"), range_col) + row_offset
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files by name preserves slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _cell_byte_limits(
    cells: list[KeyRange], n_shards: int, tolerance: float
) -> list[float]:
    """Return each cell's byte limit: the task size, or less if a splitter is far from both edges."""
    offsets = list(accumulate((cell.size for cell in cells), initial=0))
    tolerance_bytes = tolerance * offsets[-1] / n_shards
    limits = [target_range_bytes(cells)] * len(cells)
    for shard in range(1, n_shards if cells else 0):
        target_offset = offsets[-1] * shard / n_shards
        idx = bisect_right(offsets, target_offset) - 1
        if (
            min(target_offset - offsets[idx], offsets[idx + 1] - target_offset)
            > tolerance_bytes
        ):
            limits[idx] = min(limits[idx], tolerance_bytes)
    return limits


def _plan_shard_layout(
    cells: list[KeyRange], n_shards: int
) -> tuple[list[KeyRange], list[int], list[int]]:
    """Return the ranges with their shards and first slots, assigning cells by byte midpoint."""
    offsets = list(accumulate((cell.size for cell in cells), initial=0))

    def get_shard(idx: int) -> int:
        return (offsets[idx] + offsets[idx + 1]) * n_shards // (2 * offsets[-1])

    ranges = []
    shards = []
    first_slots = []
    max_bytes = target_range_bytes(cells)
    for shard, cell_indices in groupby(range(len(cells)), get_shard):
        shard_ranges = merge_cells((cells[idx] for idx in cell_indices), max_bytes)
        ranges += shard_ranges
        shards += [shard] * len(shard_ranges)
        first_slots += accumulate(
            (key_range.rows for key_range in shard_ranges[:-1]), initial=0
        )
    return ranges, shards, first_slots
