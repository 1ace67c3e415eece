"""Exact, iteratively refined histograms of a 64-bit key, for balanced range partitioning."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from surgecast.llm.support.columns import binary_search_floor
from surgecast.sources.scratch import scratch_tables

MAX_PROBES = 4096
MIN_RANGE_BYTES = 1 << 20
MAX_RANGE_BYTES = 256 << 20
PREFERRED_RANGES = 48


class KeyRange(NamedTuple):
    """An inclusive key range with its row count and size in bytes."""

    low: int
    high: int
    rows: int
    size: int


def target_range_bytes(histogram: list[KeyRange]) -> int:
    """Return the target bytes per task, which depends only on the data, not on the cluster."""
    bytes_per_range = sum(bucket.size for bucket in histogram) // PREFERRED_RANGES
    return min(max(bytes_per_range, MIN_RANGE_BYTES), MAX_RANGE_BYTES)


def refined_histogram(
    df: DataFrame,
    key: Column,
    size: Column,
    get_limits: Callable[[list[KeyRange]], list[float]],
) -> list[KeyRange]:
    """Return non-empty buckets in key order, each within its byte limit or holding a single key.

    ``get_limits`` returns the byte limit of each bucket. Every pass adds split points to the
    oversized buckets and recomputes exact row and byte counts across all partitions. Only keys
    and sizes are read more than once, and each task emits only one row per bucket.
    """
    with scratch_tables(df.sparkSession, "histogram") as materialize:
        keys = materialize(df.select(key.alias("key"), size.alias("size")))
        buckets = _build_histogram(keys, [])
        while probes := [
            p for pair in zip(buckets, get_limits(buckets)) for p in _probe_keys(*pair)
        ]:
            buckets = _build_histogram(
                keys, sorted(probes + [bucket.low for bucket in buckets])
            )
        return buckets


def merge_cells(buckets: Iterable[KeyRange], max_bytes: int) -> list[KeyRange]:
    """Greedily merge adjacent buckets while their combined size is within ``max_bytes``."""
    merged: list[KeyRange] = []
    for bucket in buckets:
        if merged and merged[-1].size + bucket.size <= max_bytes:
            last = merged.pop()
            bucket = KeyRange(
                last.low, bucket.high, last.rows + bucket.rows, last.size + bucket.size
            )
        merged.append(bucket)
    return merged


def balanced_ranges(df: DataFrame, key: Column, size: Column) -> list[KeyRange]:
    """Split a non-null key into consecutive task-sized ranges, however the keys are clustered."""
    buckets = refined_histogram(
        df, key, size, lambda buckets: [target_range_bytes(buckets)] * len(buckets)
    )
    return merge_cells(buckets, target_range_bytes(buckets))


def range_index(key: Column, ranges: list[KeyRange]) -> Column:
    """Return the index of the range in ``ranges`` that contains ``key``."""
    return binary_search_floor(key, [key_range.low for key_range in ranges])


def _build_histogram(keys: DataFrame, boundaries: list[int]) -> list[KeyRange]:
    buckets = keys.groupBy(
        binary_search_floor(col("key"), boundaries).alias("cell")
    ).agg(F.min("key"), F.max("key"), count("*"), F.sum("size"))
    return sorted(KeyRange(*row) for row in buckets.drop("cell").collect())


def _probe_keys(bucket: KeyRange, max_bytes: float) -> range:
    """Return split points for a bucket that exceeds ``max_bytes``.

    They are multiples of a power of two, so keys with a common prefix are separated last.
    """
    if bucket.size <= max_bytes:
        return range(0)
    target_probes = min(int(8 * bucket.size / max(max_bytes, 1)), MAX_PROBES)
    step = 1 << ((bucket.high - bucket.low) // target_probes).bit_length()
    return range((bucket.low // step + 1) * step, bucket.high + 1, step)
