"""Tune input splits, task counts and shuffle partitions based on input file size."""

import math
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Raw records expand to about 20x their Parquet size when a task sorts or hashes them.
SPLIT_BYTES = 16 << 20
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def load_in_small_splits(
    spark: SparkSession,
    path: str | list[str],
    settings: Mapping | None = None,
    **options
) -> DataFrame:
    """Like ``spark.read.load``, but cap each input partition at :data:`SPLIT_BYTES`.

    Spark has no reader option for this: a scan uses the config of the session that created it. The
    files are therefore loaded in a copy of ``spark``, with any additional ``settings`` applied.
    """
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    split_settings = {
        "spark.sql.files.maxPartitionBytes": min(current_max_bytes, SPLIT_BYTES)
    }
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # The config may include application-level settings that cannot be set on a session.
        with suppress(AnalysisException):
            read_session.conf.set(name, value)
    for name, value in {**split_settings, **(settings or {})}.items():
        read_session.conf.set(name, value)
    scan_plan = read_session.read.load(path, **options)._jdf.queryExecution().analyzed()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, scan_plan), spark)


def estimate_task_count(df: DataFrame, n_copies: int = 1) -> int:
    """Estimate one task per split for ``n_copies`` of the input files, and at least one per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, _estimate_split_count(df, n_copies))


def tune_shuffle_partitions(df: DataFrame) -> None:
    """Ensure shuffles start with at least two partitions per input split of ``df``.

    Spark coalesces small partitions but never splits a large one before a window or an aggregate,
    and an explicit ``repartition`` would lose the map-side reduction before their shuffle. This
    therefore increases :data:`INITIAL_PARTITIONS_SETTING` if it is too low. The setting is not
    restored, because Spark reads it only when a query runs. Smaller shuffles are still coalesced
    to the usual partition size.
    """
    conf = df.sparkSession.conf
    configured = conf.get(INITIAL_PARTITIONS_SETTING, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    required = _estimate_split_count(df, n_copies=2)
    if required > int(configured):
        conf.set(INITIAL_PARTITIONS_SETTING, required)


def _estimate_split_count(df: DataFrame, n_copies: int) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        leaf.relation().sizeInBytes()
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return math.ceil(n_copies * n_bytes / SPLIT_BYTES)
