"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from surgecast.errors import SurgecastError
from surgecast.sources.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/surgecast-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back to truncate their lineage."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits.

    A table's shuffle files are cleaned up once it is written, so a multi-step job only needs disk
    space for its tables and its largest step. Materialize anything that must outlive the block.
    """
    scratch_dir = new_scratch_path(spark, purpose)

    def materialize_temp(rows: DataFrame) -> DataFrame:
        previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return _write_and_read(rows, f"{scratch_dir}/{uuid.uuid4().hex}")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

    try:
        yield materialize_temp
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise SurgecastError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="surgecast-"))
    return sc.getCheckpointDir()
