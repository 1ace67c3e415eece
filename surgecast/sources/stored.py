"""Versioned, append-only storage for job output tables.

Files are never overwritten or deleted. Each write goes to the next numbered version directory and
is committed only once Spark has written its ``_SUCCESS`` marker::

    risk/000001-full/                 a full snapshot of the table
    weeks/000002-changes/_part=7/     upserts and deletes, applied by key
    weeks/000003-folded/_part=7/      a compacted partition, superseding its earlier directories

A job that fails mid-write therefore leaves the previous version intact, and running queries can
still read the files they started with. Directories that ``live_folders`` no longer lists are never
read again and can be expired by a storage lifecycle policy. Each table supports one writer at a
time.
"""

import json
import logging
import math
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64, zeroifnull
from pyspark.sql.types import DateType, StructType, TimestampType

from surgecast.errors import UnreadableInputError
from surgecast.functions.instants import date_stamp, utc_day
from surgecast.operators.ordering import get_latest_by_key, get_latest_with_totals
from surgecast.sources import folders
from surgecast.sources.splits import load_in_small_splits

_log = logging.getLogger(__name__)

_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"
_VERSION_NAME = re.compile(rf"(\d+)-(?:{_FULL}|{_CHANGES}|{_FOLDED})")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_PART, _LAYOUT = "_part", "_layout.json"
# The write task id column added by :meth:`KeyedTable.laid_out`.
WRITER = "_writer"


class _TableVersions:
    """Base class that tracks a table's numbered version directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: dict[str, list[str]] = {}

    def exists(self) -> bool:
        return bool(self._live_versions())

    def _live_versions(self) -> dict[str, list[str]]:
        """Map committed version paths to their entries, from newest to the latest full snapshot."""
        live = {}
        for _, name in self._versions():
            path = f"{self.path}/{name}"
            entries = self._finished.get(path) or folders.list_child_names(
                self.spark, path
            )
            if "_SUCCESS" in entries:
                live[path] = self._finished[path] = entries
                if name.endswith(_FULL):
                    break
        return live

    def _newest_version(self) -> str:
        for version_dir in self._live_versions():
            return version_dir
        raise UnreadableInputError(f"no table has been written to {self.path}")

    def _versions(self) -> list[tuple[int, str]]:
        """Return the number and name of every version, committed or not, newest first."""
        matches = map(
            _VERSION_NAME.fullmatch, folders.list_child_names(self.spark, self.path)
        )
        return sorted(
            ((int(match[1]), match[0]) for match in matches if match), reverse=True
        )

    def _next_version(self) -> int:
        return 1 + max((number for number, _ in self._versions()), default=0)

    def _next_folder(self, version_type: str) -> str:
        return f"{self.path}/{self._next_version():06d}-{version_type}"


class StoredTable(_TableVersions):
    """A table that is fully replaced on each write. To read JSON back later, pass its ``schema``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        schema: str | None = None,
    ):
        super().__init__(spark, path)
        self._format = file_format
        self._schema = schema

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot and return it as read back from storage."""
        version_dir = self._next_folder(_FULL)
        df.write.save(version_dir, self._format, **_SUCCESS_MARKER_OPTIONS)
        _log.info("wrote %s", version_dir)
        self._schema = df.schema
        return self.spark.read.load(version_dir, self._format, self._schema)

    def read(self) -> DataFrame:
        return self.spark.read.load(self._newest_version(), self._format, self._schema)

    def live_folders(self) -> list[str]:
        """Return the directory of the latest committed version, if there is one."""
        return list(self._live_versions())


class KeyedTable(_TableVersions):
    """A merge-on-read table with one row per ``key``. Cost scales with the partitions changed.

    The table is partitioned on the first key column: by day if it is a date or a timestamp, and
    otherwise by hash into ``n_buckets``. The bucket count is fixed by the first write and defaults
    to twice the cluster's cores. A partition with more than ``max_folders`` directories is
    compacted into one.

    For each key, the row with the greatest ``order`` is kept, with ties going to the latest write.
    Writes are therefore idempotent, which makes reruns and replayed micro-batches safe.

    ``high_water`` columns hold the maximum value seen across all rows for the key. ``cluster_by``
    is a subset of the key whose groups are known to be small: reads repartition by it, so windows
    over these groups need no second shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str] = (),
        high_water: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        max_folders: int = 24,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self.key = tuple(key)
        self._order = (*order, "_version")
        self._high_water = tuple(high_water)
        self._cluster_by = tuple(cluster_by)
        self._max_folders = max_folders
        self._first_buckets = n_buckets or 2 * spark.sparkContext.defaultParallelism

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``, which must have one row per key."""
        return _drop_tombstones(self._write(self._stamped(df, lit(False)), _FULL))

    def laid_out(self, df: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition ``df`` by :data:`WRITER` into ``n_tasks`` or more single-bucket tasks.

        A DataFrame with this column is written without another shuffle, and windows that include
        it in their partition key need no shuffle either.
        """
        n_buckets = self._n_buckets()
        n_tasks = n_buckets * math.ceil(n_tasks / n_buckets)
        writer_id = self._bucket(n_tasks).cast("int")
        return df.withColumn(WRITER, writer_id).repartitionById(n_tasks, WRITER)

    def upsert(self, df: DataFrame, delete_where: Column | bool = False) -> DataFrame:
        """Upsert ``df`` into the table. Rows matching ``delete_where`` delete their key instead.

        Returns the upserted rows, deduplicated to the latest row of ``df`` for each key.
        """
        return self._append(self._winners(self._stamped(df, lit(delete_where))))

    def apply_differences(self, diff_df: DataFrame) -> None:
        """Apply the inserts, updates and deletes found by ``operators.changes.diff_by_key``."""
        versioned_df = self._stamped(diff_df, col("new").isNull())
        self._append(versioned_df.select(*self.key, "new.*", "_version", "_deleted"))

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those matching the keys in ``keys_df``.

        Partitions are pruned using the values of the first key column in ``keys_df``.
        """
        partitions = (
            self._live_partitions()
            if keys_df is None
            else self._partitions_with(keys_df)
        )
        df = self._scan([path for dirs in partitions.values() for path in dirs])
        if keys_df is not None:
            distinct_keys = keys_df.distinct()
            df = df.join(distinct_keys, distinct_keys.columns, "left_semi").select(
                df.columns
            )
        return self._current(df, partitions)

    def read_partitions(self, keys_df: DataFrame) -> DataFrame:
        """Read all current rows in the partitions :meth:`read` scans, to reduce before a join."""
        partitions = self._partitions_with(keys_df)
        paths = [path for dirs in partitions.values() for path in dirs]
        df = load_in_small_splits(
            self.spark, paths, format="parquet", schema=self._schema()
        )
        return self._current(df, partitions)

    def read_unmerged(self, keys_df: DataFrame) -> DataFrame:
        """Like :meth:`read_partitions`, but keep superseded rows to avoid a shuffle."""
        partitions = self._partitions_with(keys_df)
        return _drop_tombstones(
            self._scan([path for dirs in partitions.values() for path in dirs])
        )

    def compact(self, parts: Collection[int] | None = None) -> None:
        """Compact the given partitions (all by default) into one directory each."""
        live_dirs = self._live_partitions()
        paths = [
            path
            for part in (live_dirs if parts is None else parts)
            for path in live_dirs[part]
        ]
        self._write(self._winners(self._scan(paths)).filter("NOT _deleted"), _FOLDED)

    def live_folders(self) -> list[str]:
        """Return the directories that a full table read scans."""
        return [path for dirs in self._live_partitions().values() for path in dirs]

    def _live_partitions(self) -> dict[int, list[str]]:
        live_dirs, compacted = defaultdict(list), set()
        for version_dir, entries in self._live_versions().items():
            parts = _parse_partition_values(entries)
            for part in parts - compacted:
                live_dirs[part].append(f"{version_dir}/{_PART}={part}")
            if version_dir.endswith(_FOLDED):
                compacted |= parts
        return dict(live_dirs)

    def _partitions_with(self, keys_df: DataFrame) -> dict[int, list[str]]:
        live_dirs = self._live_partitions()
        # Collects at most one row per table partition.
        matched_parts = keys_df.select(self._partition_of(keys_df)).distinct().collect()
        return {part: live_dirs[part] for (part,) in matched_parts if part in live_dirs}

    def _current(self, df: DataFrame, partitions: dict[int, list[str]]) -> DataFrame:
        if any(len(dirs) > 1 for dirs in partitions.values()):
            df = df.repartition(*self._cluster_by) if self._cluster_by else df
            # A key has at most one row per directory, so a window is safe and allows column pruning.
            max_aggs = {name: F.max(name) for name in self._high_water}
            df = get_latest_by_key(df, self.key, self._order, **max_aggs)
        return _drop_tombstones(df)

    def _append(self, changes: DataFrame) -> DataFrame:
        written_df = self._write(changes, _CHANGES)
        live_dirs = self._live_partitions()
        entries = self._finished[self._newest_version()]
        to_compact = [
            p
            for p in _parse_partition_values(entries)
            if len(live_dirs[p]) > self._max_folders
        ]
        if to_compact:
            self.compact(to_compact)
        return _drop_tombstones(written_df)

    def _write(self, df: DataFrame, version_type: str) -> DataFrame:
        version_dir = self._next_folder(version_type)
        layout = {
            "n_buckets": self._n_buckets(),
            "schema": df.drop(WRITER).schema.jsonValue(),
        }
        folders.write_text(self.spark, f"{version_dir}/{_LAYOUT}", json.dumps(layout))
        df = df.withColumn(_PART, self._partition_of(df))
        (
            (df.drop(WRITER) if WRITER in df.columns else df.hint("rebalance", _PART))
            .sortWithinPartitions(_PART, *self.key)
            .write.options(**_SUCCESS_MARKER_OPTIONS)
            .parquet(version_dir, mode="append", partitionBy=_PART)
        )
        _log.info("wrote %s", version_dir)
        parts = _parse_partition_values(self._live_versions()[version_dir])
        return self._scan([f"{version_dir}/{_PART}={part}" for part in parts])

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, "parquet", self._schema())

    def _schema(self) -> StructType:
        return StructType.fromJson(self._layout()["schema"])

    def _layout(self) -> dict:
        return json.loads(
            folders.read_text(self.spark, f"{self._newest_version()}/{_LAYOUT}")
        )

    def _n_buckets(self) -> int:
        return self._layout()["n_buckets"] if self.exists() else self._first_buckets

    def _partition_of(self, df: DataFrame) -> Column:
        key_col = self.key[0]
        dtype = df.schema[key_col].dataType
        if isinstance(dtype, DateType | TimestampType):
            return zeroifnull(
                unix_date(key_col if dtype == DateType() else utc_day(key_col))
            )
        return self._bucket(self._n_buckets())

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(col(self.key[0]).cast("string")), lit(n_buckets))

    def _stamped(self, df: DataFrame, is_deleted: Column) -> DataFrame:
        return df.withColumns(
            {"_version": lit(self._next_version()), "_deleted": is_deleted}
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        if not self._high_water:
            return get_latest_by_key(df, self.key, self._order)
        max_aggs = {name: F.max(name) for name in self._high_water}
        return get_latest_with_totals(df, self.key, self._order, **max_aggs)


class DatedSnapshotTable:
    """One :class:`StoredTable` per run date, in directories named ``YYYYMMDD``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def has(self, run_date: date) -> bool:
        return self._run(date_stamp(run_date)).exists()

    def replace(self, run_date: date, df: DataFrame) -> DataFrame:
        """Replace one date's snapshot, adding a ``run_date`` column. Other dates are unchanged."""
        date_str = date_stamp(run_date)
        return self._run(date_str).replace(
            df.select(lit(date_str).alias("run_date"), "*")
        )

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of every run date."""
        run_dates = folders.list_child_names(self._spark, self._path)
        paths = [
            path
            for date_str in run_dates
            for path in self._run(date_str).live_folders()
        ]
        if not paths:
            raise UnreadableInputError(f"no run has been written to {self._path}")
        return self._spark.read.parquet(*paths)

    def _run(self, date_str: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/{date_str}")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").drop("_version", "_deleted")


def _parse_partition_values(names: list[str]) -> set[int]:
    return {
        int(name.removeprefix(f"{_PART}="))
        for name in names
        if name.startswith(f"{_PART}=")
    }
