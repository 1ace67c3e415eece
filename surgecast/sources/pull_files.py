"""Read and write raw, unmodified source API responses as files.

Files are stored at ``geocode=G/disease=D/NAME.json``. A name of the form ``ID_MICROSECONDS``
encodes the response id and pull timestamp. For any other file, the id is a hash of its path and
modification time, and the modification time is used as the pull timestamp.
"""

import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    url_decode,
    xxhash64,
)

from surgecast.columns import SERIES
from surgecast.errors import UnreadableInputError
from surgecast.sources import folders
from surgecast.sources.splits import load_in_small_splits

_FILE_PATH_PATTERN = (
    r"/geocode=(-?[0-9]+)/disease=([^/]*)/(?:(-?[0-9]+)_(-?[0-9]+)|[^/]*)\.json$"
)
_OPEN_COST_BYTES = 16 << 10


def save_pull_files(responses: DataFrame, path: str) -> None:
    """Write each successful response body to a file. Re-saving a response overwrites its file."""
    root_uri = folders.make_folder(responses.sparkSession, path)

    def write_partition(rows: Iterator[Row]) -> None:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for response_id, micros, geocode, disease, body in rows:
            series_dir = (
                f"{base_path}/geocode={geocode}/disease={quote(disease, safe='')}"
            )
            file_system.create_dir(series_dir)
            temp_path = f"{series_dir}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as file:
                file.write(body.encode())
            file_system.move(temp_path, f"{series_dir}/{response_id}_{micros}.json")

    successful_df = responses.filter("http_status < 400 AND body IS NOT NULL")
    output_df = successful_df.select(
        "response_id", unix_micros("pulled_at"), *SERIES, "body"
    )
    output_df.foreachPartition(write_partition)


def read_pull_files(
    spark: SparkSession,
    path: str,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read response files under ``path``, opening each once if ``materialize`` stores the scan."""
    # By default, a task would read at most 32 files and could list as little as one directory.
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    options = {
        "format": "binaryFile",
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.json",
    }
    try:
        files = load_in_small_splits(spark, path, settings, **options)
    except AnalysisException as error:
        raise UnreadableInputError(f"cannot read pulls from {path}") from error

    # Spark lists empty files but does not scan them, and they still need to be quarantined.
    listed = spark.createDataFrame(
        pa.table({"uri": pa.array(_get_input_file_uris(files), pa.string())})
    )
    listed = listed.select(regexp_extract("uri", _FILE_PATH_PATTERN, 0).alias("place"))
    scanned = files.select(
        regexp_extract("_metadata.file_path", _FILE_PATH_PATTERN, 0).alias("place"),
        col("modificationTime").alias("written_at"),
        col("content").cast("string").alias("body"),
    )
    scanned = materialize(scanned)
    empty = listed.join(scanned.select("place"), "place", "left_anti").withColumn(
        "body", lit("")
    )

    path_fields = (
        regexp_extract("place", _FILE_PATH_PATTERN, group) for group in (1, 2, 3, 4)
    )
    geocode, disease, response_id, micros = path_fields
    fallback_id = xxhash64("place", "written_at")
    filename_timestamp = timestamp_micros(micros.try_cast("bigint"))
    return (
        scanned.unionByName(empty, allowMissingColumns=True)
        .filter(col("place") != "")
        .select(
            coalesce(response_id.try_cast("bigint"), fallback_id).alias("response_id"),
            coalesce(filename_timestamp, "written_at").alias("pulled_at"),
            geocode.try_cast("bigint").alias("geocode"),
            # The value was URL-encoded twice: once for the directory name and again in the URI.
            url_decode(url_decode(disease)).alias("disease"),
            lit(200).alias("http_status"),
            "body",
        )
    )


def _get_input_file_uris(df: DataFrame) -> list[str]:
    """Return ``df.inputFiles()``, fetched as one string to avoid several JVM calls per file."""
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [] if uris.isEmpty() else uris.mkString("\n").split("\n")
