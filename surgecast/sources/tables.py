"""Input table readers. Each table is a ``<name>.parquet`` file or directory with a fixed schema."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from surgecast.columns import CASE_SOURCES, SERIES, VALUE_COLUMNS
from surgecast.errors import UnreadableInputError
from surgecast.sources.splits import load_in_small_splits

SCHEMAS = {
    "alert_records": (
        "record_id bigint, pull_id bigint, pulled_at timestamp, geocode bigint, disease string, "
        f"se string, {', '.join(f'{name} string' for name in VALUE_COLUMNS)}, "
        "data_inise string, localidade_id string, versao_modelo string, municipio string"
    ),
    "alert_responses": (
        "response_id bigint, pulled_at timestamp, geocode bigint, disease string, "
        "http_status int, body string"
    ),
    "forecast_requests": "request_id bigint, sent_at timestamp, payload string",
    "localities": (
        "geocode bigint, municipio string, state_code string, health_region string, "
        "population bigint"
    ),
    "watch_list": (
        "watch_id bigint, geocode bigint, disease string, "
        "ey_start int, ew_start int, ey_end int, ew_end int"
    ),
    "risk_protocols": "risk_status string, colour string, bg_colour string, protocol string",
    "saved_models": (
        "model_id bigint, model_set string, horizon int, saved_at timestamp, base_score double, "
        "n_trees int, features array<string>"
    ),
    "model_trees": (
        "model_id bigint, tree_no int, split_feature array<int>, threshold array<float>, "
        "yes_child array<int>, no_child array<int>, leaf_value array<double>, "
        "gain array<double>, cover array<int>"
    ),
}

_REQUIRED_RECORD_COLUMNS = ("record_id", "pulled_at", *SERIES, "se")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return _load_parquet(spark, data_dir, name, SCHEMAS[name])


def read_available_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, omitting optional columns that are missing from the files.

    Training uses this reader so that a source without climate or indicator columns produces a
    model with fewer features, rather than leaving no complete rows to train on.
    """
    available_columns = {
        name.lower() for name in _load_parquet(spark, data_dir, "alert_records").columns
    }
    missing = [
        name for name in _REQUIRED_RECORD_COLUMNS if name not in available_columns
    ]
    if available_columns.isdisjoint(CASE_SOURCES):
        missing.append(" or ".join(CASE_SOURCES))
    if missing:
        raise UnreadableInputError(
            f"alert_records in {data_dir} lacks {', '.join(missing)}"
        )
    records = read_table(spark, data_dir, "alert_records")
    return records.select(
        [name for name in records.columns if name in available_columns]
    )


def _load_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    path = table_path(data_dir, name)
    try:
        if schema and name == "alert_records":
            # Scan tasks aggregate before the shuffle, so each holds its entire split in memory.
            return load_in_small_splits(spark, path, format="parquet", schema=schema)
        return spark.read.load(path, "parquet", schema)
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInputError(f"cannot read {name} from {path}") from error
