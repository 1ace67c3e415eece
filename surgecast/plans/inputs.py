"""Input table readers and model loaders shared by queries and jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from surgecast.models.catalog import ModelCatalog, load_catalog, loadable_trees
from surgecast.models.ensemble import TreeEnsemble
from surgecast.models.store import ModelStore
from surgecast.operators.direct import DirectModels
from surgecast.operators.records import NO_FILTER, Selection, clean_weeks
from surgecast.operators.watches import watched_series
from surgecast.sources.splits import tune_shuffle_partitions
from surgecast.sources.tables import read_available_records, read_table


def read_records(
    spark: SparkSession, data_dir: str, only: Selection = NO_FILTER
) -> DataFrame:
    """Read and filter the raw records, tuning shuffle partitions to the input size."""
    records = read_table(spark, data_dir, "alert_records")
    tune_shuffle_partitions(records)
    return only.records(records)


def read_weeks(
    spark: SparkSession, data_dir: str, only: Selection = NO_FILTER
) -> DataFrame:
    """Build the cleaned weekly table from the filtered raw records."""
    return clean_weeks(read_records(spark, data_dir, only))


def read_available_weeks(
    spark: SparkSession, data_dir: str, only: Selection = NO_FILTER
) -> DataFrame:
    """Like :func:`read_weeks`, but omit optional columns that are missing from the input files."""
    records = read_available_records(spark, data_dir)
    tune_shuffle_partitions(records)
    return clean_weeks(only.records(records))


def read_watched_series(
    spark: SparkSession, data_dir: str, only: Selection = NO_FILTER
) -> DataFrame:
    """Return the distinct series in the watch list that match the filter."""
    return watched_series(only.series(read_table(spark, data_dir, "watch_list")))


def read_model_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the metadata and tree tables of the imported models."""
    return read_table(spark, data_dir, "saved_models"), read_table(
        spark, data_dir, "model_trees"
    )


def read_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one row per tree of the :func:`load_models` models, with model key and features."""
    if model_dir:
        return (
            ModelStore(spark, model_dir)
            .read()
            .select("*", inline("trees"))
            .drop("trees")
        )
    return loadable_trees(*read_model_tables(spark, data_dir))


def load_models(
    spark: SparkSession,
    data_dir: str,
    model_set: str | None = None,
    model_dir: str | None = None,
) -> ModelCatalog:
    """Load one or all model sets from ``model_dir`` if given, or else from the imported models."""
    if model_dir:
        return ModelStore(spark, model_dir).load(model_set)
    metadata, trees = read_model_tables(spark, data_dir)
    if model_set is not None:
        metadata = metadata.filter(col("model_set") == model_set)
    return load_catalog(metadata, trees)


def load_direct_models(
    spark: SparkSession, data_dir: str, model_set: str, model_dir: str | None = None
) -> DirectModels:
    """Load a set's four per-horizon models. The result is empty unless all of them load."""
    return load_models(spark, data_dir, model_set, model_dir).direct(model_set)


def load_recursive_model(
    spark: SparkSession, data_dir: str, model_set: str, model_dir: str | None = None
) -> TreeEnsemble | None:
    """Load a set's recursive model, or return ``None`` if it cannot be loaded."""
    return load_models(spark, data_dir, model_set, model_dir).recursive(model_set)
