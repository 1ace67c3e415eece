"""Model storage: one saved model per model set and horizon, each with its feature order."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from surgecast.models.arrow import MODEL_FIELDS, model_from_record, model_to_record
from surgecast.models.catalog import (
    MODEL_KEY,
    ModelCatalog,
    ModelKey,
    require_loadable_size,
)
from surgecast.models.ensemble import TreeEnsemble
from surgecast.sources.stored import KeyedTable

_SCHEMA = pa.schema(
    [("model_set", pa.string()), ("horizon", pa.int32()), *MODEL_FIELDS]
)


class ModelStore:
    """Saves and loads models. Each model is a single row, so it is written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = KeyedTable(spark, path, MODEL_KEY, n_buckets=1)

    def save(self, models: Mapping[ModelKey, TreeEnsemble]) -> None:
        """Upsert the models by model set and horizon."""
        self._table.upsert(models_to_dataframe(self._spark, models))

    def read(self) -> DataFrame:
        """Return the saved models with the schema of :func:`models_to_dataframe`."""
        return (
            self._table.read()
            if self._table.exists()
            else models_to_dataframe(self._spark, {})
        )

    def load(self, model_set: str | None = None) -> ModelCatalog:
        """Load one model set, or all by default. Return an empty catalog if none are saved."""
        models_df = self.read()
        if model_set is not None:
            models_df = models_df.filter(col("model_set") == model_set)
        require_loadable_size(models_df.agg(F.sum(size("trees"))).first()[0] or 0)
        records = models_df.toArrow().to_pylist()
        return ModelCatalog(
            {(r["model_set"], r["horizon"]): model_from_record(r) for r in records}
        )


def models_to_dataframe(
    spark: SparkSession, models: Mapping[ModelKey, TreeEnsemble]
) -> DataFrame:
    """Return one row per model with its key, ``features``, ``base_score`` and ``trees``."""
    records = [
        dict(zip(MODEL_KEY, key)) | model_to_record(model)
        for key, model in models.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))
