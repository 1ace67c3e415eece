"""Copy imported models into a model store and verify the copies."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from surgecast.columns import RECURSIVE_HORIZON
from surgecast.errors import ModelError
from surgecast.functions.reshape import explode_cases
from surgecast.models.catalog import ModelKey
from surgecast.models.ensemble import TreeEnsemble
from surgecast.models.scoring import with_predictions
from surgecast.models.store import ModelStore
from surgecast.operators.features import (
    AS_OF_ALIGNMENT,
    TARGET_ALIGNMENT,
    build_features,
)
from surgecast.plans.inputs import load_models, read_weeks
from surgecast.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "model_set string, horizon int, n_trees bigint, n_nodes bigint, feature_order string, "
    "n_rows bigint, mean_output double, min_output double, max_output double"
)


def model_store_roundtrip(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Save all loadable imported models, reload them and score the full history."""
    model_dir = model_dir or new_scratch_path(spark, "models")
    imported = load_models(spark, data_dir)
    for model_set, horizon in imported.damaged:
        _log.warning(
            "skipping model set %r, horizon %d: it does not load", model_set, horizon
        )
    ModelStore(spark, model_dir).save(imported.models)

    saved = ModelStore(spark, model_dir).load().models
    reloaded = {key: saved.get(key) for key in imported.models}
    if reloaded != imported.models:
        raise ModelError(
            f"the models read back from {model_dir} differ from those saved"
        )

    weeks = read_weeks(spark, data_dir)
    recursive = {
        key: model for key, model in reloaded.items() if key[1] == RECURSIVE_HORIZON
    }
    direct = {key: model for key, model in reloaded.items() if key not in recursive}
    summary = spark.createDataFrame([], _SUMMARY_SCHEMA).limit(0)
    for alignment, models in ((TARGET_ALIGNMENT, recursive), (AS_OF_ALIGNMENT, direct)):
        if models:
            summary = summary.unionByName(
                _summarise_models(build_features(weeks, alignment), models)
            )
    return summary


def _summarise_models(
    features: DataFrame, models: Mapping[ModelKey, TreeEnsemble]
) -> DataFrame:
    """Return one row per model with its size and prediction statistics, computed in one pass."""
    output_cols = {key: f"output{index}" for index, key in enumerate(models)}
    stat_exprs = [
        expr(f"array(avg({name}), min({name}), max({name})) AS {name}")
        for name in output_cols.values()
    ]
    summaries = explode_cases(
        {
            "model_set": key[0],
            "horizon": key[1],
            "n_trees": len(model.trees),
            "n_nodes": sum(len(tree.split_feature) for tree in model.trees),
            "feature_order": ",".join(model.features),
            "spread": col(output_cols[key]),
        }
        for key, model in models.items()
    )
    stat_names = ("mean_output", "min_output", "max_output")
    return (
        with_predictions(
            features, {output_cols[key]: model for key, model in models.items()}
        )
        .agg(count("*").alias("n_rows"), *stat_exprs)
        .select(summaries, "n_rows")
        .withColumns(
            {name: col("spread")[index] for index, name in enumerate(stat_names)}
        )
        .drop("spread")
    )
