"""Pooled gradient boosting with Spark ML.

Spark ML has no leaf regularization, samples features per node instead of per tree, and cannot
share data passes between fits, so :mod:`surgecast.models.boosting` is the default.
"""

from collections.abc import Hashable, Iterator, Mapping

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array

from surgecast.errors import ModelError
from surgecast.models.catalog import require_loadable_size
from surgecast.models.ensemble import LEAF, Tree, TreeEnsemble
from surgecast.models.fits import Fit, constant_models
from surgecast.models.scoring import feature_vector
from surgecast.models.settings import Settings
from surgecast.sources.scratch import new_scratch_path


def fit_models(
    examples: DataFrame, fits: Mapping[Hashable, Fit]
) -> Iterator[tuple[Hashable, TreeEnsemble]]:
    """Train one model per fit sequentially, yielding its name and :class:`TreeEnsemble`."""
    if not fits:
        return
    spark = examples.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))
    for name, base_model in constant_models(examples, fits).items():
        fit = fits[name]
        train_df = examples.select(
            array_to_vector(feature_vector(examples, fit.features)).alias("features"),
            (fit.own_label - base_model.base_score).alias("label"),
        )
        gbt_model = _build_regressor(fit.settings).fit(
            train_df.filter(col("label").isNotNull())
        )
        yield name, base_model.extended(read_trees(spark, gbt_model))


def read_trees(spark: SparkSession, gbt_model: GBTRegressionModel) -> list[Tree]:
    """Extract the trees, with weights applied, of a Spark ML model trained on float32 features."""
    require_loadable_size(gbt_model.getNumTrees)
    model_path = new_scratch_path(spark, "spark_ml_model")
    gbt_model.save(model_path)
    trees = (
        spark.read.parquet(f"{model_path}/data")
        .groupBy("treeID")
        .agg(sort_array(collect_list("nodeData")).alias("nodes"))
        .orderBy("treeID")
        .collect()
    )
    return [
        Tree(*zip(*(_convert_node(node, weight) for node in tree.nodes)))
        for tree, weight in zip(trees, gbt_model.treeWeights)
    ]


def _build_regressor(settings: Settings) -> GBTRegressor:
    if settings.l1:
        raise ModelError("Spark ML's boosted trees have no L1 penalty")
    return GBTRegressor(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        # Spark ML fits each tree to twice the residual.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.sample_share,
        featureSubsetStrategy=str(float(settings.sample_share)),
        maxBins=settings.n_bins,
        seed=settings.seed,
    )


def _convert_node(node: Row, weight: float) -> tuple:
    if node.leftChild == LEAF:
        return LEAF, 0.0, LEAF, LEAF, weight * node.prediction, 0.0, node.rawCount
    threshold = _next_float32_above(node.split.leftCategoriesOrThreshold[0])
    children = (node.leftChild, node.rightChild)
    gain = node.gain * node.rawCount
    return node.split.featureIndex, threshold, *children, 0.0, gain, node.rawCount


def _next_float32_above(threshold: float) -> float:
    """Return the smallest float32 greater than ``threshold``.

    Spark ML splits on ``x <= threshold``, which for float32 ``x`` is equivalent to ``x < result``.
    """
    nearest = np.float32(threshold)
    return float(
        nearest
        if float(nearest) > threshold
        else np.nextafter(nearest, np.float32("inf"))
    )
