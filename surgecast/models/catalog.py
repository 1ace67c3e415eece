"""Check saved models for completeness and load them."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from surgecast.columns import HORIZONS, RECURSIVE_HORIZON
from surgecast.errors import ModelError
from surgecast.models.ensemble import TreeEnsemble, tree_from_fields

_log = logging.getLogger(__name__)
_NOT_READY_MESSAGE = (
    "model set %r gives no forecasts: horizons %s are absent or damaged"
)

PRODUCTION = "production"
VALIDATION = "validation"
MODEL_KEY = ("model_set", "horizon")
# Loaded models are serialized with every scoring task. At depth 4 this limit is about 100 MB.
MAX_LOADED_TREES = 100_000

ModelKey = tuple[str, int]


@dataclass(frozen=True)
class ModelCatalog:
    """Loaded models keyed by model set and horizon, plus the keys of those that failed to load."""

    models: Mapping[ModelKey, TreeEnsemble]
    damaged: tuple[ModelKey, ...] = ()

    @property
    def model_sets(self) -> list[str]:
        return sorted({model_set for model_set, _ in (*self.models, *self.damaged)})

    def direct(self, model_set: str) -> dict[int, TreeEnsemble]:
        """Return the set's four per-horizon models, or an empty dict if any is unavailable."""
        by_horizon = {
            horizon: self.models.get((model_set, horizon)) for horizon in HORIZONS
        }
        missing = [horizon for horizon, model in by_horizon.items() if model is None]
        if missing:
            _log.warning(_NOT_READY_MESSAGE, model_set, missing)
        return {} if missing else by_horizon

    def recursive(self, model_set: str) -> TreeEnsemble | None:
        """Return the set's recursive model of log cases, or ``None`` if it is unavailable."""
        model = self.models.get((model_set, RECURSIVE_HORIZON))
        if model is None:
            _log.warning(_NOT_READY_MESSAGE, model_set, [RECURSIVE_HORIZON])
        return model


def load_catalog(metadata: DataFrame, trees: DataFrame) -> ModelCatalog:
    """Load the models in ``metadata``, marking any without exactly ``n_trees`` trees as damaged."""
    entries = _collect_rows(metadata)
    trees_by_model = defaultdict(dict)
    for tree in _collect_rows(
        trees.filter(col("model_id").isin([entry["model_id"] for entry in entries]))
    ):
        trees_by_model[tree["model_id"]][tree["tree_no"]] = tree_from_fields(tree)

    models, damaged = {}, []
    for entry in entries:
        key, model_trees = (entry["model_set"], entry["horizon"]), trees_by_model[
            entry["model_id"]
        ]
        if len(model_trees) == entry["n_trees"]:
            sorted_trees = tuple(
                model_trees[tree_no] for tree_no in sorted(model_trees)
            )
            models[key] = TreeEnsemble(
                tuple(entry["features"]), entry["base_score"], sorted_trees
            )
        else:
            damaged.append(key)
    return ModelCatalog(models, tuple(sorted(damaged)))


def with_load_state(metadata: DataFrame, trees: DataFrame) -> DataFrame:
    """Add each model's distinct tree count (``n_found``) and whether it is loadable (``loads``)."""
    counts = trees.groupBy("model_id").agg(count_distinct("tree_no").alias("n_found"))
    with_counts = metadata.join(counts, "model_id", "left").fillna({"n_found": 0})
    return with_counts.withColumn("loads", col("n_found") == col("n_trees"))


def loadable_trees(metadata: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the trees of loadable models, joined with their model's key and features."""
    loadable = with_load_state(metadata, trees).filter("loads")
    return trees.join(loadable.select("model_id", *MODEL_KEY, "features"), "model_id")


def model_readiness(metadata: DataFrame, trees: DataFrame) -> DataFrame:
    """Report the load state (absent, damaged or ok) for each model set and serving horizon."""
    state = when(col("loads"), "ok").otherwise("damaged").alias("load_state")
    model = struct(state, "n_found", size("features").alias("n_features"))
    by_horizon = array(*[F.max(when(col("horizon") == h, model)) for h in HORIZONS])
    n_ok = count_if(col("loads") & col("horizon").isin(*HORIZONS))
    return (
        with_load_state(metadata, trees)
        .groupBy("model_set")
        .agg(by_horizon.alias("models"), (n_ok == len(HORIZONS)).alias("set_ready"))
        .select(
            "model_set", "set_ready", posexplode("models").alias("position", "model")
        )
        .select(
            "model_set",
            lit(list(HORIZONS))[col("position")].alias("horizon"),
            coalesce("model.load_state", lit("absent")).alias("load_state"),
            coalesce("model.n_found", lit(0)).alias("n_found"),
            "model.n_features",
            "set_ready",
        )
    )


def require_loadable_size(n_trees: int) -> None:
    """Raise ``ModelError`` if there are too many trees to load and ship with scoring tasks."""
    if n_trees > MAX_LOADED_TREES:
        raise ModelError(
            f"more than {MAX_LOADED_TREES} trees asked for; load fewer sets at a time"
        )


def _collect_rows(df: DataFrame) -> list[dict]:
    table = df.limit(MAX_LOADED_TREES + 1).toArrow()
    require_loadable_size(table.num_rows)
    return table.to_pylist()
