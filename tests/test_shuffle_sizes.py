"""Test on synthetic data that shuffle partitions scale with input size, past a low session default."""

import math
import os
import re

import pytest

from surgecast.jobs import model_import
from surgecast.plans import evaluation, explanation, features
from surgecast.sources import splits
from surgecast.sources.tables import table_path
from tests import builders

N_SPLITS = 10


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    return isolated_session


@pytest.fixture
def folder(small_tables, tmp_path, monkeypatch):
    shared_tables = ("saved_models", "model_trees", "risk_protocols")
    data_dir = builders.write_tables(
        tmp_path,
        alert_records=builders.series(201601, 400),
        watch_list=[{"watch_id": 1, "geocode": 1, "disease": "dengue"}],
        **{name: builders.read_rows(small_tables, name) for name in shared_tables},
    )
    n_bytes = os.path.getsize(table_path(data_dir, "alert_records"))
    monkeypatch.setattr(splits, "SPLIT_BYTES", math.ceil(n_bytes / N_SPLITS))
    return data_dir


def shuffle_partition_counts(df) -> set[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(
        map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ENSURE", plan))
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.realtime_accuracy,
        features.approx_feature_quantiles,
        evaluation.approx_forecast_intervals,
        explanation.approx_shapley_by_horizon,
        features.delta_targets,
        evaluation.direct_backtest,
        model_import.model_store_roundtrip,
        features.payload_parity,
    ],
)
def test_shuffles_use_two_partitions_per_input_split(session, folder, query):
    result_df = query(session, folder)
    # Jobs return their already written output, so add a shuffle to expose the partition count they used.
    assert shuffle_partition_counts(result_df.distinct()) == {2 * N_SPLITS}
