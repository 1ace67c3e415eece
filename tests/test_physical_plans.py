"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from surgecast.plans import evaluation, explanation, features
from surgecast.sources.tables import read_table


def executed_plan(df) -> str:
    """Run the query and return its final physical plan, after AQE and exchange reuse."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_features_use_two_shuffles_with_map_side_deduplication(spark, small_tables):
    plan = executed_plan(features.features_as_of(spark, small_tables))
    series_stage, week_stage, scan_stage = plan.split("Exchange hashpartitioning")
    assert (
        series_stage.count("Sort [")
        == week_stage.count("Sort [")
        == scan_stage.count("Sort [")
        == 1
    )
    assert re.search(r"WindowGroupLimit .* Partial", scan_stage)
    assert "tempmin" not in plan and "municipio" not in plan


@pytest.mark.parametrize(
    ("query", "n_trips_to_python"),
    [
        (features.feature_drift, 0),
        (evaluation.series_metrics, 1),
        (evaluation.warning_lead_time, 1),
        (evaluation.validation_timeline, 2),
        (evaluation.approx_forecast_intervals, 2),
    ],
)
def test_records_are_scanned_once_without_single_partition_shuffle(
    spark, small_tables, query, n_trips_to_python
):
    plan = executed_plan(query(spark, small_tables))
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") == n_trips_to_python
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_shapley_values_are_preaggregated_in_python_workers(spark, small_tables):
    plan = executed_plan(explanation.shapley_importance(spark, small_tables))
    assert "MapInArrow" in plan and "Generate" not in plan
