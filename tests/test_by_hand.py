"""Query tests on a synthetic dataset small enough to compute every expected value by hand.

Geocode 1 reports 99.5 cases in each of the last 16 weeks of 2022, then ``CASES_2023``. Geocode 2
has a few dirty records, and geocode 3 is on the watch list but has no records. The direct
production models multiply (cases + 1) by 1.1, 1.2, 1.3 and 1.4, and the direct validation models
by 1.6. The recursive model works in log cases: it predicts 6 after a week below 5, and 4 otherwise.
"""

import math
from datetime import date

import pytest

from surgecast.cli import COMMANDS
from surgecast.plans.evaluation import realtime_accuracy
from tests.builders import (
    days_later,
    make_record,
    make_response,
    week_keys,
    make_week_object,
    write_tables,
)

CASES_2023 = (49.5, 99.5, 120.5, 99.5, 199.5, 449.5, 299.5, 199.5)
HIGH, LOW = math.expm1(6), math.expm1(4)


def make_stump(feature: int, yes_value: float, no_value: float, gain: float) -> dict:
    return {
        **{
            "split_feature": [feature, -1, -1],
            "threshold": [5.0, 0, 0],
            "gain": [gain, 0, 0],
        },
        **{"yes_child": [1, -1, -1], "no_child": [2, -1, -1], "cover": [2, 1, 1]},
        "leaf_value": [0, yes_value, no_value],
    }


def make_model_tables() -> dict:
    noop_trees = [make_stump(0, 0, 0, 1)]
    recursive_trees = [
        make_stump(0, 6, 4, 8),
        make_stump(0, 0, 0, 4),
        make_stump(1, 0, 0, 2),
    ]
    models = [
        ("production", 0, 0, recursive_trees),
        ("validation", 0, 0, recursive_trees),
        ("no_climate", 1, 0, []),
    ]
    models += [("production", h, math.log(1 + h / 10), noop_trees) for h in range(1, 5)]
    models += [("validation", h, math.log(1.6), noop_trees) for h in range(1, 5)]
    model_rows, tree_rows = [], []
    for model_id, (model_set, horizon, base_score, trees) in enumerate(models):
        metadata = {
            "model_set": model_set,
            "horizon": horizon,
            "base_score": base_score,
        }
        structure = {"n_trees": len(trees) or 1, "features": ["log_lag1", "temp_lag2"]}
        model_rows.append({"model_id": model_id, **metadata, **structure})
        tree_rows += [
            {"model_id": model_id, "tree_no": n, **tree} for n, tree in enumerate(trees)
        ]
    return {"saved_models": model_rows, "model_trees": tree_rows}


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Provide a helper that runs a query and returns its filtered, projected rows, sorted."""
    weeks = zip(week_keys(202237, 24), (99.5,) * 16 + CASES_2023)
    pulls = enumerate(["5", "5.0", "9"])
    revisions = [
        make_record(202301, cases, 2, pulled_at=days_later(day)) for day, cases in pulls
    ]
    cross_year_range = {"ey_start": 2022, "ew_start": 52, "ey_end": 2023, "ew_end": 1}
    dirty_records = [
        make_record(202304, "1", 2),
        make_record(202305, "NA", 2),
        make_record(202306, "-2", 2),
        revisions[0],
    ]
    notified_weeks = [make_week_object(se, casos=60.5) for se in week_keys(202601, 8)]
    for week in notified_weeks:
        del week["casos_est"]
    data_dir = write_tables(
        tmp_path_factory.mktemp("by_hand"),
        alert_records=[make_record(se, str(cases)) for se, cases in weeks]
        + revisions
        + dirty_records,
        alert_responses=[
            *[make_response(notified_weeks, 7, response_id=1)] * 2,
            make_response(
                [{"SE": 202601, "casos_est": "x", "Rt": None}], 8, response_id=2
            ),
            make_response("[]", 8, response_id=3),
        ],
        watch_list=[{"watch_id": n, "geocode": n, "disease": "dengue"} for n in (2, 3)]
        + [{"watch_id": 1, "geocode": 1, "disease": "dengue", **cross_year_range}],
        localities=[
            {
                "geocode": n,
                "state_code": "AA",
                "health_region": "north",
                "population": 50_000,
            }
            for n in (1, 2)
        ],
        **make_model_tables(),
    )

    def run_query(name: str, columns: str, condition: str = "true") -> list[tuple]:
        result_df = (
            COMMANDS[name](spark, data_dir).filter(condition).select(columns.split())
        )
        return sorted(tuple(row.values()) for row in result_df.toArrow().to_pylist())

    return run_query


def test_feature_vectors_follow_model_feature_order(ask):
    [(vector,)] = ask("feature_vectors", "feature_values", "semana = 1")
    assert vector == pytest.approx([math.log(50.5), 25])


def test_recursion_state_uses_last_eight_weeks(ask):
    [(week, history, rt_lag1)] = ask("recursion_state", "semana history rt_lag1")
    assert (week, rt_lag1) == (8, 1.1)
    assert history == pytest.approx([math.log1p(cases) for cases in CASES_2023])


def test_realtime_accuracy_handles_week_53_and_groups_stale_forecasts_separately(
    spark, tmp_path
):
    before_run = {"pulled_at": days_later(-11)}
    after_run = {"pulled_at": days_later(40)}
    fresh_records = [
        make_record(se, "99.5", **before_run) for se in week_keys(202545, 8)
    ]
    fresh_records += [
        make_record(202553, "110", **after_run),
        make_record(202601, "122", **after_run),
    ]
    # This series is missing an indicator from week 28 on, so its forecast origin is week 27.
    stale_records = [
        make_record(se, "99.5", 2, **before_run) for se in week_keys(202520, 8)
    ]
    stale_records.append(make_record(202528, "159", 2, rt=None, **before_run))
    data_dir = write_tables(
        tmp_path, alert_records=fresh_records + stale_records, **make_model_tables()
    )
    result_df = realtime_accuracy(spark, data_dir, [date(2026, 1, 5)])
    # The forecasts are 109 and 119 cases.
    assert sorted(
        map(tuple, result_df.select("horizon", "already_known", "n", "mae").collect())
    ) == [
        (1, False, 1, 1.0),
        (1, True, 1, 50.0),
        (2, False, 1, 3.0),
    ]
