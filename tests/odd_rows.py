"""Edge-case rows for every input table. All data, including the malformed strings, is synthetic."""

import json
from datetime import UTC, datetime

from tests.builders import (
    NOON,
    days_later,
    make_payload,
    make_record,
    request,
    make_response,
    series,
    week_keys,
    make_week_object,
)

_EDGE_CASE_VALUES = [
    "",
    "  ",
    "nan",
    "1d",
    "1_000",
    "1,5",
    "1e15",
    "5\n",
    "\t5",
    "１２",
    "0x1F",
    ".",
    "-",
    None,
]
_INVALID_WEEK_KEYS = [
    None,
    "",
    "2023-05",
    "202354",
    "202300",
    "202305.0",
    "+02305",
    "202305\n",
    "２０２３０５",
]
_CUTOFF = datetime(2026, 3, 1, tzinfo=UTC)
_RUN_DATE = datetime(2026, 2, 2, tzinfo=UTC)

_DUPLICATE_RECORD = make_record(202310, "77", pulled_at=days_later(1))
_RECORDS = [
    *series(202230, 60),
    *[_DUPLICATE_RECORD] * 30,
    # Revisions within and across hours, tied timestamps, late arrivals and retracted weeks.
    *[
        make_record(202311, str(n // 2), pulled_at=days_later(n / 50))
        for n in range(1, 12)
    ],
    *[make_record(202312, text) for text in ("12", " 12.0", "1.3e1")],
    make_record(202313, "999", pulled_at=days_later(-9)),
    make_record(202314, "NA", pulled_at=_CUTOFF, casos="5"),
    make_record(202315, "-1", pulled_at=days_later(70)),
    make_record(202335, "31.7", pulled_at=days_later(2), rt=None),
    make_record(202338, "44.4", pulled_at=_RUN_DATE),
    *[make_record(se, pulled_at=days_later(80)) for se in _INVALID_WEEK_KEYS],
    *[make_record(se, geocode=2) for se in _INVALID_WEEK_KEYS],
    *[
        make_record(se, text, geocode=3)
        for se, text in zip(week_keys(202301, 20), _EDGE_CASE_VALUES)
    ],
    *series(202301, 7, geocode=4),
    *series(202301, 20, geocode=5, umidmed=None),
    *series(202301, 20, geocode=6, rt="NA"),
    *series(202245, 30, geocode=7, casos_est="0", disease="zika"),
    # Leading, interior and trailing gaps in climate data, and indicators missing in recent weeks.
    *series(202540, 9, geocode=8, tempmed=None),
    *[
        make_record(se, "5.", 8, tempmed=text)
        for se, text in ((202549, "-.5"), (202550, "x"))
    ],
    *[
        make_record(se, "+6", 8, tempmed=text)
        for se, text in ((202551, ".5"), (" 202553 ", None))
    ],
    *series(202601, 9, geocode=8, tempmed=None, nivel=None),
    make_record(202610, "3", 8, tempmed="31", nivel=None, pulled_at=days_later(60)),
    *series(201545, 30, geocode=9, disease="Dengue"),
    *series(202040, 13, geocode=10),
    make_record(202053, "8.5", geocode=10),
    *[
        make_record(se, geocode=11)
        for se in ("000001", "202153", "202201", "202203", "999953")
    ],
]

_VALID_BODY = json.dumps([make_week_object(202601)])
_INVALID_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    "[null]",
    "[1]",
    "[[]]",
    "[{}]",
    "<html>",
]
_INVALID_BODIES += [_VALID_BODY[:-1], _VALID_BODY[1:-1], _VALID_BODY.replace('"', "'")]
_INVALID_BODIES += [
    _VALID_BODY + "x",
    _VALID_BODY + "]",
    f"{_VALID_BODY},{_VALID_BODY}",
]


def _make_pull_response(cases: float, **overrides) -> dict:
    return make_response(
        [make_week_object(se, cases) for se in week_keys(202601, 9)], 12, **overrides
    )


_RESPONSES = [
    *[make_response(body, geocode=13) for body in _INVALID_BODIES],
    *[
        make_response(_VALID_BODY, geocode=14, http_status=status)
        for status in (None, 399, 400, 503)
    ],
    make_response([make_week_object(202601), make_week_object(202305.0)]),
    make_response([{"SE": 202601, "Casos": 3, "notes": {"casos": 3}}]),
    make_response([{"se": 202601, "casos": 3}]),
    make_response([{"SE": " 202311 ", "casos": "4", "rt": 2, "tempmed": None}]),
    make_response(
        [{"SE": 202312, "casos": 4}, {"SE": 201501, "casos": 5, "casos_est": None}]
    ),
    make_response(
        [
            make_week_object(202313, 1),
            make_week_object(202313, -2, tempmed=[1], nivel=True),
        ]
    ),
    # One series with level changes, tied timestamps, a failed pull and a late-arriving pull.
    *[
        _make_pull_response(cases, pulled_at=days_later(day))
        for cases, day in ((3.3, 0), (3.4, 1), (950.5, 1))
    ],
    _make_pull_response(3.3, pulled_at=days_later(2), http_status=500),
    *[_make_pull_response(3.6, pulled_at=days_later(3))] * 3,
    _make_pull_response(960.5, pulled_at=days_later(0.5)),
]

_PAYLOADS = [
    None,
    "",
    "[]",
    "{}",
    f"[{make_payload()}]",
    make_payload()[:-1],
    make_payload() + "}",
    make_payload() * 2,
]
_PAYLOADS += [
    make_payload(without=("Rt_lag1", "nivel_lag1", "p_rt1_lag1")),
    make_payload(without=("Rt_lag1",), rt_lag1="junk"),
    make_payload(without=("ano",)),
    make_payload(Rt_lag1=None),
    make_payload(casos_lag8=-1),
    make_payload(casos_lag1=" 1.5e2 ", temp_atual=-3),
    make_payload(umid_atual=True),
    *[
        make_payload(semana_epidemiologica=week)
        for week in (0, 26, 53, "52.0", 54, 1.5)
    ],
]
_REQUESTS = [
    *map(request, _PAYLOADS),
    *[request(make_payload(), sent_at=days_later(0.499999))] * 4,
    request(make_payload(), sent_at=days_later(0.5)),
]

_WEEK_RANGES = [
    (None,) * 4,
    (2023, 5, 2023, 9),
    (2024, 1, 2023, 1),
    (None, 40, 2022, None),
]
_WATCH_LIST_ROWS = [
    {"watch_id": 100 * geocode + n, "geocode": geocode, "disease": "dengue"}
    | dict(zip(("ey_start", "ew_start", "ey_end", "ew_end"), bounds))
    for geocode in (1, 2, 4, 8, 10, 99)
    for n, bounds in enumerate([*_WEEK_RANGES, (0, 0, 2_000_000_000, 99)])
]

_LOCALITIES = [
    {"geocode": 1, "municipio": "São Um", "state_code": "all", "population": 0},
    {"geocode": 8, "health_region": "north", "population": 1000},
]

# Used for a model set with just one single-leaf model, and for an orphaned tree.
_SINGLE_LEAF_TREE = {
    **{"tree_no": 0, "split_feature": [-1], "threshold": [0.0], "yes_child": [-1]},
    **{"no_child": [-1], "leaf_value": [0.25], "gain": [0.0], "cover": [9]},
}
_MODEL_METADATA = {
    "saved_at": NOON,
    "base_score": 1.0,
    "n_trees": 1,
    "features": ["log_lag2", "sem_cos"],
}

TABLES = {
    "alert_records": _RECORDS,
    "alert_responses": _RESPONSES,
    "forecast_requests": _REQUESTS,
    "watch_list": _WATCH_LIST_ROWS,
    "localities": _LOCALITIES,
    "saved_models": [
        {
            "model_id": 1,
            "model_set": "Production/it's",
            "horizon": 0,
            **_MODEL_METADATA,
        },
        {"model_id": 2, "model_set": "treeless", "horizon": 4, **_MODEL_METADATA},
    ],
    "model_trees": [
        {"model_id": 1, **_SINGLE_LEAF_TREE},
        {"model_id": 3, **_SINGLE_LEAF_TREE},
    ],
}
