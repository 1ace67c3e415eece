"""Builders for small test input tables. All data is synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from surgecast.sources.tables import SCHEMAS, table_path

NOON = datetime(2026, 1, 10, 12, tzinfo=UTC)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TYPES |= {f"array<{name}>": pa.list_(element) for name, element in _TYPES.items()}
_ids = count(1)


def days_later(days: float) -> datetime:
    return NOON + timedelta(days=days)


def make_record(se, casos_est="10", geocode=1, **others) -> dict:
    """Build a raw record with all feature source columns populated."""
    return {
        "record_id": next(_ids),
        "pull_id": 1,
        "pulled_at": NOON,
        "geocode": geocode,
        "disease": "dengue",
        "se": se if se is None else str(se),
        "casos_est": casos_est,
        **{"tempmed": "25", "umidmed": "70", "p_rt1": "0.5", "rt": "1.1", "nivel": "1"},
        **others,
    }


def week_keys(start_week: int, n_weeks: int) -> list[int]:
    """Return consecutive ``YYYYWW`` keys, assuming 52-week years."""
    year, week = divmod(start_week, 100)
    offsets = range(week - 1, week - 1 + n_weeks)
    return [(year + n // 52) * 100 + n % 52 + 1 for n in offsets]


def seasonal_cases(week_index: int) -> str:
    """Return a case count from a sine wave that spans all risk levels."""
    return f"{260.3 + 250 * math.sin(week_index / 4):.1f}"


def series(start_week: int, n_weeks: int, **others) -> list[dict]:
    """Build one record per week, using :func:`seasonal_cases` unless overridden in ``others``."""
    weeks = enumerate(week_keys(start_week, n_weeks))
    return [
        make_record(se, **{"casos_est": seasonal_cases(index)} | others)
        for index, se in weeks
    ]


def make_week_object(se, casos_est=10, **others) -> dict:
    defaults = {"tempmed": 25.0, "umidmed": 70, "p_rt1": 0.5, "Rt": 1.1, "nivel": 1}
    return {"SE": se, "casos_est": casos_est, **defaults, **others}


def make_response(body, geocode=1, **others) -> dict:
    """Build a raw response, serializing ``body`` as JSON if it is a list."""
    return {
        "response_id": next(_ids),
        "pulled_at": NOON,
        "geocode": geocode,
        "disease": "dengue",
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **others,
    }


def make_payload(without=(), **others) -> str:
    fields = {
        **{"semana_epidemiologica": 12, "ano": 2026},
        **{"Rt_lag1": 1.2, "nivel_lag1": 3, "p_rt1_lag1": 0.9},
        **{f"casos_lag{lag}": 200 - 10 * lag for lag in range(1, 9)},
        **dict.fromkeys(("temp_atual", "temp_lag2", "temp_lag4", "temp_4sem"), 26.5),
        **dict.fromkeys(("umid_atual", "umid_lag2", "umid_lag4"), 75),
        **others,
    }
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def request(text, **others) -> dict:
    return {"request_id": next(_ids), "sent_at": NOON, "payload": text, **others}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(field, _TYPES[dtype]) for field, dtype in fields])
    )


def make_dataframe(spark, name: str, rows: list[dict]):
    """Create a DataFrame from ``rows`` with the schema of the input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_tables(out_dir, added_to: str | None = None, **rows: list[dict]) -> str:
    """Write all input tables, appending ``rows`` to any copied from the ``added_to`` directory."""
    out_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table_rows = (read_rows(added_to, name) if added_to else []) + rows.get(
            name, []
        )
        pq.write_table(
            make_arrow_table(name, table_rows), table_path(str(out_dir), name)
        )
    return str(out_dir)
