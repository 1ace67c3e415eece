"""Helpers for comparing query results with each other and with DuckDB."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surgecast.duckdb_sql import load_statements
from surgecast.sources.tables import SCHEMAS, table_path

STATEMENTS = load_statements()


def expected_result(name: str, data_dir: str) -> pa.Table:
    """Run the DuckDB statement ``name`` against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = table_path(data_dir, table)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(STATEMENTS[name]))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    return table.sort_by(sort_keys) if sort_keys else table


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual), pc.list_value_length(expected), name
        )
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_timestamp(actual.type):
        _assert_same_values(actual.cast(pa.int64()), expected.cast(pa.int64()), name)
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        assert actual.is_null().equals(expected.is_null()), name
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-10, err_msg=name
        )
    else:
        assert actual.type == expected.type, name
        np.testing.assert_array_equal(
            actual.to_pylist(), expected.to_pylist(), err_msg=name
        )
