"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from surgecast.session import get_session
from tests import builders, odd_rows


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        local_cores=int(os.environ.get("TEST_CORES", 4)), local_memory="6g"
    )
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so test with an unusual UTC offset.
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory) -> str:
    """Copy the small tables and append the edge-case rows from :mod:`tests.odd_rows`."""
    out_dir = tmp_path_factory.mktemp("odd_tables")
    return builders.write_tables(out_dir, added_to=small_tables, **odd_rows.TABLES)
