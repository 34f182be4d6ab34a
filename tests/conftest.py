from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count

import pytest

from tests.planning import LARGE_SCALE_CONF
from tests.shops import generate_edge_case_shop, write_shop
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with DST to catch naive timestamps that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Warsaw",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_shop(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_shop(tmp_path):
    """Return a factory that writes a shop export from the rows given for each table.

    Omitted tables are empty and omitted columns are null.
    """
    export_ids = count()
    return lambda **tables: write_shop(tmp_path / f"export{next(export_ids)}", **tables)


@pytest.fixture
def state_dir(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(options):
        original_conf = {key: spark.conf.get(key, None) for key in options}
        for key, value in options.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(configured):
    with configured(LARGE_SCALE_CONF):
        yield


@pytest.fixture
def few_partitions(configured):
    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield
