import os
from pathlib import Path

import pytest

from tallywright.session import build_session, settings
from tests.awkward import generate_edge_case_tables
from tests.building import MASTER_DATA_ROWS, write_tables
from tests.running import LARGE_DATA_CONF


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("tests", local_conf)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=2, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def business(tmp_path):
    """Return a factory that writes the given tables, with default master data, one product and one customer."""

    def write_source_tables(name: str = "source", **tables: list[dict]) -> str:
        defaults = dict(
            master_entry=MASTER_DATA_ROWS,
            product=[dict(available=10)],
            customer_feed=[dict(id_number="007")],
        )
        return write_tables(tmp_path / name, **defaults | tables)

    return write_source_tables


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield
