import os
from pathlib import Path

import pytest

from tallyfleet.schemas import CENTRAL_TABLES, INPUT_TABLES
from tallyfleet.session import build_session
from tallyfleet.sources.warehouse import Warehouse
from tests.helpers import write_table
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # A time zone with a half-hour offset and DST exposes code that does not use UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_table(folder, table, [])
    return str(folder)


@pytest.fixture(scope="module", params=["snapshot", "odd_snapshot", "empty_snapshot"])
def any_snapshot(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def odd_warehouse(warehouse, odd_snapshot) -> Warehouse:
    warehouse.adopt(odd_snapshot, *CENTRAL_TABLES)
    return warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
