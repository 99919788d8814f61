import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.builders import INPUT_TABLES, write_tables
from wattledger.session import build_session
from wattledger.sources.tables import TableFolder
from wattledger.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Far from UTC and with its own DST transitions, to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    """Parametrize a test over a realistic dataset and a small one made almost entirely of edge cases."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that builds a ``TableFolder`` from rows keyed by table name. Other tables are empty."""
    return lambda **table_rows: TableFolder(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **table_rows)
    )


@pytest.fixture
def answer(spark, folder_of):
    """Return a function that runs a predefined query on rows keyed by table name."""
    return lambda query, *args, **table_rows: query(
        spark, folder_of(**table_rows).path, *args
    )


@pytest.fixture
def warehouse_on(spark, tmp_path_factory):
    """Return a factory that creates a warehouse inheriting all tables from a table folder."""
    return lambda path: Warehouse.create(
        spark, str(tmp_path_factory.mktemp("warehouse")), path, INPUT_TABLES
    )


@pytest.fixture
def warehouse_of(folder_of, warehouse_on):
    """Return a factory that creates a warehouse seeded with rows keyed by table name."""
    return lambda **table_rows: warehouse_on(folder_of(**table_rows).path)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session configs, restoring the original values on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
