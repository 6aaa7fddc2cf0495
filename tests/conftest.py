import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from rosterfold.runtime.session import get_session, overridden
from rosterfold.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so the tests run in an unusual one.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark SQL settings and size limits until the test ends."""
    with ExitStack() as stack:

        def apply_overrides(settings: dict) -> None:
            conf = {
                getattr(key, "setting", key): str(value)
                for key, value in settings.items()
            }
            stack.enter_context(overridden(spark, conf))

        yield apply_overrides
