import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.comparing import sql_settings
from tillwright.session import build_session
from tillwright.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark SQL settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(sql_settings(spark, settings))
