import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fxmill.operators.chunks import CHUNK_ROWS_SETTING
from fxmill.operators.lookup import BROADCAST_ROWS_SETTING
from fxmill.session import start_session
from tests import awkward
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        cores=4,
        settings={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    """Exercise the large-input code paths on small inputs by forcing many chunks and disabling broadcasts."""
    with settings(spark, {CHUNK_ROWS_SETTING: "150", BROADCAST_ROWS_SETTING: "0"}):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_dir")
