import os
from pathlib import Path

import pytest

from tests.marketplace import Marketplace
from tests.support import create_local_spark_session, settings


def sample_data_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_spark_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_path("sf0.1")


@pytest.fixture
def market(spark, tmp_path) -> Marketplace:
    return Marketplace(spark, tmp_path / "raw")


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins so every operator takes its large-data code path."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
