import os
from pathlib import Path

import pytest

from platewise.session import build_local_session
from tests import awkward
from tests.support import LARGE_DATA_CONF, configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={spark_dir}",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Use a non-UTC zone with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_local_session(4, conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["sample", "awkward", "awkward_as_if_large"])
def any_dir(request, awkward_dir) -> str:
    """Run a test on sample data, and on edge-case data via the small- and large-input code paths."""
    if request.param == "awkward_as_if_large":
        request.getfixturevalue("as_if_large")
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    return awkward_dir
