import os

import pytest

from rosterlake.session import build_session
from rosterlake.warehouse import Warehouse
from tests.odd_extract import make_edge_case_datasets
from tests.support import settings, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional-hour UTC offset with DST exposes any session time zone dependence.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A sample extract of about 500 employees."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """A sample extract that is large enough to evaluate models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """A small extract of edge cases and malformed rows."""
    return write_extract(tmp_path_factory.mktemp("odd"), **make_edge_case_datasets())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """An extract in which every dataset is empty."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcasts so that joins are planned as if both sides were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
