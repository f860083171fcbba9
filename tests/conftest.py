"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from deedwright.plans.shared_sql import USABLE_DELIVERIES, USABLE_SALES
from deedwright.runtime import CHECKPOINT_SETTING, session_settings
from deedwright.session import session_builder
from tests import made_up
from tests.support import LARGE_TABLE_CONF, run_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("deedwright-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(params=["as-small", "as-large"])
def either_plan(request, spark):
    """Run a test with both the small-table and large-table query plans."""
    with session_settings(
        spark, LARGE_TABLE_CONF if request.param == "as-large" else {}
    ):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    """Run a test against both the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def usable(data_dir):
    """Load the standard dataset's usable registered sales into pandas."""
    return run_sql(data_dir, f"FROM {USABLE_SALES}").to_pandas()


@pytest.fixture(scope="session")
def usable_incoming(data_dir):
    """Load the standard dataset's usable incoming sales into pandas, deduplicated by delivery."""
    return run_sql(data_dir, f"FROM {USABLE_DELIVERIES}").to_pandas()
