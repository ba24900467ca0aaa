import os

import pytest

from logflow.session import session_builder
from tests.awkward import write_edge_case_tables
from tests.support import NO_BROADCAST_CONF, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("logflow tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Path to a sample dataset large enough to test estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so that every join is planned as it would be for large tables."""
    with session_settings(spark, NO_BROADCAST_CONF):
        yield
