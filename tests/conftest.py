import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="slotwise-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("slotwise-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001():
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd():
    return f"{data_dir()}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="slotwise-run-")
