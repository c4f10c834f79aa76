import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="urna-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("urna-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
