import os
from pathlib import Path

import pytest

from barloom.session import local_session

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_CONFIG = {
    "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    session = local_session(
        8, {**FAST_STARTUP_CONFIG, "spark.sql.warehouse.dir": warehouse}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
