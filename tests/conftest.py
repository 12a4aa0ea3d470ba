import os
import tempfile

import pytest

from starcube.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starcube-test-")
    session = build_session(
        "local[4]", app_name="starcube-tests", shuffle_partitions=4,
        extra_conf={"spark.sql.warehouse.dir": f"{scratch}/spark-warehouse",
                    "spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
