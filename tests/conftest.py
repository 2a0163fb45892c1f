import os
from pathlib import Path

import pytest

from kerbline.session import build_session
from tests.support.awkward_city import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour UTC offset and a DST change on 9 March expose any session time zone dependency.
        "spark.sql.session.timeZone": "America/St_Johns",
        # On inputs this small, JIT compilation and file checksums cost more than the work itself.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("kerbline-tests", "local[*]", spark_conf, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(params=["sample_data", "awkward_data"])
def any_data(request) -> str:
    return request.getfixturevalue(request.param)
