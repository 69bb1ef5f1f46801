import os

import pytest

from tests.awkward import write_edge_case_tables
from tests.building import write_data_folder
from wickwork.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST, because results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty datasets, keyed by name."""
    sample_dirs = {
        scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    return sample_dirs | {
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }
