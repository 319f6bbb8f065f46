import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("accesslens-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def messages_df(spark, values):
    """A topic of made-up messages: ``seq`` is the 1-based position of each value."""
    rows = [(i + 1, 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "seq bigint, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
    )
