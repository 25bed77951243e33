import os

import pytest

from tests import market
from wickline.operators.lookup import BROADCAST_BYTES_CONFIG_KEY, SALT_ROWS_CONFIG_KEY
from wickline.operators.segments import SEGMENT_ROWS_SETTING
from wickline.session import build_session


@pytest.fixture(scope="session")
def spark():
    # The tests run many short jobs, so the JVM's optimizing JIT compiler only adds overhead.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """Session that forces large-scale code paths on small data: segmented series, salted joins and many Arrow batches.

    It also uses an unusual time zone and disables adaptive query execution, since results must not depend on either.
    """
    session = spark.newSession()
    session.conf.set(SEGMENT_ROWS_SETTING, "57")
    session.conf.set(BROADCAST_BYTES_CONFIG_KEY, "0")
    session.conf.set(SALT_ROWS_CONFIG_KEY, "5")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory containing a small market dataset with edge-case rows in every table."""
    return market.write_tables(
        tmp_path_factory.mktemp("odd"), **market.edge_case_tables()
    )
