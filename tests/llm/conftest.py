import pytest

from wickline.llm.counting import BLOCK_BYTES_SETTING
from wickline.llm.divergence import SHARD_CELLS_SETTING, TILE_SOURCES_SETTING
from wickline.llm.jaccard import TILE_SETS_SETTING
from wickline.llm.parcels import FAN_OUT_CONFIG_KEY
from wickline.operators.lookup import BROADCAST_BYTES_CONFIG_KEY, SALT_ROWS_CONFIG_KEY


@pytest.fixture(scope="session")
def crowded(spark):
    """Session that forces large-scale code paths on a small corpus: many blocks, tiles, batches and shuffles."""
    session = spark.newSession()
    session.conf.set(BLOCK_BYTES_SETTING, "20000")
    session.conf.set(TILE_SETS_SETTING, "8")
    session.conf.set(FAN_OUT_CONFIG_KEY, "4")
    session.conf.set(SHARD_CELLS_SETTING, "300")
    session.conf.set(TILE_SOURCES_SETTING, "5")
    session.conf.set(BROADCAST_BYTES_CONFIG_KEY, "0")
    session.conf.set(SALT_ROWS_CONFIG_KEY, "5")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["spark", "crowded"])
def session(request):
    return request.getfixturevalue(request.param)
