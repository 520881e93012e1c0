import pytest

from ebbline.llm.frames import BROADCAST_BYTES_CONF_KEY
from ebbline.operators.skew import MIN_SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def cramped(spark):
    """A session that forces the large-data code paths: no broadcasts, low skew threshold, tiny Arrow batches."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF_KEY, "0")
    session.conf.set(MIN_SLICE_ROWS_SETTING, "8")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)
