import pytest

from dewline import tuning
from dewline.llm import staging
from tests.llm import corpora


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session that splits small corpora into many blocks and shards, with no broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set(tuning.GROUP_ROWS, "40")
    session.conf.set(staging.BLOCK_BYTES_CONF, "4000")
    session.conf.set(staging.BROADCAST_ROWS_CONF, "1")
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    """Parametrize a test over both sessions, which must produce identical results."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_corpus():
    return corpora.edge_case_corpus()
