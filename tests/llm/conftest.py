import pytest

from forecourt.llm.blocks import FAN_OUT_CONFIG_KEY


@pytest.fixture(scope="session")
def relaying_spark(spark):
    """A session with a low fan-out, so that even a few blocks are routed to shards via relays, as in a large corpus."""
    session = spark.newSession()
    session.conf.set(FAN_OUT_CONFIG_KEY, "4")
    return session
