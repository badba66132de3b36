import os

import pytest

from questframe.operators import combining
from questframe.session import build_session, session_settings

# Tuned for the test workload: thousands of tiny jobs with heavy code generation and little long-lived data.
JVM_OPTIONS = "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone far from UTC so that any result that depends on the session time zone fails a test.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths on small data: many partitions, and salted joins instead of broadcast joins."""
    monkeypatch.setattr(combining, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(combining, "ROWS_PER_SALT", 10)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default settings, and with the large-input code paths forced."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
