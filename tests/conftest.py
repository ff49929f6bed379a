import os

import pytest

from rowtide.session import build_local_session
from tests.brute_force.capture import Capture
from tests.builders.odd_capture import EdgeCaseCaptureGenerator
from tests.builders.tables import write_tables
from tests.skew import NUM_TASKS


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession with a deliberately non-UTC time zone, since no result may depend on that setting."""
    session = build_local_session(
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def fleet():
    """Two weeks of CDC data from a fleet of servers."""
    return Capture(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def busy_fleet():
    """Like ``fleet``, but with ten times the data volume."""
    return Capture(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A few hundred synthetic events covering every edge case the jobs are expected to handle."""
    return Capture(
        write_tables(
            tmp_path_factory.mktemp("odd"), **EdgeCaseCaptureGenerator(seed=1).tables
        )
    )


@pytest.fixture(params=["odd", "fleet"])
def capture(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate cluster-scale execution."""
    settings = {
        "spark.sql.shuffle.partitions": NUM_TASKS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)
