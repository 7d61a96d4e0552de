import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.messages import Feed
from tillstream.session import build_session
from tillstream.sources.landing import LandingArea
from tillstream.storage.workspace import Workspace
from tillstream.streaming.tuning import STATE_PARTITIONS_KEY, get_bounded_input_settings

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.shuffle.partitions": "8",
            STATE_PARTITIONS_KEY: "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the recorded tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def recorded_dir(data_root) -> str:
    """Return the directory of the recorded tables at the smallest scale factor."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    root = (tmp_path / "workspace").as_uri()
    return Workspace(spark, root, get_bounded_input_settings(spark, 0, root))


@pytest.fixture
def orders(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "order_events")


@pytest.fixture
def payments(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "payment_events")


@pytest.fixture
def records(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "topic_records")


@pytest.fixture
def landing(spark, tmp_path) -> LandingArea:
    return LandingArea(spark, str(tmp_path / "landing"))


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
