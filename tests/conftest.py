import os
import uuid

import pytest

from threadmill.plans.shared import allocate_scratch_sql_table
from threadmill.session import get_session, using_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # On small test data, the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def like_large_data(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def database(spark):
    return allocate_scratch_sql_table(spark, "unused")[0]


@pytest.fixture
def table_name():
    return f"t_{uuid.uuid4().hex[:12]}"
