import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from corater.settings import MAX_BROADCAST_ROWS, MAX_DENSE_ITEMS, TILE_ROWS

# Low thresholds that force small test inputs to use the plans for large catalogs, long histories and hot keys.
LARGE_SCALE_SETTINGS = {
    MAX_DENSE_ITEMS.key: "0",
    MAX_BROADCAST_ROWS.key: "0",
    TILE_ROWS.key: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.default.parallelism", "3")
        # The next three settings reduce planning and compilation time, which dominates for thousands of tiny queries.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        # Use a large UTC offset so that any job that depends on the session time zone fails.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def either_spark(request):
    """Run a test with both the default and the large-scale Spark session."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])
