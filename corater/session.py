"""Spark session setup for command-line jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

_TIME_ZONE = "spark.sql.session.timeZone"


def get_or_create_session(name: str) -> SparkSession:
    """Return the active session, or create one in UTC unless `spark-submit` or `spark-defaults.conf` overrides it."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(f"corater {name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.conf.set(_TIME_ZONE, SparkConf().get(_TIME_ZONE, "UTC"))
    return spark
