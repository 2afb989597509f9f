"""Backfill historical logs with point-in-time model scores, without data leakage from later ratings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, struct

from corater.functions.instants import period_number
from corater.operators.partitioning import salted_join
from corater.operators.ratings import USER_ITEM_KEY, filter_valid_ratings
from corater.operators.replay import compute_point_in_time_ranks
from corater.sources.tables import read_table
from corater.sources.workspace import materialize

_DAY = timedelta(days=1)


def backfill_impressions(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each distinct impression's point-in-time rank from rating events received before its UTC day began."""
    lookup_key = struct(*USER_ITEM_KEY, "day").alias("showing")
    keyed_impressions = impressions.withColumn(
        "day", period_number("shown_at", _DAY)
    ).select("impression_id", lookup_key)
    keyed_impressions = materialize(keyed_impressions.distinct(), "impressions")
    ratings = filter_valid_ratings(events).withColumn(
        "known_from", period_number("received_at", _DAY) + 1
    )
    ranks = compute_point_in_time_ranks(
        materialize(keyed_impressions.select("showing.*").distinct(), "showings"),
        ratings,
    )
    model_date = date_from_unix_date(col("day").cast("int")).alias("model_date")
    ranks = ranks.select(lookup_key, model_date, "status", "score", "rnk")
    return salted_join(keyed_impressions, ranks, ["showing"], ["impression_id"]).drop(
        "showing"
    )


def replay_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shown title's score and rank for its user, using only the ratings received before that day.

    Columns: `impression_id`, `model_date`, `status`, `score`, `rnk`. The last two are null unless the status is
    `candidate`; the other statuses are `unknown_user`, `unknown_item`, `rated` and `unrelated`.
    """
    return backfill_impressions(
        *(
            read_table(spark, data_dir, name)
            for name in ("impressions", "rating_events")
        )
    )
