"""Basic summaries of the ratings data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from corater.operators import cooccurrence
from corater.operators.ranking import number_rows
from corater.operators.ratings import (
    USER_ITEM_KEY,
    dedupe_ratings,
    deduplicate_ratings,
    filter_valid_ratings,
)
from corater.sources.archive import read_archived_ratings, read_archived_stage
from corater.sources.layouts import USER_VECTORS
from corater.sources.tables import read_table


def highest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest rating and the line count per user and item in the ratings files.

    Columns: `user_id`, `item_id`, `rating`, `n_lines`.
    """
    return deduplicate_ratings(read_archived_ratings(spark, data_dir))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and its review per user and item, breaking ties by highest rating, then event id.

    Null timestamps sort as oldest. Columns: `user_id`, `item_id`, `rating`, `rated_at`, `event_id`, `review`.
    """
    events = filter_valid_ratings(read_table(spark, data_dir, "rating_events"))
    ratings = events.select(*USER_ITEM_KEY, "rating", "rated_at", "event_id", "review")
    return dedupe_ratings(ratings, order_by=["rated_at", "rating", "event_id"])


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by their number of distinct raters.

    Columns: `item_id`, `n_raters`, `diagonal`, `rnk`. `diagonal` is the co-occurrence diagonal including duplicates:
    the sum of each user's squared line count.
    """
    support = (
        deduplicate_ratings(read_archived_ratings(spark, data_dir))
        .groupBy("item_id")
        .agg(
            count("*").alias("n_raters"),
            F.sum(col("n_lines") * col("n_lines")).alias("diagonal"),
        )
    )
    return number_rows(support, [desc("n_raters"), "item_id"], "rnk")


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ordered pairs of entries in each archived user vector, as input for custom pair statistics.

    Self-pairs are included. Columns: `user_id`, `item_a`, `item_b`.
    """
    return cooccurrence.item_pairs(read_archived_stage(spark, data_dir, USER_VECTORS))
