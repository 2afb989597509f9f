"""Item-item similarity and association models built from the rating log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lead

from corater.operators.cooccurrence import ITEM_PAIR, cooccurrence
from corater.operators.neighbours import nearest_items
from corater.operators.ranking import rank_within_groups
from corater.operators.ratings import (
    deduplicate_with_first_timestamp,
    count_raters_per_item,
)
from corater.operators.sessions import SESSION_KEY, get_session_items
from corater.operators.similarity import (
    cosine_model,
    compute_pearson_correlation,
    compute_rule_metrics,
)
from corater.plans.inputs import load_dated_events, load_event_ratings
from corater.sources.tables import read_table
from corater.sources.workspace import materialize


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count and cosine similarity of every ordered item pair with a common rater.

    Columns: `item_a`, `item_b`, `cnt`, `weight`. The model is sparse and includes the diagonal.
    """
    return cosine_model(load_event_ratings(spark, data_dir))


def featured_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences for each featured title, along with each co-rated item's total number of raters.

    Columns: `item_a` (the featured title), `item_b`, `cnt` (common raters), `raters_b`.
    """
    ratings = load_event_ratings(spark, data_dir)
    counts = cooccurrence(
        ratings, anchors=read_table(spark, data_dir, "titles").filter("featured")
    )
    return counts.join(
        count_raters_per_item(ratings).toDF("item_b", "raters_b"), "item_b"
    ).select(*ITEM_PAIR, "cnt", "raters_b")


def similar_items(spark: SparkSession, data_dir: str, top_k: int = 20) -> DataFrame:
    """Each item's most similar items, for a 'more like this' shelf.

    Rows: `item_id`, `neighbour_id`, their common raters `cnt`, the cosine `weight`, `rnk`.
    """
    neighbours = nearest_items(load_event_ratings(spark, data_dir), top_k)
    return neighbours.withColumnsRenamed(
        {"item_a": "item_id", "item_b": "neighbour_id"}
    )


def session_similar_items(
    spark: SparkSession, data_dir: str, top_k: int = 20
) -> DataFrame:
    """Like `similar_items`, but count co-occurrences per session instead of per user.

    A session ends after more than 30 minutes of inactivity. Columns: `item_id`, `neighbour_id`, `cnt`, `weight`, `rnk`.
    """
    session_items = materialize(
        get_session_items(load_dated_events(spark, data_dir)), "sessions"
    )
    neighbours = nearest_items(session_items, top_k, by=SESSION_KEY)
    return neighbours.withColumnsRenamed(
        {"item_a": "item_id", "item_b": "neighbour_id"}
    )


def pearson_similarity(
    spark: SparkSession, data_dir: str, min_raters: int = 3
) -> DataFrame:
    """Compute the Pearson correlation of each item pair's rating values over their common raters.

    Columns: `item_a` < `item_b`, `cnt`, `correlation` (null if either item's ratings have zero variance).
    """
    return compute_pearson_correlation(load_event_ratings(spark, data_dir), min_raters)


def association_rules(
    spark: SparkSession, data_dir: str, min_raters: int = 5
) -> DataFrame:
    """Mine 'users who rated a also rated b' rules, with metrics that distinguish association from popularity.

    Columns: `item_a`, `item_b`, `cnt`, `confidence` (the fraction of a's raters who rated b), `lift` (confidence
    divided by the fraction of all users who rated b), `jaccard` (raters of both divided by raters of either).
    """
    return compute_rule_metrics(load_event_ratings(spark, data_dir), min_raters)


def next_items(spark: SparkSession, data_dir: str, top_k: int = 5) -> DataFrame:
    """Return the most frequent next items for each item, with their share of all transitions from it.

    Each user's items are ordered by first rating time. Columns: `item_id`, `next_item`, `cnt`, `share`, `rnk`.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at", "item_id")
    transitions = (
        deduplicate_with_first_timestamp(load_dated_events(spark, data_dir))
        .withColumn("next_item", lead("item_id").over(user_window))
        .filter(isnotnull("next_item"))
        .groupBy("item_id", "next_item")
        .agg(count("*").alias("cnt"))
        .withColumn(
            "share", col("cnt") / F.sum("cnt").over(Window.partitionBy("item_id"))
        )
    )
    return rank_within_groups(
        transitions, ["item_id"], [desc("cnt"), "next_item"], top_k
    )
