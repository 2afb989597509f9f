"""Approximate analytics jobs for cases where exact results are too expensive to compute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corater.operators.estimates import (
    find_frequent_pairs,
    build_monthly_rater_sketches,
    estimate_distinct_raters,
    estimate_cosine_similarity,
)
from corater.operators.quantiles import compute_score_quantiles
from corater.operators.similar_users import (
    find_nearest_users,
    find_near_duplicate_users,
)
from corater.operators.similarity import cosine_model
from corater.plans.inputs import load_dated_events, load_event_ratings
from corater.sources.stored import publish
from corater.sources.workspace import scratch_path


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct rater counts per item from persisted sketches.

    Columns: `item_id`, `period` (`YYYY-MM` or `all`), `raters` (standard error of about 1%).
    """
    sketches = publish(
        build_monthly_rater_sketches(load_dated_events(spark, data_dir)),
        scratch_path(spark, "sketches"),
    )
    return estimate_distinct_raters(sketches)


def approx_similarity(
    spark: SparkSession,
    data_dir: str,
    min_weight: float = 0.15,
    skipped_share: float = 0.02,
) -> DataFrame:
    """Find highly similar item pairs, estimating cosine similarity from compact signatures of each item's raters.

    Columns: `item_a` < `item_b`, `weight`. Signatures depend only on user ids, so results are deterministic.
    See `estimate_cosine_similarity` for `skipped_share`.
    """
    similarities = estimate_cosine_similarity(
        load_event_ratings(spark, data_dir), skipped_share=skipped_share
    )
    return similarities.filter(col("weight") >= min_weight)


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.00025
) -> DataFrame:
    """Find the most frequently co-rated item pairs without maintaining a count for every pair.

    Columns: `item_a` < `item_b`, `cnt`, `total` (over all pairs). Infrequent pairs are dropped; the returned
    counts are exact.
    """
    return find_frequent_pairs(load_event_ratings(spark, data_dir), min_share)


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate each item's score percentiles across users, for use as recommendation thresholds.

    Columns: `item_id`, `pct`, `n_users` (exact count of users with the item as a candidate), `cutoff` (rank error
    within 0.05%).
    """
    ratings = load_event_ratings(spark, data_dir)
    return compute_score_quantiles(ratings, cosine_model(ratings), percents)


def approx_twin_users(
    spark: SparkSession, data_dir: str, min_items: int = 10
) -> DataFrame:
    """Find near-duplicate users, who share at least 80% of their items and so inflate co-occurrence counts.

    Columns: `user_a` < `user_b`, `n_common`, `jaccard`. There are no false positives, and the worst-case false
    negative rate is about 0.1%.
    """
    return find_near_duplicate_users(load_event_ratings(spark, data_dir), min_items)


def approx_nearest_users(
    spark: SparkSession, data_dir: str, top_k: int = 10
) -> DataFrame:
    """Find each user's approximate nearest neighbours by cosine similarity of their item sets.

    Columns: `user_id`, `rnk`, `neighbour_id`, `similarity`. Similarities are exact, but a closer neighbour may be
    missed.
    """
    return find_nearest_users(load_event_ratings(spark, data_dir), top_k)
