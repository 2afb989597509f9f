"""Percentiles of each item's scores over all users who have it as a candidate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, get, lit, percentile_approx, posexplode

from corater.operators.scoring import candidate_scores

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def compute_score_quantiles(
    ratings: DataFrame, weights: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return an approximate percentile `cutoff` per item and `pct`, taken from the item's `n_users` scores."""
    cutoffs = percentile_approx("score", [pct / 100 for pct in percentiles], _ACCURACY)
    item_stats = (
        candidate_scores(ratings, weights).groupBy("item_id").agg(count("*"), cutoffs)
    )
    exploded = item_stats.toDF("item_id", "n_users", "cutoffs").select(
        "*", posexplode("cutoffs").alias("place", "cutoff")
    )
    return exploded.select(
        "item_id",
        get(lit(list(percentiles)), "place").alias("pct"),
        "n_users",
        "cutoff",
    )
