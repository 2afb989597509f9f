"""Unsupervised detection of shilling attacks, in which fake accounts promote items in the recommendations.

An attacker can buy aged accounts, rate slowly and choose any filler items, but still needs many top ratings for
the target item, out of line with other users' ratings. The detector therefore learns a baseline for each item
and scores an account mainly by the items to which it gives top ratings.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    when,
)

from corater.functions.instants import to_micros, micros_between, period_number
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import USER_KEY
from corater.sources.workspace import materialize

# Weight of each signal in the score. All except `haste` are summed over the account's top ratings.
#   lockstep  log ratio of the item's top ratings in the period to the number expected from other periods
#   hype      fraction of the item's ratings that are top ratings
#   push      how far the item's non-top ratings fall below the global mean of non-top ratings
#   haste     log of the number of items the account rated per hour
SIGNALS = {"lockstep": 1, "hype": 1, "push": 1 / 2, "haste": 1 / 3}

_PERIOD = timedelta(weeks=4)

# Smoothing pseudocount of average ratings, so rarely rated items don't become outliers by chance.
_PRIOR_RATINGS = 3


def score_accounts(
    ratings: DataFrame, members: DataFrame, min_top_rating: float, threshold: float
) -> DataFrame:
    """Return each user's `n_ratings`, most promoted `target_item`, `SIGNALS`, `is_member`, `score` and `is_suspect`.

    `ratings` must have one row per user and item, with `rated_at`. Accounts without a top rating are never flagged.
    """
    ratings = ratings.withColumn("period", period_number("rated_at", _PERIOD))
    ratings = ratings.withColumn("is_top", col("rating") >= min_top_rating)
    period_signals = materialize(_compute_item_period_signals(ratings), "item-periods")
    item_signal_names = [name for name in SIGNALS if name in period_signals.columns]
    scored_item = struct(
        sum(col(name) * SIGNALS[name] for name in item_signal_names).cast("float"),
        "item_id",
    )
    elapsed_hours = micros_between(F.min("rated_at"), F.max("rated_at")) / to_micros(
        timedelta(hours=1)
    )
    accounts = (
        lookup_join(ratings, period_signals, ["item_id", "period"], USER_KEY)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_ratings"),
            F.max(when(col("is_top"), scored_item))["item_id"].alias("target_item"),
            *(
                F.sum(when(col("is_top"), col(name)).otherwise(0.0)).alias(name)
                for name in item_signal_names
            ),
            log1p(count("*") / (1 + elapsed_hours)).alias("haste"),
        )
        .join(
            members.select("user_id", lit(True).alias("is_member")), "user_id", "left"
        )
        .fillna({"is_member": False})
        .withColumn(
            "score", sum(col(name) * weight for name, weight in SIGNALS.items())
        )
    )
    return accounts.withColumn(
        "is_suspect", isnotnull("target_item") & (col("score") >= threshold)
    )


def exclude_suspect_users(ratings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out ratings from users flagged by `score_accounts`, for model training."""
    return ratings.join(accounts.filter("is_suspect"), "user_id", "left_anti")


def _compute_item_period_signals(ratings: DataFrame) -> DataFrame:
    """Compute a top rating's contribution to `lockstep`, `hype` and `push` for each item and period."""

    def sum_over_item(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("item_id"))

    non_top_rating = when(~col("is_top"), col("rating"))
    baselines = ratings.agg(avg(col("is_top").cast("int")), avg(non_top_rating)).first()
    top_share, non_top_mean = (baseline or 0.0 for baseline in baselines)
    period_stats = ratings.groupBy("item_id", "period").agg(
        count("*").alias("n"),
        count_if("is_top").alias("n_top"),
        F.sum(non_top_mean - non_top_rating).alias("shortfall"),
    )
    n, n_top = col("n"), col("n_top")
    expected_share = (sum_over_item("n_top") - n_top + _PRIOR_RATINGS * top_share) / (
        sum_over_item("n") - n + _PRIOR_RATINGS
    )
    return period_stats.select(
        "item_id",
        "period",
        # Exclude the account's own rating from both counts, and add a pseudocount of 2 to each.
        log((n_top + 1) / ((n - 1) * expected_share + 2)).alias("lockstep"),
        (sum_over_item("n_top") / sum_over_item("n")).alias("hype"),
        greatest(
            sum_over_item("shortfall")
            / (sum_over_item("n") - sum_over_item("n_top") + _PRIOR_RATINGS),
            lit(0.0),
        ).alias("push"),
    )
