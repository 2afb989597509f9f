"""Allocation of offers by descending score, with at most one offer per user and an equal quota of users per item.

A greedy pass over the sorted offers is sequential. Its result is the unique stable matching, which deferred acceptance
(Gale and Shapley, 1962) finds in parallel. Each item has a cutoff rank in the offer order. Every user applies for their
best offer within its item's cutoff, and each oversubscribed item tightens its cutoff to the last applicant within its
quota. Each round finalises at least the next item to fill, so the number of rounds is bounded by the number of items.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from corater.operators.ranking import number_rows, rank_within_groups
from corater.operators.ratings import USER_ITEM_KEY
from corater.sources.workspace import materialize


def allocate(offers: DataFrame, quota: int | None = None) -> DataFrame:
    """Return the allocated offers and their `quota`, given candidates with a `score`, unique by `user_id`, `item_id`.

    Offers are ranked by descending score, then ascending user and item. An offer is allocated unless its user already
    has one or its item has reached the quota, which defaults to users per item, rounded up. Users are shuffled once;
    each round scans them and shuffles only counts. The driver holds one cutoff per offered item.
    """
    offers = materialize(offers.select(*USER_ITEM_KEY, "score"), "offers")
    n_offers, n_items = offers.agg(count("*"), count_distinct("item_id")).first()
    ranked = number_rows(offers, [desc("score"), *USER_ITEM_KEY], "turn")
    preferences = sort_array(collect_list(struct("turn", "item_id", "score")))
    users = materialize(
        ranked.repartition("user_id")
        .groupBy("user_id")
        .agg(preferences.alias("wishes")),
        "wishes",
    )
    if quota is None:
        quota = max(-(-users.count() // max(n_items, 1)), 1)
    elif quota < 1:
        raise ValueError("The quota must be at least 1.")

    cutoffs: dict[int, int] = {}
    while updates := _find_quota_cutoffs(
        applications := _get_best_eligible_offers(users, cutoffs),
        quota,
        math.isqrt(n_offers) + 1,
    ):
        cutoffs |= updates
    return applications.select(
        *USER_ITEM_KEY, "score", lit(quota).cast("bigint").alias("quota")
    )


def _get_best_eligible_offers(users: DataFrame, cutoffs: dict[int, int]) -> DataFrame:
    """Return each user's best offer, if any, whose global rank (`turn`) is within its item's cutoff."""
    entries = ", ".join(f"{item_id}L, {cutoff}L" for item_id, cutoff in cutoffs.items())
    cutoff_map = expr(f"CAST(map({entries}) AS map<bigint, bigint>)")
    eligible = F.filter(
        "wishes",
        lambda offer: offer.turn <= coalesce(cutoff_map[offer.item_id], offer.turn),
    )
    return users.select("user_id", inline(F.slice(eligible, 1, 1)))


def _find_quota_cutoffs(
    applications: DataFrame, quota: int, bucket_width: int
) -> dict[int, int]:
    """Map each item with more than `quota` applicants to the global rank (`turn`) of the last one within the quota.

    Applicants are skewed towards a few items, so a full sort per item is avoided. A histogram of ranks locates the
    bucket containing the cutoff, and only that bucket is sorted.
    """
    bucketed = applications.selectExpr(
        "item_id", "turn", f"turn div {bucket_width} AS bucket"
    )
    item_window = Window.partitionBy("item_id")
    n_preceding = F.sum("count").over(item_window.orderBy("bucket")) - col("count")
    histogram = bucketed.groupBy("item_id", "bucket").count()
    histogram = histogram.withColumns(
        {"room": quota - n_preceding, "n_applicants": F.sum("count").over(item_window)}
    )
    cutoff_buckets = histogram.filter(
        (col("n_applicants") > quota) & col("room").between(1, col("count"))
    )
    # Safe to broadcast: each item has at most one cutoff bucket.
    ranked = rank_within_groups(
        bucketed.join(broadcast(cutoff_buckets), ["item_id", "bucket"]),
        ["item_id"],
        ["turn"],
    )
    return dict(ranked.filter("rnk = room").select("item_id", "turn").collect())
