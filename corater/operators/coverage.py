"""Lazy greedy maximum coverage: select a small set of items that covers the most users.

An item's marginal gain (its number of uncovered raters) never increases (Minoux, 1978). Items are therefore selected
from a shortlist of top candidates, using user counts per distinct combination of shortlisted items. The ratings are
rescanned only when the best candidate no longer beats the last known gain of every item outside the shortlist.
The result is identical to that of the standard greedy algorithm.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
)

from corater.operators.dense import is_in_catalog
from corater.operators.ratings import USER_ITEM_KEY, count_raters_per_item
from corater.sources.workspace import materialize


def select_greedy_cover(
    ratings: DataFrame, max_items: int, shortlist_size: int = 128
) -> DataFrame:
    """Greedily select up to `max_items` items by number of uncovered raters, breaking ties by lowest item ID.

    Returns `rnk` (1-based), `item_id`, `n_raters` (all raters), `n_new` (newly covered raters) and `coverage`
    (cumulative fraction of users covered). Stops early once all users are covered. `ratings` must have one row per
    user and item and should be materialized. `shortlist_size` affects performance only.
    """
    gain_by_item = dict(
        islice(
            _iter_greedy_picks(ratings.select(*USER_ITEM_KEY), shortlist_size),
            max(max_items, 0),
        )
    )
    rows = []
    n_covered = 0
    if gain_by_item:
        n_users = ratings.select("user_id").distinct().count()
        rater_counts = dict(
            count_raters_per_item(
                ratings.filter(is_in_catalog(np.array([*gain_by_item])))
            ).collect()
        )
        for rank, (item, gain) in enumerate(gain_by_item.items(), 1):
            n_covered += gain
            rows.append((rank, item, rater_counts[item], gain, n_covered / n_users))
    schema = (
        "rnk bigint, item_id bigint, n_raters bigint, n_new bigint, coverage double"
    )
    return ratings.sparkSession.createDataFrame(rows, schema)


def _iter_greedy_picks(
    uncovered_ratings: DataFrame, shortlist_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (item ID, marginal gain) in greedy selection order, given the ratings of uncovered users."""
    while top_gains := _get_top_gains(
        uncovered_ratings.withColumn("n_users", lit(1)), shortlist_size + 1
    ):
        candidates, best_excluded = (
            top_gains[:shortlist_size],
            top_gains[shortlist_size:],
        )
        shortlist_ratings = uncovered_ratings.filter(
            is_in_catalog(np.array([item for _, item in candidates]))
        )
        histories = shortlist_ratings.groupBy("user_id").agg(
            sort_array(collect_list("item_id")).alias("items")
        )
        combinations = materialize(
            histories.groupBy("items").agg(count("*").alias("n_users")), "combinations"
        )
        selected_items = []
        while candidates and (best := candidates[0]) == min(candidates + best_excluded):
            selected_items.append(best[1])
            yield best[1], -best[0]
            remaining = combinations.filter(
                ~arrays_overlap("items", lit(selected_items))
            )
            candidates = _get_top_gains(
                remaining.withColumn("item_id", explode("items")), 1
            )
        covered_users = uncovered_ratings.filter(
            is_in_catalog(np.array(selected_items))
        ).select("user_id")
        uncovered_ratings = materialize(
            uncovered_ratings.join(covered_users, "user_id", "left_anti"), "unreached"
        )


def _get_top_gains(user_counts: DataFrame, limit: int) -> list[tuple[int, int]]:
    """Return (negated gain, item ID) for the top `limit` items by total `n_users`, highest gain first."""
    gains = (
        user_counts.groupBy("item_id")
        .agg((-F.sum("n_users")).alias("negated_gain"))
        .select("negated_gain", "item_id")
    )
    return list(map(tuple, gains.orderBy(*gains.columns).take(limit)))
