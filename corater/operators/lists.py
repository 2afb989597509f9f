"""Recommendation lists for specific use cases: requests, baskets, cold-start users and muted genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
)

from corater.operators.partitioning import lookup_join, salted_join
from corater.operators.ranking import number_rows, rank_within_groups
from corater.operators.ratings import (
    USER_ITEM_KEY,
    USER_KEY,
    count_items_per_user,
    count_raters_per_item,
    tagged_union,
    union_all,
)
from corater.operators.scoring import rank_unseen, join_source_items
from corater.sources.workspace import materialize

_UNLIMITED = 2**63 - 1


def answer_requests(
    requests: DataFrame, ratings: DataFrame, weights: DataFrame
) -> DataFrame:
    """Return the user's `top_k` candidates for each request, or all candidates if `top_k` is null.

    Only requested users are scored, once each and only up to their largest requested `top_k`.
    """
    requests = requests.select(
        "request_id", "user_id", coalesce("top_k", lit(_UNLIMITED)).alias("length")
    )
    requests = requests.filter(isnotnull("user_id") & (col("length") > 0))
    user_limits = requests.groupBy("user_id").agg(F.max("length").alias("depth"))
    recommendations = rank_unseen(
        ratings.join(user_limits, "user_id"),
        weights,
        by=["user_id", "depth"],
        depth="depth",
    )
    responses = salted_join(requests, recommendations, USER_KEY, ["request_id"]).filter(
        "rnk <= length"
    )
    return responses.select("request_id", *USER_ITEM_KEY, "score", "rnk")


def complete_baskets(requests: DataFrame, weights: DataFrame, top_k: int) -> DataFrame:
    """Recommend items for each request, treating each distinct item in its `basket` as a rating of 1."""
    basket_items = requests.select(
        "request_id", explode(array_distinct(array_compact("basket"))).alias("item_id")
    )
    return rank_unseen(
        basket_items.withColumn("rating", lit(1.0)), weights, top_k, by=["request_id"]
    )


def explode_item_genres(titles: DataFrame) -> DataFrame:
    """Return one row per `item_id` and distinct `genre`."""
    return titles.select(
        "item_id", explode(array_distinct(array_compact("genres"))).alias("genre")
    )


def rank_eligible_items(
    ratings: DataFrame,
    weights: DataFrame,
    titles: DataFrame,
    members: DataFrame,
    top_k: int,
) -> DataFrame:
    """Rank available titles, excluding each user's muted genres. Excluded titles still contribute to scores.

    Blocked titles are computed once per combination of genres rather than once per user.
    """
    available = titles.filter("available")
    weights = weights.join(
        available.select(col("item_id").alias("item_b")), "item_b", "left_semi"
    )
    muted_genres = array_sort(array_distinct(array_compact("muted_genres")))
    muted_by_user = members.select("user_id", muted_genres.alias("muted")).filter(
        size("muted") > 0
    )
    genre_sets = (
        muted_by_user.select("muted").distinct().withColumn("genre", explode("muted"))
    )
    blocked = genre_sets.join(explode_item_genres(available), "genre").select(
        "muted", "item_id"
    )
    ratings = ratings.join(muted_by_user, "user_id", "left").withColumn(
        "muted", coalesce("muted", array())
    )
    return rank_unseen(
        ratings, weights, top_k, by=["user_id", "muted"], blocked=blocked
    ).drop("muted")


def rank_by_popularity(ratings: DataFrame) -> DataFrame:
    """Return `item_id`, `n_raters` and a 1-based popularity rank in `place`, breaking ties by lowest id."""
    return number_rows(
        count_raters_per_item(ratings), [desc("n_raters"), "item_id"], "place"
    )


def recommend_popular_items(
    users: DataFrame, excluded: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's `top_k` items from `rank_by_popularity`, ranked in `rnk`, skipping their `excluded` items.

    For a user with n excluded items, only the first n + `top_k` ranks need to be looked up.
    """
    excluded_counts = (
        users.select("user_id")
        .join(count_items_per_user(excluded), "user_id", "left")
        .fillna({"n_items": 0})
    )
    ranks = excluded_counts.select(
        "user_id", explode(sequence(lit(1), col("n_items") + top_k)).alias("place")
    )
    candidates = lookup_join(
        ranks, popularity.select("place", "item_id"), ["place"], USER_KEY
    ).join(excluded, USER_ITEM_KEY, "left_anti")
    return rank_within_groups(candidates, USER_KEY, ["place"], top_k).select(
        *USER_ITEM_KEY, "rnk"
    )


def rank_with_fallback(
    ratings: DataFrame, weights: DataFrame, users: DataFrame, top_k: int
) -> DataFrame:
    """Return `top_k` items per user: positively scored ones, backfilled with popular ones and labelled by `origin`."""
    user_ratings = ratings.join(users, "user_id", "left_semi")
    personal = materialize(
        rank_unseen(user_ratings, weights, top_k).filter("score > 0"), "personal"
    )
    personal_counts = users.select("user_id").join(
        count_items_per_user(personal).toDF("user_id", "filled"), "user_id", "left"
    )
    fallback_users = materialize(
        personal_counts.fillna({"filled": 0}).filter(col("filled") < top_k),
        "short-lists",
    )
    excluded = (
        ratings.select(*USER_ITEM_KEY)
        .union(personal.select(*USER_ITEM_KEY))
        .join(fallback_users, "user_id", "left_semi")
    )
    popular = recommend_popular_items(
        fallback_users, excluded, rank_by_popularity(ratings), top_k
    ).join(fallback_users, "user_id")
    popular = popular.withColumn("rnk", col("rnk") + col("filled")).filter(
        col("rnk") <= top_k
    )
    return tagged_union({"personal": personal, "popular": popular}, "origin").select(
        *USER_ITEM_KEY, "origin", "score", "rnk"
    )


def predict_ratings(
    pairs: DataFrame, ratings: DataFrame, weights: DataFrame
) -> DataFrame:
    """For each distinct user and item given, the weighted mean of the user's ratings of `n_sources` similar items."""
    weighted_mean = F.sum(col("weight") * col("rating")) / F.sum("weight")
    terms = join_source_items(pairs.distinct(), ratings, weights.filter("weight > 0"))
    # Union the input pairs so that those without source items still get a row. This does not affect the sums.
    return (
        union_all([terms, pairs])
        .groupBy(*USER_ITEM_KEY)
        .agg(count("weight").alias("n_sources"), weighted_mean.alias("predicted"))
    )
