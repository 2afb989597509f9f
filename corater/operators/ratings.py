"""Cleaning and reshaping ratings."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    format_string,
    inline,
    isnotnull,
    lit,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
)

from corater.functions.arithmetic import floor_divide, is_finite
from corater.functions.instants import to_micros, micros_between

USER_KEY = ("user_id",)
USER_ITEM_KEY = ["user_id", "item_id"]

# Ratings outside this scale count as interactions but do not indicate preference.
RATING_SCALE = (1.0, 10.0)

# A user vector with this many entries produces a 320 MB row.
MAX_VECTOR_ENTRIES = 10_000_000


def has_user_and_item() -> Column:
    """Check that `user_id` and `item_id` are both non-null."""
    return isnotnull("user_id") & isnotnull("item_id")


def is_valid_rating() -> Column:
    """Check that a row has a user, an item and a finite rating. Zero and negative ratings are valid."""
    return has_user_and_item() & isnotnull("rating") & is_finite("rating")


def filter_valid_ratings(events: DataFrame) -> DataFrame:
    """Keep the rows that are valid model input."""
    return events.filter(is_valid_rating())


def filter_dated_ratings(events: DataFrame) -> DataFrame:
    """Keep valid ratings with a non-null `rated_at`."""
    return filter_valid_ratings(events).filter(isnotnull("rated_at"))


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and item, returning the highest `rating` and the input row count as `n_lines`."""
    return ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"), count("*").alias("n_lines")
    )


def dedupe_ratings(ratings: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by user and item, keeping the highest rating or, given `order_by`, the full row that sorts last.

    Nulls sort first. Ties in `order_by` are broken by rating, then by the remaining columns.
    """
    if not order_by:
        return deduplicate_ratings(ratings).drop("n_lines")
    sort_columns = [
        name
        for name in dict.fromkeys([*order_by, "rating", *ratings.columns])
        if name not in USER_ITEM_KEY
    ]
    deduplicated = ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max(struct(*sort_columns)).alias("winner")
    )
    return deduplicated.select(*USER_ITEM_KEY, "winner.*").select(*ratings.columns)


def deduplicate_with_first_timestamp(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and item, returning the highest `rating` and the earliest `rated_at` as `first_at`."""
    return ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"), F.min("rated_at").alias("first_at")
    )


def apply_time_decay(ratings: DataFrame, half_life: timedelta) -> DataFrame:
    """Return the highest rating per user and item, halved for each full `half_life` of age.

    Age is the time from the pair's latest rating to the user's latest rating of any item.
    """
    pairs = ratings.groupBy(*USER_ITEM_KEY).agg(
        F.max("rating").alias("rating"), F.max("rated_at").alias("last_at")
    )
    age = micros_between(
        "last_at", F.max("last_at").over(Window.partitionBy("user_id"))
    )
    return pairs.select(
        *USER_ITEM_KEY,
        (col("rating") * F.pow(0.5, floor_divide(age, to_micros(half_life)))).alias(
            "rating"
        ),
    )


def user_vectors(
    ratings: DataFrame, max_entries: int = MAX_VECTOR_ENTRIES
) -> DataFrame:
    """Collect each user's ratings, including duplicates, into a `prefs` array sorted by item and rating.

    Duplicates are shuffled as counts and expanded only in the output row. Histories are never truncated: one that
    exceeds `max_entries` fails the job, reporting the user's id, before it can exhaust executor memory.
    """

    def expand_duplicates(counted_rating: Column) -> Column:
        entry = struct(
            counted_rating.item_id.alias("item_id"),
            counted_rating.rating.alias("rating"),
        )
        return array_repeat(entry, counted_rating.copies.cast("int"))

    rating_counts = ratings.groupBy(*USER_ITEM_KEY, "rating").agg(
        count("*").alias("copies")
    )
    history = sort_array(collect_list(struct("item_id", "rating", "copies")))
    error_message = format_string(
        "The %d ratings of user %d do not fit one user vector.",
        F.sum("copies"),
        "user_id",
    )
    prefs = when(F.sum("copies") > max_entries, raise_error(error_message))
    prefs = prefs.otherwise(flatten(transform(history, expand_duplicates)))
    return (
        rating_counts.repartition("user_id")
        .groupBy("user_id")
        .agg(prefs.alias("prefs"))
    )


def item_ratings(vectors: DataFrame) -> DataFrame:
    """Explode user vectors into one row per entry, keyed by item."""
    return vectors.select("user_id", inline("prefs")).select(
        "item_id", "user_id", "rating"
    )


def count_raters_per_item(ratings: DataFrame) -> DataFrame:
    """Count raters per item as `n_raters`. Expects one row per user and item."""
    return ratings.groupBy("item_id").agg(count("*").alias("n_raters"))


def count_items_per_user(ratings: DataFrame, by: Sequence[str] = USER_KEY) -> DataFrame:
    """Count items per user as `n_items`. Expects one row per user and item."""
    return ratings.groupBy(*by).agg(count("*").alias("n_items"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(
    dfs: Mapping[object, DataFrame], tag_column: str = "source"
) -> DataFrame:
    """Union DataFrames, prepending a `tag_column` that holds the key of each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(tag_column), "*") for label, df in dfs.items()
    )
