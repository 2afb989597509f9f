"""Item-item similarity models built from co-occurrence counts."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    lit,
    signum,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from corater.functions.arithmetic import cosine, round_to_float32
from corater.operators.cooccurrence import ITEM_PAIR, cooccurrence
from corater.operators.ratings import USER_KEY, count_raters_per_item, union_all
from corater.operators.tiles import (
    tiled_cross_join,
    build_group_tiles,
    explode_upper_triangle,
)
from corater.sources.workspace import materialize

Policy = Literal["standard", "legacy"]

# A correlation this close to zero is floating-point noise.
_EPSILON = 1e-9


def item_support(counts: DataFrame) -> DataFrame:
    """Return the diagonal of a co-occurrence matrix as `item_id`, `n_raters`."""
    return (
        counts.filter(col("item_a") == col("item_b"))
        .select("item_a", "cnt")
        .toDF("item_id", "n_raters")
    )


def count_weights(counts: DataFrame) -> DataFrame:
    """Return the raw counts as an unnormalised weight matrix."""
    return counts.select(*ITEM_PAIR, col("cnt").cast("double").alias("weight"))


def deduplicate_item_pairs(pairs: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate a stored matrix by ordered item pair, keeping the maximum `value_col`."""
    return pairs.groupBy(*ITEM_PAIR).agg(F.max(value_col).alias(value_col))


def with_supports(pairs: DataFrame, support: DataFrame) -> DataFrame:
    """Add `n_a` and `n_b`, the `n_raters` of both items."""
    support = support.select("item_id", "n_raters")
    return pairs.join(support.toDF("item_a", "n_a"), "item_a").join(
        support.toDF("item_b", "n_b"), "item_b"
    )


def cosine_similarity(counts: DataFrame, support: DataFrame) -> DataFrame:
    """Return `item_a`, `item_b`, `cnt` and `weight`, the cosine similarity of the two items' rater sets."""
    weight = cosine(col("cnt"), col("n_a"), col("n_b"))
    return with_supports(counts, support).select(
        *ITEM_PAIR, "cnt", weight.alias("weight")
    )


def cosine_model(ratings: DataFrame, by: Sequence[str] = USER_KEY) -> DataFrame:
    """Compute `cosine_similarity` for all co-rated item pairs. `ratings` must have one row per user and item."""
    return cosine_similarity(
        cooccurrence(ratings, by=by), count_raters_per_item(ratings)
    )


def compute_target_cosines(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute only the rows of `cosine_model` whose `item_b` matches an `item_id` in `targets`."""
    target_weights = cosine_similarity(
        cooccurrence(ratings, targets), count_raters_per_item(ratings)
    )
    return target_weights.selectExpr(
        "item_b AS item_a", "item_a AS item_b", "cnt", "weight"
    )


def dense_similarity(
    counts: DataFrame, catalog: DataFrame, policy: Policy = "standard"
) -> DataFrame:
    """Build the dense weight matrix over all items in `counts` or `catalog`.

    Under `standard`, every ordered pair gets its cosine similarity, or 0 where a count is missing. `legacy`
    reproduces earlier models, in which catalog errors affect the weights: see `_legacy_weight`.
    """
    if policy not in ("standard", "legacy"):
        raise ValueError(f"policy must be 'standard' or 'legacy', not {policy!r}.")
    counts = materialize(counts, "counts")
    item_records = union_all(
        [
            counts.select(explode(array(*ITEM_PAIR)).alias("item_id")),
            item_support(counts),
            catalog.select("item_id", lit(True).alias("listed")),
        ]
    )
    items = item_records.groupBy("item_id").agg(
        F.max("n_raters").alias("n_raters"), count("listed").alias("listings")
    )
    items = materialize(items, "items")
    all_pairs = tiled_cross_join(
        items.toDF("item_a", "n_a", "listings_a"),
        items.toDF("item_b", "n_b", "listings_b"),
    )
    pair_counts = all_pairs.join(counts, ITEM_PAIR, "left")
    if policy == "legacy":
        return pair_counts.select(*ITEM_PAIR, _legacy_weight().alias("weight")).filter(
            isnotnull("weight")
        )
    weight = coalesce(cosine(col("cnt"), col("n_a"), col("n_b")), lit(0.0))
    return pair_counts.select(*ITEM_PAIR, weight.alias("weight"))


def compute_pearson_correlation(ratings: DataFrame, min_raters: int) -> DataFrame:
    """Compute the Pearson correlation of each item pair's ratings over the users who rated both.

    Returns `item_a` < `item_b`, `cnt` and `correlation`, which is null if either item has zero variance for those users.
    """
    rating_pairs = explode_upper_triangle(
        build_group_tiles(ratings, USER_KEY, struct("item_id", "rating"))
    )
    samples = rating_pairs.select(
        "a.item_id", "b.item_id", "a.rating", "b.rating"
    ).toDF(*ITEM_PAIR, "x", "y")
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson_r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    pairs = samples.groupBy(*ITEM_PAIR)
    pairs = pairs.agg(
        count("*").alias("cnt"), when(both_vary, pearson_r).alias("r")
    ).filter(col("cnt") >= min_raters)
    correlation = (
        when(F.abs("r") < _EPSILON, 0.0)
        .when(F.abs("r") > 1, signum("r"))
        .otherwise(col("r"))
    )
    return pairs.select(*ITEM_PAIR, "cnt", correlation.alias("correlation"))


def compute_rule_metrics(ratings: DataFrame, min_raters: int) -> DataFrame:
    """Compute `confidence`, `lift` and `jaccard` for each association rule 'rated `item_a` -> rated `item_b`'."""
    n_users = ratings.select("user_id").distinct().count()
    counts = cooccurrence(ratings).filter(
        (col("item_a") != col("item_b")) & (col("cnt") >= min_raters)
    )
    n_both, n_a, n_b = (col(name).cast("double") for name in ("cnt", "n_a", "n_b"))
    return with_supports(counts, count_raters_per_item(ratings)).select(
        *ITEM_PAIR,
        "cnt",
        (n_both / n_a).alias("confidence"),
        (n_both * n_users / (n_a * n_b)).alias("lift"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
    )


def _legacy_weight() -> Column:
    """Build the legacy weight expression, which branches on how many values a pair has rather than which ones.

    A pair's values are its own count, if any, and each rated item's support once per catalog row of the other
    item. The weight is null for no values, 1 for one and 0 for two. Otherwise it is the count (2 if missing)
    divided by the square root of the product of the supports. This equals the cosine only for a valid catalog.
    """
    is_off_diagonal = col("item_a") != col("item_b")
    power_a = when(is_off_diagonal & isnotnull("n_a"), col("listings_b")).otherwise(0)
    power_b = when(is_off_diagonal & isnotnull("n_b"), col("listings_a")).otherwise(0)
    n_values = power_a + power_b + isnotnull("cnt").cast("int")
    support_product = F.pow(coalesce("n_a", lit(1)), power_a) * F.pow(
        coalesce("n_b", lit(1)), power_b
    )
    normalised_count = round_to_float32(coalesce("cnt", lit(2)) / sqrt(support_product))
    return (
        when(n_values == 1, 1.0)
        .when(n_values == 2, 0.0)
        .when(n_values > 2, normalised_count)
    )
