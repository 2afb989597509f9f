"""Ridge regressions whose normal equations are co-occurrence matrices, so they can be fitted in one pass over the ratings."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from corater.operators.cooccurrence import (
    ITEM_PAIR,
    cooccurrence,
    weighted_cooccurrence,
)
from corater.operators.inversion import invert_matrix
from corater.operators.linalg import solve_linear_system
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import USER_KEY
from corater.sources.workspace import materialize


class Biases(NamedTuple):
    """The global `mean` rating, plus `users` and `items` tables with `n_ratings` and a `bias` relative to that mean."""

    mean: float
    users: DataFrame
    items: DataFrame


def fit_biases(ratings: DataFrame, penalty: float) -> Biases:
    """Minimize the squared errors of mean + user bias + item bias, with an L2 `penalty` on the biases.

    Given the item biases, a user's bias is the sum of their residuals divided by (`n_ratings` + `penalty`).
    Substituting this gives a linear system in the item biases alone.
    """
    mean = ratings.agg(avg("rating")).first()[0] or 0.0
    error = col("rating") - mean
    n_ratings = count("*").alias("n_ratings")
    users = materialize(
        ratings.groupBy("user_id").agg(n_ratings, F.sum(error).alias("user_error")),
        "users",
    )
    joined = ratings.join(users, "user_id")
    shrinkage = 1 / (col("n_ratings") + penalty)
    items = joined.groupBy("item_id").agg(
        n_ratings, F.sum(error - shrinkage * col("user_error")).alias("value")
    )
    items = materialize(items, "items")

    diagonal = items.select("item_id", "item_id", col("n_ratings") + penalty)
    terms = weighted_cooccurrence(joined, -shrinkage, ["user_id", "n_ratings"]).union(
        diagonal
    )
    system = terms.groupBy(*ITEM_PAIR).agg(F.sum("weight").alias("weight"))
    solution = solve_linear_system(system, items, tolerance=1e-3 * penalty)
    item_biases = solution.select("item_id", col("value").alias("bias"))
    item_biases = materialize(
        items.drop("value").join(item_biases, "item_id", "left").fillna(0.0),
        "item-biases",
    )

    by_user = lookup_join(
        ratings, item_biases.drop("n_ratings"), ["item_id"], USER_KEY
    ).groupBy("user_id")
    user_bias = F.sum(error - col("bias")) / (count("*") + penalty)
    return Biases(mean, by_user.agg(n_ratings, user_bias.alias("bias")), item_biases)


def fit_item_weights(ratings: DataFrame, penalty: float = 100) -> DataFrame:
    """Fit the EASE `weight` of each `item_a` by regressing whether `item_b` was rated on which other items were.

    If P is the inverse of the co-occurrence matrix with `penalty` added to its diagonal, the weight is
    -P(a, b) / P(b, b) (Steck, "Embarrassingly Shallow Autoencoders for Sparse Data", 2019).
    """
    on_diagonal = col("item_a") == col("item_b")
    inverse = invert_matrix(
        cooccurrence(ratings).withColumn(
            "weight", col("cnt") + penalty * on_diagonal.cast("double")
        )
    )
    diagonal = materialize(
        inverse.filter(on_diagonal).select("item_b", col("weight").alias("pivot")),
        "pivots",
    )
    pairs = lookup_join(inverse.filter(~on_diagonal), diagonal, ["item_b"], ["item_a"])
    return pairs.select(*ITEM_PAIR, (-col("weight") / col("pivot")).alias("weight"))
