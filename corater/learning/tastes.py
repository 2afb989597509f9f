"""Taste clustering: k-means over users, each represented as an L2-normalized binary vector of rated items.

Vectors and centroids are stored as rows keyed by item, so each item is a dimension and no row holds a full history.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
)

from corater.functions.vectors import vector_sum
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import USER_ITEM_KEY, USER_KEY, count_items_per_user
from corater.sources.workspace import materialize

_MEMBER_COLUMNS = ["user_id", "n_items"]

# Fixed-point scale for vector entries and centroids during cluster assignment. Integer sums are order-independent,
# so assignments are deterministic and identical vectors always get the same cluster.
_RESOLUTION = 1 << 24


class TasteClusters(NamedTuple):
    """`users` with their `group_id` and squared `distance` to its centroid; `means` as `group_id`, `item_id`, `mean`."""

    users: DataFrame
    means: DataFrame


def fit_taste_clusters(
    ratings: DataFrame, n_clusters: int, iterations: int = 6
) -> TasteClusters:
    """Run Lloyd's algorithm, with clusters initialized from the most rated items."""
    entries = materialize(
        ratings.select(*USER_ITEM_KEY).join(count_items_per_user(ratings), "user_id"),
        "entries",
    )
    entries = entries.withColumn("entry", 1 / sqrt("n_items"))
    assignments = materialize(_init_clusters(entries, n_clusters), "members")
    for _ in range(iterations):
        assignments = materialize(
            _assign_nearest_clusters(entries, assignments, n_clusters), "members"
        )

    centroids = materialize(
        _compute_centroids(entries, assignments, col("entry")), "means"
    )
    squared_norms = centroids.groupBy("group_id").agg(
        F.sum(col("mean") ** 2).alias("squared_length")
    )
    users = (
        lookup_join(
            entries.join(assignments, _MEMBER_COLUMNS),
            centroids,
            ["group_id", "item_id"],
            USER_KEY,
        )
        .groupBy(*assignments.columns)
        .agg(F.sum(col("entry") * col("mean")).alias("overlap"))
        .join(broadcast(squared_norms), "group_id")
    )
    distance = greatest(1 - 2 * col("overlap") + col("squared_length"), lit(0.0))
    return TasteClusters(
        users.select(*assignments.columns, distance.alias("distance")), centroids
    )


def _init_clusters(entries: DataFrame, n_clusters: int) -> DataFrame:
    """Seed clusters with the most rated items. Assign each user to the least popular seed they rated, or to cluster 0."""
    top_items = (
        entries.groupBy("item_id")
        .count()
        .orderBy(desc("count"), "item_id")
        .take(n_clusters - 1)
    )
    popularity_rank = array_position(
        lit([row.item_id for row in top_items]).cast("array<bigint>"), col("item_id")
    )
    return entries.groupBy(*_MEMBER_COLUMNS).agg(
        F.max(popularity_rank).cast("int").alias("group_id")
    )


def _compute_centroids(
    entries: DataFrame, assignments: DataFrame, entry: Column
) -> DataFrame:
    totals = (
        entries.join(assignments, _MEMBER_COLUMNS)
        .groupBy("group_id", "item_id")
        .agg(F.sum(entry).alias("total"))
    )
    totals_with_counts = totals.join(
        broadcast(assignments.groupBy("group_id").count()), "group_id"
    )
    return totals_with_counts.selectExpr("group_id", "item_id", "total / count AS mean")


def _assign_nearest_clusters(
    entries: DataFrame, assignments: DataFrame, n_clusters: int
) -> DataFrame:
    """Assign each user to the cluster with the nearest centroid, breaking ties by lowest `group_id`."""
    centroids = _compute_centroids(
        entries, assignments, (col("entry") * _RESOLUTION).cast("long")
    )
    pivot_sql = ", ".join(
        f"max(if(group_id = {i}, bigint(mean), 0))" for i in range(n_clusters)
    )
    item_centroids = materialize(
        centroids.groupBy("item_id").agg(expr(f"array({pivot_sql})").alias("centre")),
        "centres",
    )
    squared_norms = item_centroids.agg(
        *(expr(f"sum(centre[{i}] * centre[{i}])") for i in range(n_clusters))
    ).first()
    terms = lookup_join(
        entries,
        item_centroids,
        ["item_id"],
        USER_KEY,
        size_of=item_centroids.select(explode("centre")),
    )
    dot_products = terms.groupBy(*_MEMBER_COLUMNS).agg(
        vector_sum("centre", n_clusters).alias("overlap")
    )
    scale = 2 * _RESOLUTION / sqrt("n_items")
    distances = array(
        *(
            (squared_norm or 0) - scale * col("overlap")[i]
            for i, squared_norm in enumerate(squared_norms)
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return dot_products.select(
        *_MEMBER_COLUMNS, nearest_cluster.cast("int").alias("group_id")
    )
