"""K-core filtering of the user-item rating graph."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from corater.functions.arithmetic import hash_bucket
from corater.operators.components import connected_components
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import (
    USER_ITEM_KEY,
    USER_KEY,
    count_items_per_user,
    count_raters_per_item,
)
from corater.operators.tiles import count_blocks
from corater.sources.workspace import materialize

# Items with a degree below this multiple of the minimum are candidates for cascading removal.
_LOW_DEGREE_MARGIN = 10

_EDGES_AT_ONCE = 1_000_000


def compute_k_core(ratings: DataFrame, min_degree: int) -> DataFrame:
    """Return the largest subset of ratings in which every user and item has at least `min_degree` ratings.

    Pruning items can trigger a long cascade of removals. The cascade is computed on the ratings of low-degree items
    only, and the full dataset is filtered by the result but never rewritten. If a higher-degree item drops below the
    minimum, the threshold grows tenfold, so the number of passes is logarithmic. `ratings` should be materialized.
    """
    remaining = ratings
    degree_threshold = _LOW_DEGREE_MARGIN * min_degree
    while True:
        eligible_users = materialize(
            count_items_per_user(remaining).filter(col("n_items") >= min_degree),
            "users",
        )
        core = remaining.join(eligible_users, "user_id")
        low_degree_items = materialize(
            count_raters_per_item(core).filter(col("n_raters") < degree_threshold),
            "items",
        )
        if low_degree_items.filter(col("n_raters") < min_degree).isEmpty():
            return core.drop("n_items")
        edges = lookup_join(
            core, low_degree_items, ["item_id"], USER_KEY, "left_semi"
        ).select(*USER_ITEM_KEY, "n_items")
        to_prune = materialize(
            low_degree_items.join(
                _prune_low_degree_items(edges, min_degree), "item_id", "left_anti"
            ),
            "doomed",
        )
        remaining = lookup_join(
            remaining, to_prune, ["item_id"], USER_KEY, "left_anti"
        ).select(*ratings.columns)
        degree_threshold *= _LOW_DEGREE_MARGIN


def _prune_low_degree_items(edges: DataFrame, min_degree: int) -> DataFrame:
    """Iteratively prune users and items below `min_degree` and return the remaining items.

    `edges` must contain every rating of the candidate items, each with the user's total `n_items`.
    """

    def find_prunable_items(group: pa.Table) -> pa.Table:
        return pa.table({"item_id": _find_items_to_prune(group, min_degree)})

    while True:
        edges = materialize(edges, "frail-edges")
        items = materialize(count_raters_per_item(edges), "items")
        if items.filter(col("n_raters") < min_degree).isEmpty():
            return items
        to_prune = (
            _group_connected_edges(edges, items)
            .groupBy("group")
            .applyInArrow(find_prunable_items, "item_id bigint")
        )
        to_prune = materialize(to_prune, "doomed")
        removed_counts = count_items_per_user(
            lookup_join(edges, to_prune, ["item_id"], USER_KEY, "left_semi")
        ).toDF("user_id", "n_lost")
        edges = lookup_join(edges, to_prune, ["item_id"], USER_KEY, "left_anti").join(
            removed_counts, "user_id", "left"
        )
        edges = edges.selectExpr(
            *USER_ITEM_KEY, "n_items - coalesce(n_lost, 0) AS n_items"
        ).filter(f"n_items >= {min_degree}")


def _group_connected_edges(edges: DataFrame, items: DataFrame) -> DataFrame:
    """Add `n_raters` and assign each edge to a bounded-size `group`, splitting only oversized connected components."""
    anchor_items = edges.groupBy("user_id").agg(F.min("item_id").alias("item_a"))
    item_edges = edges.join(anchor_items, "user_id").withColumnRenamed(
        "item_id", "item_b"
    )
    items = materialize(connected_components(items, item_edges), "items")
    split_counts = items.groupBy("component").agg(
        ceil(F.sum("n_raters") / _EDGES_AT_ONCE).alias("parts")
    )
    component_edges = lookup_join(
        edges,
        materialize(items.join(split_counts, "component"), "items"),
        ["item_id"],
        USER_KEY,
    )
    n_groups = count_blocks(edges.count(), _EDGES_AT_ONCE)
    return component_edges.withColumn(
        "group",
        hash_bucket(n_groups, "component", hash_bucket(col("parts"), "user_id")),
    )


def _find_items_to_prune(edges: pa.Table, min_degree: int) -> np.ndarray:
    """Return the item ids that can be pruned from this subgraph. Each edge carries its endpoints' total degrees."""
    user_idx, item_idx = (
        np.unique(edges[name], return_inverse=True)[1] for name in USER_ITEM_KEY
    )
    n_items = edges["n_items"].to_numpy()
    n_raters = edges["n_raters"].to_numpy()
    removed = np.zeros(len(edges), dtype=bool)
    while True:
        user_below_min = n_items - np.bincount(user_idx, removed)[user_idx] < min_degree
        item_below_min = (
            n_raters - np.bincount(item_idx, removed)[item_idx] < min_degree
        )
        if np.array_equal(removed, user_below_min | item_below_min):
            return np.unique(edges["item_id"].filter(item_below_min))
        removed = user_below_min | item_below_min
