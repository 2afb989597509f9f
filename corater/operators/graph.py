"""Algorithms on the bipartite user-item graph, where each rating is an undirected edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from corater.operators.components import connected_components
from corater.operators.cooccurrence import ITEM_PAIR, weighted_cooccurrence
from corater.operators.linalg import VECTOR_ENTRY_KEY, iterate_with_restart, multiply
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import (
    USER_KEY,
    count_items_per_user,
    count_raters_per_item,
    tagged_union,
)
from corater.sources.workspace import materialize


def union_as_nodes(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union user and item rows into a single node table keyed by `kind` and `node_id`."""
    users = users.withColumnRenamed("user_id", "node_id")
    items = items.withColumnRenamed("item_id", "node_id")
    return tagged_union({"user": users, "item": items}, "kind")


def find_graph_components(ratings: DataFrame) -> DataFrame:
    """Label each node with its connected `component` and that component's `n_users` and `n_items`.

    A component is identified by its smallest item ID. Each user's items are linked to that user's smallest item ID,
    so the connected components search runs on items only.
    """
    anchors = materialize(
        ratings.groupBy("user_id").agg(F.min("item_id").alias("anchor")), "anchors"
    )
    edges = (
        ratings.join(anchors, "user_id").select("item_id", "anchor").toDF(*ITEM_PAIR)
    )
    users_per_anchor = anchors.groupBy(col("anchor").alias("item_id")).agg(
        count("*").alias("n_users")
    )
    items = connected_components(ratings.select("item_id").distinct(), edges)
    sizes = items.join(users_per_anchor, "item_id", "left").groupBy("component")
    sizes = sizes.agg(F.sum("n_users").alias("n_users"), count("*").alias("n_items"))
    items = materialize(
        items.join(sizes, "component").select("item_id", *sizes.columns), "components"
    )
    users = lookup_join(
        anchors, items.withColumnRenamed("item_id", "anchor"), ["anchor"], USER_KEY
    ).drop("anchor")
    return union_as_nodes(users, items)


def compute_pagerank(ratings: DataFrame, damping: float, steps: int) -> DataFrame:
    """Compute each node's PageRank `mass` after an even number of synchronous steps from a uniform distribution.

    Two steps form an item-to-item transition, so they are applied together on the item matrix, with separate vectors
    for even and odd steps. The ratings are rescanned only to compute the user masses in the final step.
    """
    if steps < 2 or steps % 2:
        raise ValueError(f"steps must be even and positive, not {steps}.")
    transitions = _compute_transition_probabilities(ratings)
    # `intake` is the mass an item receives when every user distributes a mass of 1.
    items = transitions.filter("item_a = item_b").selectExpr(
        "item_a AS item_id", "n_raters", "weight * n_raters AS intake"
    )
    initial_mass = 1 / max(
        ratings.select("user_id").distinct().count() + items.count(), 1
    )
    teleport_mass = (1 - damping) * initial_mass

    items = items.withColumn(
        "restart", teleport_mass + damping * teleport_mass * col("intake")
    )
    even_odd_masses = array(
        lit(initial_mass), teleport_mass + damping * initial_mass * col("intake")
    )
    two_step_transitions = transitions.withColumn("weight", damping**2 * col("weight"))
    masses = iterate_with_restart(
        two_step_transitions,
        items.select("*", posexplode(even_odd_masses).alias("vector_id", "value")),
        steps // 2 - 1,
    )

    incoming_mass = multiply(two_step_transitions, masses.filter("vector_id = 0")).join(
        items, "item_id"
    )
    contributions = (
        masses.filter("vector_id = 1")
        .join(items, "item_id")
        .selectExpr("item_id", "value / n_raters AS share")
    )
    users = lookup_join(
        ratings, materialize(contributions, "shares"), ["item_id"], USER_KEY
    ).groupBy("user_id")
    return union_as_nodes(
        users.agg((teleport_mass + damping * F.sum("share")).alias("mass")),
        incoming_mass.selectExpr("item_id", "value + restart AS mass"),
    )


def compute_personalized_pagerank(
    ratings: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Compute each item's `mass` per rated `seed_item` after `steps` item-user-item transitions with restart at the seed."""
    transitions = _compute_transition_probabilities(ratings)
    rated_items = (
        transitions.filter("item_a = item_b").select(*ITEM_PAIR).toDF(*VECTOR_ENTRY_KEY)
    )
    initial_vectors = rated_items.join(seeds, "item_id", "left_semi").withColumns(
        {"value": lit(1.0), "restart": lit(1 - damping)}
    )
    masses = iterate_with_restart(
        transitions.withColumn("weight", damping * col("weight")),
        initial_vectors,
        steps,
    )
    return masses.toDF("seed_item", "item_id", "mass")


def _compute_transition_probabilities(ratings: DataFrame) -> DataFrame:
    """Compute the transition probability from `item_a` to `item_b` via a random rater, with `n_raters` of `item_a`."""
    ratings_with_sizes = ratings.join(
        materialize(count_items_per_user(ratings), "sizes"), "user_id"
    )
    pair_weights = weighted_cooccurrence(
        ratings_with_sizes, 1 / col("n_items"), ["user_id", "n_items"]
    )
    transitions = pair_weights.join(
        count_raters_per_item(ratings).withColumnRenamed("item_id", "item_a"), "item_a"
    )
    return materialize(
        transitions.withColumn("weight", col("weight") / col("n_raters")), "moves"
    )
