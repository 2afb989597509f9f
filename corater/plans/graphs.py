"""Graph analytics jobs on the bipartite user-item rating graph."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, size

from corater.operators.components import connected_components
from corater.operators.graph import (
    find_graph_components,
    compute_pagerank,
    compute_personalized_pagerank,
)
from corater.operators.itemsets import find_frequent_itemsets
from corater.operators.k_core import compute_k_core
from corater.operators.similarity import cosine_model
from corater.plans.inputs import load_event_ratings
from corater.sources.tables import read_table
from corater.sources.workspace import materialize

DAMPING = 0.85


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Recommendations cannot cross components.

    Columns: `kind`, `node_id`, `component` (its smallest item id), and the component's `n_users` and `n_items`.
    """
    return find_graph_components(load_event_ratings(spark, data_dir))


def item_families(
    spark: SparkSession, data_dir: str, min_raters: int = 2, min_weight: float = 0.25
) -> DataFrame:
    """Cluster items into families, such as the seasons of a series, by connected components of high-similarity edges.

    Columns: `item_id`, `family_id` (the family's smallest item id), `family_size`, `n_links` (the item's degree).
    """
    is_edge = (
        (col("item_a") != col("item_b"))
        & (col("cnt") >= min_raters)
        & (col("weight") >= min_weight)
    )
    model = cosine_model(load_event_ratings(spark, data_dir))
    # Keep self-loops so that isolated items still get a row.
    edges = materialize(
        model.filter(is_edge | (col("item_a") == col("item_b"))), "links"
    )
    items = edges.groupBy(col("item_a").alias("item_id")).agg(
        count_if(is_edge).alias("n_links")
    )
    members = connected_components(items, edges).withColumnRenamed(
        "component", "family_id"
    )
    sizes = members.groupBy("family_id").agg(count("*").alias("family_size"))
    return members.join(sizes, "family_id").select(
        "item_id", "family_id", "family_size", "n_links"
    )


def rating_core(spark: SparkSession, data_dir: str, min_degree: int = 3) -> DataFrame:
    """Compute the k-core by iteratively pruning users and items with too few ratings for reliable similarity.

    Columns: `user_id`, `item_id`, `rating`.
    """
    return compute_k_core(load_event_ratings(spark, data_dir), min_degree)


def rating_graph_rank(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Compute PageRank centrality for items and users, as an alternative to raw popularity.

    Columns: `kind`, `node_id`, `mass` (the PageRank score, which sums to 1).
    """
    return compute_pagerank(load_event_ratings(spark, data_dir), DAMPING, steps)


def featured_walks(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Find items related to each featured title by personalized PageRank, even if they have no raters in common.

    Columns: `seed_item`, `item_id`, `mass` (probability that a random walk restarting at the seed is at the item).
    """
    featured = read_table(spark, data_dir, "titles").filter("featured")
    return compute_personalized_pagerank(
        load_event_ratings(spark, data_dir), featured, DAMPING, steps
    )


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 4,
    min_users: int = 5,
    one_user_in: int = 500,
) -> DataFrame:
    """Mine frequent itemsets with support of at least `min_users` users and at least `1 / one_user_in` of all users.

    Columns: `item_set` (comma-separated ids in ascending order), `n_items`, `n_users`.
    """
    ratings = load_event_ratings(spark, data_dir)
    n_users = ratings.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(
        ratings, max(min_users, math.ceil(n_users / one_user_in)), max_size
    )
    itemset_str = array_join(col("items").cast("array<string>"), ",")
    return itemsets.select(
        itemset_str.alias("item_set"), size("items").alias("n_items"), "n_users"
    )
