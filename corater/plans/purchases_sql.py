"""Reference SQL queries for part similarity and recommendations."""

from corater.plans.inputs_sql import (
    cosines,
    build_neighbours_cte,
    build_ranking_cte,
    build_query,
)

PARTS_BOUGHT_TOGETHER = build_query(
    "baskets AS (SELECT DISTINCT l_orderkey AS user_id, l_partkey AS item_id FROM lineitem WHERE item_id IS NOT NULL)",
    cosines("baskets"),
    build_neighbours_cte("weights", 10),
    "SELECT item_a AS part_id, item_b AS other_part, cnt, weight, rnk FROM neighbours",
)

PARTS_TO_OFFER = build_query(
    """ratings AS (
        SELECT DISTINCT o_custkey AS user_id, l_partkey AS item_id, 1 AS rating
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey WHERE user_id IS NOT NULL AND item_id IS NOT NULL)""",
    cosines(),
    build_neighbours_cte("weights", 20),
    build_ranking_cte(weights="neighbours"),
    "SELECT user_id AS customer_id, item_id AS part_id, score, rnk FROM lists WHERE rnk <= 10",
)
