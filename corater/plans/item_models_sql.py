"""Reference SQL queries for the item-item models."""

from corater.plans.inputs_sql import (
    EVENT_RATINGS,
    EVENTS,
    SESSION_EVENTS,
    cosines,
    build_neighbours_cte,
    build_query,
)

COSINE_SIMILARITY = build_query(
    EVENT_RATINGS, cosines(), "SELECT item_a, item_b, cnt, weight FROM weights"
)

FEATURED_COOCCURRENCE = build_query(
    EVENT_RATINGS,
    cosines(),
    "SELECT item_a, item_b, cnt, n_b AS raters_b FROM weights JOIN titles ON item_id = item_a WHERE featured",
)

SIMILAR_ITEMS = build_query(
    EVENT_RATINGS,
    cosines(),
    build_neighbours_cte("weights", 20),
    "SELECT item_a AS item_id, item_b AS neighbour_id, cnt, weight, rnk FROM neighbours",
)

SESSION_SIMILAR_ITEMS = build_query(
    SESSION_EVENTS,
    "sittings(user_id, item_id) AS (SELECT DISTINCT [user_id, session_no], item_id FROM session_events)",
    cosines("sittings"),
    build_neighbours_cte("weights", 20),
    "SELECT item_a AS item_id, item_b AS neighbour_id, cnt, weight, rnk FROM neighbours",
)

PEARSON_SIMILARITY = build_query(
    EVENT_RATINGS,
    """pairs AS (
        SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cnt,
               CASE WHEN count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1
                    THEN corr(a.rating, b.rating) END AS r
        FROM ratings a JOIN ratings b USING (user_id) WHERE a.item_id < b.item_id GROUP BY 1, 2)""",
    "SELECT item_a, item_b, cnt, if(abs(r) < 1e-9, 0, r) AS correlation FROM pairs WHERE cnt >= 3",
)

ASSOCIATION_RULES = build_query(
    EVENT_RATINGS,
    cosines(),
    """SELECT item_a, item_b, cnt, cnt / n_a AS confidence,
           cnt * (SELECT count(DISTINCT user_id) FROM ratings) / (n_a * n_b) AS lift, cnt / (n_a + n_b - cnt) AS jaccard
    FROM weights WHERE item_a <> item_b AND cnt >= 5""",
)

NEXT_ITEMS = build_query(
    EVENTS,
    """steps AS (
        SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), item_id) AS next_item
        FROM dated GROUP BY user_id, item_id)""",
    """SELECT item_id, next_item, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share,
           row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item) AS rnk
    FROM steps WHERE next_item IS NOT NULL GROUP BY 1, 2 QUALIFY rnk <= 5""",
)
