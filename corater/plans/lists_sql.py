"""Reference SQL queries for the recommendation lists built from the rating log."""

from corater.plans.inputs_sql import (
    EVENT_RATINGS,
    EVENTS,
    cosines,
    build_neighbours_cte,
    build_ranking_cte,
    build_query,
)

_MODEL = (EVENT_RATINGS, cosines())
_LISTS = (*_MODEL, build_ranking_cte())

TOP_TEN = build_query(*_LISTS, "SELECT * FROM lists WHERE rnk <= 10")

REQUESTED_LISTS = build_query(
    *_LISTS,
    """SELECT request_id, user_id, item_id, score, rnk
    FROM list_requests JOIN lists USING (user_id) WHERE top_k IS NULL OR rnk <= top_k""",
)

BASKET_LISTS = build_query(
    *_MODEL,
    "picked AS (SELECT DISTINCT request_id AS user_id, unnest(basket) AS item_id, 1 AS rating FROM list_requests)",
    build_ranking_cte("picked"),
    "SELECT user_id AS request_id, item_id, score, rnk FROM lists WHERE rnk <= 10",
)

NEIGHBOUR_LISTS = build_query(
    *_MODEL,
    build_neighbours_cte("weights", 20),
    build_ranking_cte(weights="neighbours"),
    "SELECT * FROM lists WHERE rnk <= 10",
)

RECENT_TASTE_LISTS = build_query(
    EVENTS,
    """aged AS (
        SELECT user_id, item_id, max(rating) AS rating,
               epoch_us(max(max(rated_at)) OVER (PARTITION BY user_id)) - epoch_us(max(rated_at)) AS age
        FROM dated GROUP BY 1, 2)""",
    "ratings AS (SELECT user_id, item_id, rating * pow(0.5, age // (90 * 86400000000)) AS rating FROM aged)",
    cosines(),
    build_ranking_cte(),
    "SELECT * FROM lists WHERE rnk <= 10",
)

EXPLAINED_LISTS = build_query(
    *_LISTS,
    """SELECT l.*, item_a AS source_item, weight * rating AS contribution,
           row_number() OVER (PARTITION BY l.user_id, l.item_id ORDER BY weight * rating DESC, item_a) AS reason_rnk
    FROM lists l JOIN ratings r ON r.user_id = l.user_id JOIN weights ON item_a = r.item_id AND item_b = l.item_id
    WHERE rnk <= 10 QUALIFY reason_rnk <= 3""",
)

LISTS_WITH_FALLBACK = build_query(
    *_LISTS,
    """offers AS (
        SELECT * FROM (SELECT user_id FROM members) CROSS JOIN (SELECT item_id, count(*) AS n FROM ratings GROUP BY 1)
        ANTI JOIN ratings USING (user_id, item_id))""",
    """SELECT user_id, item_id, if(score IS NULL, 'popular', 'personal') AS origin, score, row_number() OVER (
           PARTITION BY user_id ORDER BY score DESC NULLS LAST, if(score IS NULL, n, 0) DESC, item_id) AS rnk
    FROM offers LEFT JOIN (SELECT user_id, item_id, score FROM lists WHERE score > 0) USING (user_id, item_id)
    QUALIFY rnk <= 10""",
)

ELIGIBLE_LISTS = build_query(
    *_LISTS,
    """eligible AS (
        SELECT user_id, item_id, score FROM lists JOIN titles USING (item_id) LEFT JOIN members USING (user_id)
        WHERE available AND NOT coalesce(list_has_any(genres, muted_genres), false))""",
    """SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rnk
    FROM eligible QUALIFY rnk <= 10""",
)

GENRE_SHELVES = build_query(
    *_LISTS,
    "genres AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM titles)",
    """shelved AS (
        SELECT user_id, genre, item_id, score, max(score) OVER (PARTITION BY user_id, genre) AS best,
               row_number() OVER (PARTITION BY user_id, genre ORDER BY score DESC, item_id) AS rnk
        FROM lists JOIN genres USING (item_id) WHERE genre IS NOT NULL)""",
    """SELECT user_id, genre, dense_rank() OVER (PARTITION BY user_id ORDER BY best DESC, genre) AS shelf,
           item_id, score, rnk
    FROM shelved WHERE rnk <= 5 QUALIFY shelf <= 3""",
)

ITEM_AUDIENCES = build_query(
    *_LISTS,
    """SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id) AS rnk,
           count(*) OVER (PARTITION BY item_id) AS reach
    FROM (SELECT item_id, user_id, score FROM lists) QUALIFY rnk <= 100""",
)

PREDICTED_RATINGS = build_query(
    *_MODEL,
    "shown AS (SELECT DISTINCT user_id, item_id FROM impressions WHERE user_id IS NOT NULL AND item_id IS NOT NULL)",
    """SELECT s.user_id, s.item_id, count(weight) AS n_sources, sum(weight * rating) / sum(weight) AS predicted
    FROM shown s LEFT JOIN ratings r ON r.user_id = s.user_id AND r.item_id <> s.item_id
    LEFT JOIN weights ON item_a = r.item_id AND item_b = s.item_id GROUP BY 1, 2""",
)
