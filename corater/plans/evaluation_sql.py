"""SQL equivalents of the offline recommendation evaluation jobs."""

from corater.plans.inputs_sql import (
    EVENT_RATINGS,
    EVENTS,
    TEST_FROM,
    cosines,
    build_neighbours_cte,
    build_ranking_cte,
    build_query,
)

_NEIGHBOUR_COUNTS = (5, 10, 20, 50)
_MONTHS = ("02", "05", "08", "11")

_HOLDOUT = f"""{EVENTS},
ratings AS (
    SELECT user_id, item_id, max(rating) AS rating, min(rated_at) AS first_at
    FROM dated WHERE rated_at < {TEST_FROM} GROUP BY 1, 2),
tests AS (SELECT DISTINCT user_id, item_id, true AS hit FROM dated ANTI JOIN ratings USING (user_id, item_id)),
users AS (SELECT user_id, count(*) AS n_tests FROM tests SEMI JOIN ratings USING (user_id) GROUP BY 1),
served AS (SELECT * FROM ratings SEMI JOIN users USING (user_id))"""

QUALITY_BY_WEIGHTING = build_query(
    _HOLDOUT,
    cosines(),
    build_ranking_cte("served", "weights", "by_cosine"),
    build_ranking_cte(
        "served", "(SELECT item_a, item_b, cnt AS weight FROM weights)", "by_count"
    ),
    """by_popularity AS (
        SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS rnk
        FROM users CROSS JOIN (SELECT item_id, count(*) AS n FROM ratings GROUP BY 1)
        ANTI JOIN ratings USING (user_id, item_id))""",
    """ideal AS (SELECT place, sum(1 / log2(place + 1)) OVER (ORDER BY place) AS best FROM range(1, 11) t(place))""",
    " UNION ALL ".join(
        f"""SELECT '{method}' AS method, count(*) AS n_users, avg(if(hits > 0, 1, 0)) AS hit_rate,
               avg(coalesce(hits, 0) / n_tests) AS recall, avg(coalesce(gain, 0) / best) AS ndcg
        FROM users JOIN ideal ON place = least(n_tests, 10) LEFT JOIN (
            SELECT user_id, count(*) AS hits, sum(1 / log2(rnk + 1)) AS gain
            FROM by_{method} JOIN tests USING (user_id, item_id) WHERE rnk <= 10 GROUP BY 1) USING (user_id)"""
        for method in ("cosine", "count", "popularity")
    ),
)

QUALITY_BY_NEIGHBOUR_COUNT = build_query(
    _HOLDOUT,
    cosines(),
    *(build_neighbours_cte("weights", k, f"model_{k}") for k in _NEIGHBOUR_COUNTS),
    *(
        build_ranking_cte("served", f"model_{k}", f"lists_{k}")
        for k in _NEIGHBOUR_COUNTS
    ),
    " UNION ALL ".join(
        f"""SELECT {k} AS k, (SELECT count(*) FROM users) AS n_users,
               count(DISTINCT user_id) FILTER (hit) AS n_users_hit, count(hit) AS n_hits,
               count(DISTINCT item_id) AS n_items
        FROM lists_{k} LEFT JOIN tests USING (user_id, item_id) WHERE rnk <= 10"""
        for k in _NEIGHBOUR_COUNTS
    ),
)

QUALITY_BY_MODEL_AGE = build_query(
    _HOLDOUT,
    *(
        cosines(
            f"(SELECT * FROM ratings WHERE first_at < TIMESTAMPTZ '2024-{month}-01 00:00:00+00')",
            f"model_{month}",
        )
        for month in _MONTHS
    ),
    *(
        build_ranking_cte("served", f"model_{month}", f"lists_{month}")
        for month in _MONTHS
    ),
    " UNION ALL ".join(
        f"""SELECT DATE '2024-{month}-01' AS model_date, (SELECT count(*) FROM users) AS n_users,
               count(DISTINCT user_id) AS n_served, count(DISTINCT user_id) FILTER (hit) AS n_users_hit,
               count(hit) AS n_hits
        FROM lists_{month} LEFT JOIN tests USING (user_id, item_id) WHERE rnk <= 10"""
        for month in _MONTHS
    ),
)

LAST_ITEM_RANKS = build_query(
    EVENTS,
    """pairs AS (
        SELECT user_id, item_id, max(rating) AS rating, count(*) OVER (PARTITION BY user_id) > 1 AND
               row_number() OVER (PARTITION BY user_id ORDER BY min(rated_at) DESC, item_id DESC) = 1 AS is_hidden
        FROM dated GROUP BY 1, 2)""",
    "ratings AS (SELECT * FROM pairs WHERE NOT is_hidden)",
    cosines(),
    build_ranking_cte(),
    """SELECT user_id, p.item_id, count(rnk) AS n_candidates, max(rnk) FILTER (l.item_id = p.item_id) AS rnk
    FROM pairs p LEFT JOIN lists l USING (user_id) WHERE is_hidden GROUP BY 1, 2""",
)

ITEM_EXPOSURE = build_query(
    EVENT_RATINGS,
    cosines(),
    build_ranking_cte(),
    """SELECT item_id, n_raters, count(rnk) AS n_lists, count(*) FILTER (rnk = 1) AS n_first, avg(rnk) AS mean_rnk,
           count(rnk) / greatest(sum(count(rnk)) OVER (), 1) AS share
    FROM (SELECT item_id, count(*) AS n_raters FROM ratings GROUP BY 1)
    LEFT JOIN (SELECT * FROM lists WHERE rnk <= 10) USING (item_id) GROUP BY 1, 2""",
)
