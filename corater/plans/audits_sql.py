"""SQL equivalents of the audit jobs."""

from corater.plans.inputs_sql import (
    COUNT_LINES,
    EVENT_RATINGS,
    FILE_RATINGS,
    LISTINGS,
    STORED_WEIGHTS,
    cosines,
    build_neighbours_cte,
    build_query,
)

CATALOG_STATUS = build_query(
    FILE_RATINGS,
    LISTINGS,
    "mentions AS (SELECT item_id, user_id FROM accepted UNION ALL SELECT item_id, NULL FROM listings)",
    """SELECT item_id, count(*) - count(user_id) AS n_listings, count(user_id) AS n_lines,
           count(DISTINCT user_id) AS n_raters,
           CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_lines = 0 THEN 'unrated'
                WHEN n_listings > 1 THEN 'repeated' ELSE 'ok' END AS status
    FROM mentions GROUP BY 1""",
)

COOCCURRENCE_VIOLATIONS = build_query(
    COUNT_LINES,
    """pairs AS (
        SELECT item_a, item_b, max(cnt) AS cnt, count(*) AS n_lines, count(DISTINCT cnt) AS n_values
        FROM cooccurrence_lines GROUP BY 1, 2)""",
    """checks AS (
        SELECT p.item_a, p.item_b, unnest([
            CASE WHEN p.n_lines > 1 THEN 'repeated' END,
            CASE WHEN p.n_values > 1 THEN 'conflicting' END,
            CASE WHEN p.cnt < 1 THEN 'not_positive' END,
            CASE WHEN m.cnt IS DISTINCT FROM p.cnt THEN 'asymmetric' END,
            CASE WHEN a.cnt IS NULL OR b.cnt IS NULL THEN 'no_support' END,
            CASE WHEN p.cnt > a.cnt OR p.cnt > b.cnt THEN 'above_support' END]) AS fault, p.cnt
        FROM pairs p LEFT JOIN pairs m ON m.item_a = p.item_b AND m.item_b = p.item_a
        LEFT JOIN pairs a ON a.item_a = p.item_a AND a.item_b = p.item_a
        LEFT JOIN pairs b ON b.item_a = p.item_b AND b.item_b = p.item_b)""",
    "SELECT * FROM checks WHERE fault IS NOT NULL",
)

NEIGHBOUR_OVERLAP = build_query(
    EVENT_RATINGS,
    STORED_WEIGHTS,
    cosines(),
    build_neighbours_cte("stored_weights", 10, "kept"),
    build_neighbours_cte("weights", 10, "fresh"),
    """SELECT item_a AS item_id, count(kept.rnk) AS n_stored, count(fresh.rnk) AS n_fresh,
           count(kept.rnk + fresh.rnk) AS n_common, n_common / (n_stored + n_fresh - n_common) AS overlap
    FROM kept FULL JOIN fresh USING (item_a, item_b) GROUP BY 1""",
)
