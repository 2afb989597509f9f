"""Reference SQL queries for the expected contents of the incrementally maintained tables."""

from corater.plans.inputs_sql import (
    EVENT_RATINGS,
    EVENTS,
    VALID_CHANGES,
    cosines,
    build_ranking_cte,
    build_query,
)

_CURRENT_RATINGS = f"""{EVENTS}, {VALID_CHANGES},
verdicts AS (
    SELECT user_id, item_id, rating, rated_at AS updated_at, false AS is_change, event_id AS id, false AS removed
    FROM dated
    UNION ALL SELECT user_id, item_id, rating, changed_at, true, change_id, removed FROM valid_changes),
standing AS (
    SELECT user_id, item_id, rating, updated_at FROM verdicts
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY updated_at DESC, is_change DESC, id DESC) = 1
        AND NOT removed)"""

MERGED_RATINGS = build_query(_CURRENT_RATINGS, "SELECT * FROM standing")

COUNTS_BEFORE_AND_AFTER = build_query(
    _CURRENT_RATINGS,
    "base AS (SELECT DISTINCT user_id, item_id FROM dated)",
    cosines("base", "earlier"),
    cosines("standing", "later"),
    """SELECT item_a, item_b, coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt
    FROM earlier FULL JOIN later USING (item_a, item_b)""",
)

LIST_CHANGES = build_query(
    EVENT_RATINGS,
    """old_ratings AS (
        SELECT user_id, item_id, max(rating) AS rating FROM usable
        WHERE received_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' GROUP BY 1, 2)""",
    cosines("old_ratings", "old_weights"),
    build_ranking_cte("old_ratings", "old_weights", "old_lists"),
    cosines(),
    build_ranking_cte(),
    """SELECT user_id, item_id,
           CASE WHEN o.rnk IS NULL THEN 'insert' WHEN n.rnk IS NULL THEN 'delete' ELSE 'move' END AS change,
           o.rnk AS old_rnk, n.rnk AS new_rnk
    FROM (SELECT * FROM old_lists WHERE rnk <= 10) o FULL JOIN (SELECT * FROM lists WHERE rnk <= 10) n
        USING (user_id, item_id)
    WHERE o.rnk IS DISTINCT FROM n.rnk""",
)
