"""Plain SQL equivalents of the rating summaries."""

from corater.plans.inputs_sql import EVENTS, FILE_RATINGS, HISTORY_ENTRIES, build_query

HIGHEST_RATINGS = build_query(FILE_RATINGS, "SELECT * FROM ratings")

LATEST_RATINGS = build_query(
    EVENTS,
    """SELECT user_id, item_id, rating, rated_at, event_id, review FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC, event_id DESC) = 1""",
)

ITEM_SUPPORT = build_query(
    FILE_RATINGS,
    """SELECT item_id, count(*) AS n_raters, CAST(sum(n_lines * n_lines) AS BIGINT) AS diagonal,
           row_number() OVER (ORDER BY count(*) DESC, item_id) AS rnk
    FROM ratings GROUP BY 1""",
)

ITEM_PAIRS = build_query(
    HISTORY_ENTRIES,
    "SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b FROM entries a JOIN entries b USING (line_no)",
)
