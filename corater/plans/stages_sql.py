"""Plain SQL equivalents of the individual pipeline stages."""

from corater.plans.inputs_sql import (
    COUNT_LINES,
    FILE_RATINGS,
    HISTORY_ENTRIES,
    ITEM_RATING_LINES,
    LISTINGS,
    PARTIAL_LINES,
    SCORE_LINES,
    STORED_WEIGHTS,
    cast_to_float,
    build_query,
)

USER_VECTORS = build_query(
    FILE_RATINGS,
    """SELECT user_id, list({item_id: item_id, rating: rating} ORDER BY item_id, rating) AS prefs, count(*) AS n_entries
    FROM accepted GROUP BY 1""",
)

COOCCURRENCE_COUNTS = build_query(
    HISTORY_ENTRIES,
    """SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cnt
    FROM entries a JOIN entries b USING (line_no) GROUP BY 1, 2""",
)

ITEM_RATINGS = build_query(
    HISTORY_ENTRIES, "SELECT item_id, user_id, rating FROM entries"
)

COUNT_WEIGHTS = build_query(
    COUNT_LINES,
    "SELECT item_a, item_b, CAST(cnt AS DOUBLE) AS weight FROM cooccurrence_lines",
)

NORMALISED_COUNTS = build_query(
    COUNT_LINES,
    LISTINGS,
    "counts AS (SELECT item_a, item_b, max(cnt) AS cnt FROM cooccurrence_lines WHERE cnt > 0 GROUP BY 1, 2)",
    """items AS (
        SELECT item_id, CAST(cnt AS DOUBLE) AS n
        FROM (SELECT item_id FROM listings UNION SELECT item_a FROM counts UNION SELECT item_b FROM counts)
        LEFT JOIN counts ON item_a = item_id AND item_b = item_id)""",
    f"""SELECT a.item_id AS item_a, b.item_id AS item_b, coalesce({cast_to_float("cnt / sqrt(a.n * b.n)")}, 0) AS weight
    FROM items a CROSS JOIN items b LEFT JOIN counts c ON c.item_a = a.item_id AND c.item_b = b.item_id""",
)

PARTIAL_PRODUCTS = build_query(
    ITEM_RATING_LINES,
    STORED_WEIGHTS,
    "ratings AS (SELECT user_id, item_id AS item_a, max(rating) AS rating FROM item_ratings_lines GROUP BY 1, 2)",
    """SELECT user_id, item_a AS source_item, item_b AS item_id, weight * rating AS contribution
    FROM ratings JOIN stored_weights USING (item_a)""",
)

SUMMED_PRODUCTS = build_query(
    PARTIAL_LINES,
    "SELECT user_id, item_id, sum(contribution) AS score FROM partials_lines GROUP BY 1, 2",
)

RANKED_UNSEEN_SCORES = build_query(
    SCORE_LINES,
    FILE_RATINGS,
    f"scores AS (SELECT user_id, item_id, {cast_to_float('max(score)')} AS score FROM scores_lines GROUP BY 1, 2)",
    """SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rnk
    FROM scores ANTI JOIN ratings USING (user_id, item_id)""",
)
