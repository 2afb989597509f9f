"""SQL equivalents of the import and export jobs."""

from corater.plans.inputs_sql import (
    COUNT_LINES,
    FILE_RATINGS,
    HISTORY_ENTRIES,
    ITEM_RATING_LINES,
    PARTIAL_LINES,
    SCORE_LINES,
    WEIGHT_LINES,
    cast_to_float,
    build_query,
)

_FOLDERS = (
    HISTORY_ENTRIES,
    ITEM_RATING_LINES,
    PARTIAL_LINES,
    SCORE_LINES,
    COUNT_LINES,
    WEIGHT_LINES,
)

TYPED_STAGE_ROWS = build_query(
    *_FOLDERS,
    f"""SELECT 'user_vectors' AS folder, user_id, item_id, CAST(NULL AS BIGINT) AS other_item, rating AS value
    FROM entries
    UNION ALL SELECT 'item_ratings', user_id, item_id, NULL, rating FROM item_ratings_lines
    UNION ALL SELECT 'partials', user_id, item_id, NULL, contribution FROM partials_lines
    UNION ALL SELECT 'scores', user_id, item_id, NULL, score FROM scores_lines
    UNION ALL SELECT 'cooccurrence', NULL, item_a, item_b, cnt FROM cooccurrence_lines
    UNION ALL SELECT 'weights', NULL, item_a, item_b, {cast_to_float("weight")} FROM weights_lines""",
)

EXPORT_ORDER = build_query(
    *_FOLDERS,
    """keyed(folder, line_no, number, sort_key) AS (
        SELECT DISTINCT 'user_vectors', line_no, user_id, CAST(user_id AS VARCHAR) FROM entries
        UNION ALL SELECT 'item_ratings', line_no, item_id, CAST(item_id AS VARCHAR) FROM item_ratings_lines
        UNION ALL SELECT 'scores', line_no, 0, concat(user_id, ',', item_id) FROM scores_lines
        UNION ALL SELECT 'cooccurrence', line_no, 0, concat(item_a, ':', item_b) FROM cooccurrence_lines
        UNION ALL SELECT 'weights', line_no, 0, concat(item_a, ':', item_b) FROM weights_lines)""",
    """SELECT folder, line_no, sort_key,
           row_number() OVER (PARTITION BY folder ORDER BY number, sort_key, line_no) AS seq
    FROM keyed""",
)

TAGGED_RATINGS_AND_SCORES = build_query(
    FILE_RATINGS,
    SCORE_LINES,
    """SELECT 'S' AS tag, user_id, item_id, rating AS value FROM accepted
    UNION ALL SELECT 'W', user_id, item_id, score FROM scores_lines""",
)
