"""Reference SQL for the expected contents of the streaming jobs' tables once all input has been processed."""

from corater.plans.inputs_sql import (
    EVENT_RATINGS,
    EVENTS,
    FILE_RATINGS,
    SESSION_EVENTS,
    STORED_WEIGHTS,
    VALID_CHANGES,
    cosines,
    build_ranking_cte,
    build_query,
)

INGESTED_RATINGS = build_query(
    FILE_RATINGS, "SELECT line_no, file_name, user_id, item_id, rating FROM accepted"
)

CURRENT_RATINGS = build_query(
    VALID_CHANGES,
    """SELECT user_id, item_id, rating, changed_at, change_id FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND NOT removed""",
)

CURRENT_SIMILARITY = build_query(
    EVENT_RATINGS, cosines(), "SELECT item_a, item_b, cnt, weight FROM weights"
)

CURRENT_LISTS = build_query(
    EVENT_RATINGS,
    STORED_WEIGHTS,
    build_ranking_cte(weights="stored_weights"),
    "SELECT * FROM lists WHERE rnk <= 10",
)

ITEM_TRENDS = build_query(
    EVENTS,
    """SELECT item_id, CAST(make_timestamp(epoch_us(rated_at)) AS DATE) - CAST(age AS INTEGER) AS window_start,
           count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM dated, range(7) t(age) WHERE epoch_us(received_at) - epoch_us(rated_at) <= 86400000000 GROUP BY 1, 2""",
)

RATING_SESSIONS = build_query(
    SESSION_EVENTS,
    """SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_events,
           list_sort(list(DISTINCT item_id)) AS item_ids
    FROM session_events GROUP BY user_id, session_no""",
)

IMPRESSION_OUTCOMES = build_query(
    EVENTS,
    """SELECT event_id, impression_id, user_id, item_id,
           (epoch_us(rated_at) - epoch_us(shown_at)) // 1000000 AS delay_seconds
    FROM dated JOIN impressions USING (user_id, item_id)
    WHERE epoch_us(rated_at) - epoch_us(shown_at) BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY shown_at DESC, impression_id DESC) = 1""",
)
