"""SQL equivalents of the main batch job's outputs."""

from corater.plans.inputs_sql import (
    FILE_RATINGS,
    LISTINGS,
    STORED_WEIGHTS,
    cosines,
    build_ranking_cte,
    cast_to_float,
    build_query,
)

_ITEMS = "items AS (SELECT item_id FROM ratings UNION ALL SELECT item_id FROM listings)"

_FULL_MATRIX = f"""{_ITEMS}, {cosines()},
matrix AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, coalesce(w.weight, 0) AS weight
    FROM (SELECT DISTINCT * FROM items) a CROSS JOIN (SELECT DISTINCT * FROM items) b
    LEFT JOIN weights w ON w.item_a = a.item_id AND w.item_b = b.item_id)"""

_LEGACY_MATRIX = f"""{_ITEMS},
counts AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.n_lines * b.n_lines) AS cnt
    FROM ratings a JOIN ratings b USING (user_id) GROUP BY 1, 2),
facts AS (
    SELECT item_id, (SELECT count(*) FROM listings l WHERE l.item_id = i.item_id) AS k,
           (SELECT coalesce(sum(n_lines * n_lines), 0) FROM ratings r WHERE r.item_id = i.item_id) AS n
    FROM (SELECT DISTINCT * FROM items) i),
cells AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, cnt, a.n AS n_a, b.n AS n_b,
           if(a.item_id <> b.item_id AND a.n > 0, b.k, 0) AS power_a,
           if(a.item_id <> b.item_id AND b.n > 0, a.k, 0) AS power_b,
           power_a + power_b + if(cnt IS NULL, 0, 1) AS figures
    FROM facts a CROSS JOIN facts b LEFT JOIN counts c ON c.item_a = a.item_id AND c.item_b = b.item_id),
matrix AS (
    SELECT item_a, item_b, CASE figures WHEN 1 THEN 1 WHEN 2 THEN 0
           ELSE {cast_to_float("coalesce(cnt, 2) / sqrt(pow(n_a, power_a) * pow(n_b, power_b))")} END AS weight
    FROM cells WHERE figures > 0)"""

ALL_UNSEEN_ITEMS = build_query(
    FILE_RATINGS,
    LISTINGS,
    _FULL_MATRIX,
    build_ranking_cte(weights="matrix"),
    "SELECT * FROM lists",
)

LEGACY_UNSEEN_ITEMS = build_query(
    FILE_RATINGS,
    LISTINGS,
    _LEGACY_MATRIX,
    build_ranking_cte(weights="matrix"),
    "SELECT * FROM lists",
)

CANDIDATES_BY_COSINE = build_query(
    FILE_RATINGS, cosines(), build_ranking_cte(), "SELECT * FROM lists"
)

CANDIDATES_BY_COUNT = build_query(
    FILE_RATINGS,
    cosines(),
    build_ranking_cte(weights="(SELECT item_a, item_b, cnt AS weight FROM weights)"),
    "SELECT * FROM lists",
)

CANDIDATES_BY_STORED_MODEL = build_query(
    FILE_RATINGS,
    STORED_WEIGHTS,
    build_ranking_cte(weights="stored_weights"),
    "SELECT * FROM lists",
)

SIMILARITY_MATRIX = build_query(
    FILE_RATINGS, LISTINGS, _FULL_MATRIX, "SELECT * FROM matrix"
)

LEGACY_SIMILARITY_MATRIX = build_query(
    FILE_RATINGS, LISTINGS, _LEGACY_MATRIX, "SELECT * FROM matrix"
)

STAGE_FOLDER_INDEX = build_query(
    FILE_RATINGS,
    LISTINGS,
    _LEGACY_MATRIX,
    f"""scores AS (
        SELECT user_id, item_b AS item_id, {cast_to_float("sum(weight * rating)")} AS score
        FROM ratings JOIN matrix ON item_a = ratings.item_id GROUP BY 1, 2),
    lines(folder, lead_id, numeric_key, text_key, size) AS (
        SELECT 'user_vectors', user_id, user_id, '', sum(abs(rating)) FROM accepted GROUP BY user_id
        UNION ALL SELECT 'item_ratings', item_id, item_id, '', abs(rating) FROM accepted
        UNION ALL SELECT 'cooccurrence', item_a, 0, item_a || ':' || item_b, cnt FROM counts
        UNION ALL SELECT 'weights', item_a, 0, item_a || ':' || item_b, weight FROM matrix
        UNION ALL SELECT 'scores', user_id, 0, user_id || ',' || item_id, abs(score) FROM scores
        UNION ALL SELECT 'recommendations', user_id, 0, CAST(user_id AS VARCHAR), abs(score)
                  FROM scores ANTI JOIN ratings USING (user_id, item_id))""",
    """SELECT folder, lead_id, min(place) AS first_line, count(*) AS n_lines, sum(size) AS total
    FROM (SELECT *, rank() OVER (PARTITION BY folder ORDER BY numeric_key, text_key) AS place FROM lines)
    GROUP BY 1, 2""",
)
