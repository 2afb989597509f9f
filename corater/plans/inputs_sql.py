"""Shared DuckDB SQL common table expressions (CTEs) used to build the reference query for each job."""

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
TEST_FROM = "TIMESTAMPTZ '2024-11-01 00:00:00+00'"


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by the final query."""
    *ctes, query = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + query


def cast_to_float(value: str) -> str:
    """Return a SQL expression that rounds `value` to 32-bit float precision."""
    return f"CAST(CAST({value} AS FLOAT) AS DOUBLE)"


def integer(text: str) -> str:
    """Return a SQL expression that parses `text` as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN TRY_CAST(trim({text}) AS BIGINT) END"


def number(text: str) -> str:
    """Return a SQL expression that parses `text` as a finite number, yielding null if it is invalid."""
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def build_stage_cte(
    table: str, folder: str, separators: str, columns: str, is_count: bool = False
) -> str:
    """Build the `{folder}_lines` CTE, which parses each line into two ids and a value and drops malformed lines."""
    pattern = f"(?s)^(.*?){separators[0]}(.*?){separators[1]}(.*)$"
    value = (integer if is_count else number)("f.z")
    return f"""{folder}_lines(line_no, {columns}) AS (
        SELECT line_no, {integer("f.x")} AS x, {integer("f.y")} AS y, {value} AS z
        FROM (SELECT line_no, regexp_extract(line, '{pattern}', ['x', 'y', 'z']) AS f
              FROM {table} WHERE folder = '{folder}')
        WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)"""


def cosines(ratings: str = "ratings", name: str = "weights") -> str:
    """Build a CTE with the co-occurrence count and cosine similarity of each item pair with a common rater."""
    return f"""{name} AS MATERIALIZED (
        WITH support AS (SELECT item_id, count(*) AS n FROM {ratings} GROUP BY 1),
        counts AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cnt
                   FROM {ratings} a JOIN {ratings} b USING (user_id) GROUP BY 1, 2)
        SELECT item_a, item_b, cnt, a.n AS n_a, b.n AS n_b, {cast_to_float("cnt / sqrt(a.n * b.n)")} AS weight
        FROM counts JOIN support a ON a.item_id = item_a JOIN support b ON b.item_id = item_b)"""


def build_neighbours_cte(weights: str, top_k: int, name: str = "neighbours") -> str:
    """Build a CTE with each item's `top_k` neighbours by positive weight, excluding the item itself."""
    return f"""{name} AS (
        SELECT *, row_number() OVER (PARTITION BY item_a ORDER BY weight DESC, item_b) AS rnk
        FROM {weights} WHERE item_a <> item_b AND weight > 0 QUALIFY rnk <= {top_k})"""


def build_ranking_cte(
    ratings: str = "ratings", weights: str = "weights", name: str = "lists"
) -> str:
    """Build a CTE that scores and ranks each user's unrated candidate items."""
    return f"""{name} AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rnk
        FROM (SELECT r.user_id, w.item_b AS item_id, {cast_to_float("sum(w.weight * r.rating)")} AS score
              FROM {ratings} r JOIN {weights} w ON w.item_a = r.item_id GROUP BY 1, 2) scores
        ANTI JOIN {ratings} USING (user_id, item_id))"""


EVENTS = """usable AS (
    SELECT * FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)),
dated AS (SELECT DISTINCT * FROM usable WHERE rated_at IS NOT NULL)"""

EVENT_RATINGS = f"{EVENTS}, ratings AS (SELECT user_id, item_id, max(rating) AS rating FROM usable GROUP BY 1, 2)"

SESSION_EVENTS = f"""{EVENTS},
pauses AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM dated),
session_events AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY rated_at) AS session_no
    FROM pauses)"""

VALID_CHANGES = """valid_changes AS (
    SELECT * FROM rating_changes WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (removed OR isfinite(rating)))"""

FILE_RATINGS = f"""fields AS (
    SELECT line_no, file_name, len(f) AS n_fields,
           {integer("f[1]")} AS user_id, {integer("f[2]")} AS item_id, {number("f[3]")} AS rating
    FROM (SELECT *, regexp_split_to_array(line, '[\t,]') AS f FROM rating_lines)),
parsed AS (
    SELECT *, CASE WHEN n_fields < 3 THEN 'short' WHEN user_id IS NULL THEN 'user'
                   WHEN item_id IS NULL THEN 'item' WHEN rating IS NULL THEN 'rating' END AS reason
    FROM fields),
accepted AS (SELECT * FROM parsed WHERE reason IS NULL),
ratings AS (SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_lines FROM accepted GROUP BY 1, 2)"""

LISTINGS = f"""listings AS (
    SELECT {integer("split_part(line, ',', 1)")} AS item_id FROM catalog_lines WHERE item_id IS NOT NULL)"""

HISTORY_ENTRIES = f"""tokens AS (
    SELECT line_no, {integer("halves[1]")} AS user_id, string_split(unnest(string_split(halves[2], ',')), ':') AS token
    FROM (SELECT line_no, string_split(line, '\t') AS halves FROM stage_lines WHERE folder = 'user_vectors')
    WHERE len(halves) = 2),
entries AS (
    SELECT line_no, user_id, {integer("token[1]")} AS item_id, {number("token[2]")} AS rating FROM tokens
    QUALIFY bool_and(len(token) = 2 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)
        OVER (PARTITION BY line_no))"""

ITEM_RATING_LINES = build_stage_cte(
    "stage_lines", "item_ratings", "\t:", "item_id, user_id, rating"
)
PARTIAL_LINES = build_stage_cte(
    "stage_lines", "partials", "\t,", "user_id, item_id, contribution"
)
SCORE_LINES = build_stage_cte("stage_lines", "scores", "\t,", "user_id, item_id, score")
COUNT_LINES = build_stage_cte(
    "model_lines", "cooccurrence", ":\t", "item_a, item_b, cnt", is_count=True
)
WEIGHT_LINES = build_stage_cte(
    "model_lines", "weights", ":\t", "item_a, item_b, weight"
)

STORED_WEIGHTS = f"""{WEIGHT_LINES},
stored_weights AS (SELECT item_a, item_b, max({cast_to_float("weight")}) AS weight FROM weights_lines GROUP BY 1, 2)"""
