"""DuckDB SQL equivalent of the erasure report."""

from corater.plans.inputs_sql import integer, build_query

ERASED_LINES = build_query(
    """fields AS (
        SELECT 'ratings' AS source, file_name AS name, regexp_split_to_array(line, '[\t,]')[1] AS field
        FROM rating_lines
        UNION ALL
        SELECT 'stages', folder, CASE WHEN folder = 'item_ratings' THEN regexp_split_to_array(line, '[\t,:]')[2]
                                      ELSE regexp_split_to_array(line, '[\t,]')[1] END
        FROM stage_lines)""",
    f"owned AS (SELECT source, name, {integer('field')} AS owner FROM fields)",
    """judged AS (
        SELECT source, name, CASE WHEN user_id IS NULL THEN owner END AS closed
        FROM owned LEFT JOIN members ON user_id = owner)""",
    """SELECT source, name, count(*) - count(closed) AS n_kept, count(closed) AS n_erased,
              count(DISTINCT closed) AS n_accounts
       FROM judged GROUP BY 1, 2""",
)
