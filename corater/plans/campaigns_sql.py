"""SQL equivalent of the starter title selection."""

from corater.plans.inputs_sql import EVENT_RATINGS, build_query

STARTER_TITLES = build_query(
    EVENT_RATINGS,
    "histories AS MATERIALIZED (SELECT list(item_id) AS items FROM ratings GROUP BY user_id)",
    """picks(rnk, item_id, n_new, picked) AS (
        SELECT 0::BIGINT, NULL::BIGINT, 0::BIGINT, []::BIGINT[]
        UNION ALL (
            SELECT rnk + 1, item, count(*) AS gain, list_append(picked, item)
            FROM (SELECT rnk, picked, unnest(items) AS item
                  FROM picks, histories WHERE rnk < 20 AND NOT list_has_any(items, picked))
            GROUP BY rnk, picked, item QUALIFY row_number() OVER (ORDER BY gain DESC, item) = 1))""",
    """SELECT rnk, item_id, n_raters, n_new,
           sum(n_new) OVER (ORDER BY rnk) / (SELECT count(*) FROM histories) AS coverage
    FROM picks JOIN (SELECT item_id, count(*) AS n_raters FROM ratings GROUP BY 1) USING (item_id)""",
)
