"""SQL equivalent of the impression backfill. Builds a full model for each day."""

from corater.plans.inputs_sql import EVENTS, cast_to_float, build_query

REPLAYED_IMPRESSIONS = build_query(
    EVENTS,
    """shown AS (
        SELECT DISTINCT impression_id, user_id, item_id, make_timestamp(epoch_us(shown_at))::DATE AS model_date
        FROM impressions)""",
    """known AS MATERIALIZED (
        SELECT model_date, user_id, item_id, max(rating) AS rating,
               count(*) OVER (PARTITION BY model_date, item_id) AS n_raters
        FROM (SELECT DISTINCT model_date FROM shown) JOIN usable ON epoch_us(received_at) < epoch_us(model_date)
        GROUP BY 1, 2, 3)""",
    "histories AS MATERIALIZED (FROM known SEMI JOIN shown USING (model_date, user_id))",
    f"""weights AS (
        SELECT model_date, a.item_id, b.item_id AS item_b,
               {cast_to_float("count(*) / sqrt(a.n_raters * b.n_raters)")} AS weight
        FROM (FROM known SEMI JOIN histories USING (model_date, item_id)) a JOIN known b USING (model_date, user_id)
        GROUP BY 1, 2, 3, a.n_raters, b.n_raters)""",
    f"""lists AS (
        SELECT *, row_number() OVER (PARTITION BY model_date, user_id ORDER BY score DESC, item_id) AS rnk
        FROM (SELECT model_date, user_id, item_b AS item_id, {cast_to_float("sum(weight * rating)")} AS score
              FROM histories JOIN weights USING (model_date, item_id) GROUP BY 1, 2, 3)
        ANTI JOIN histories USING (model_date, user_id, item_id))""",
    """SELECT impression_id, model_date,
           CASE WHEN is_user IS NULL THEN 'unknown_user' WHEN is_item IS NULL THEN 'unknown_item'
                WHEN rating IS NOT NULL THEN 'rated' WHEN rnk IS NULL THEN 'unrelated' ELSE 'candidate' END AS status,
           score, rnk
    FROM shown
    LEFT JOIN (SELECT DISTINCT model_date, user_id, true AS is_user FROM known) USING (model_date, user_id)
    LEFT JOIN (SELECT DISTINCT model_date, item_id, true AS is_item FROM known) USING (model_date, item_id)
    LEFT JOIN histories USING (model_date, user_id, item_id)
    LEFT JOIN lists USING (model_date, user_id, item_id)""",
)
