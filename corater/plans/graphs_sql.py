"""SQL equivalents of the connected component and frequent itemset jobs."""

from corater.plans.inputs_sql import EVENT_RATINGS, cosines, build_query

_COMPONENTS = """reach(item_id, reached) AS (
    SELECT DISTINCT item_id, item_id FROM ratings
    UNION SELECT item_b, reached FROM reach JOIN links ON item_a = item_id WHERE reached < item_b),
components AS (SELECT item_id, min(reached) AS component FROM reach GROUP BY 1)"""

GRAPH_COMPONENTS = build_query(
    EVENT_RATINGS,
    cosines(name="links"),
    _COMPONENTS,
    """nodes AS (
        SELECT DISTINCT 'user' AS kind, user_id AS node_id, component FROM ratings JOIN components USING (item_id)
        UNION ALL SELECT 'item', item_id, component FROM components)""",
    """SELECT *, count(*) FILTER (kind = 'user') OVER (PARTITION BY component) AS n_users,
           count(*) FILTER (kind = 'item') OVER (PARTITION BY component) AS n_items
    FROM nodes""",
)

ITEM_FAMILIES = build_query(
    EVENT_RATINGS,
    cosines(),
    "links AS (SELECT * FROM weights WHERE item_a <> item_b AND cnt >= 2 AND weight >= 0.25)",
    _COMPONENTS,
    """SELECT item_id, component AS family_id, count(*) OVER (PARTITION BY component) AS family_size,
           (SELECT count(*) FROM links WHERE item_a = item_id) AS n_links
    FROM components""",
)

FREQUENT_ITEM_SETS = build_query(
    EVENT_RATINGS,
    "bar AS (SELECT greatest(5, ceil(count(DISTINCT user_id) / 500)) AS min_users FROM ratings)",
    """held_1 AS (
        SELECT user_id, CAST(item_id AS VARCHAR) AS item_set, item_id AS last FROM ratings
        QUALIFY count(*) OVER (PARTITION BY item_id) >= (FROM bar))""",
    *(
        f"""held_{size} AS (
            SELECT user_id, concat(h.item_set, ',', r.last) AS item_set, r.last
            FROM held_{size - 1} h JOIN held_1 r USING (user_id) WHERE r.last > h.last
            QUALIFY count(*) OVER (PARTITION BY h.item_set, r.last) >= (FROM bar))"""
        for size in (2, 3, 4)
    ),
    " UNION ALL ".join(
        f"SELECT item_set, {size} AS n_items, count(*) AS n_users FROM held_{size} GROUP BY 1"
        for size in (2, 3, 4)
    ),
)
