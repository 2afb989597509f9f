"""SQL equivalents of the ingestion jobs."""

from corater.plans.inputs_sql import FILE_RATINGS, LISTINGS, build_query

LINE_OUTCOMES = build_query(
    FILE_RATINGS,
    """SELECT line_no, a.user_id, a.item_id, a.rating, p.reason FROM parsed p LEFT JOIN accepted a USING (line_no)""",
)

FILE_VERDICTS = build_query(
    FILE_RATINGS,
    """SELECT file_name, count(*) AS n_lines, count(reason) AS n_malformed,
           min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
           count(reason) = 0 AS accepted, if(count(reason) = 0, count(*), 0) AS n_loaded
    FROM parsed GROUP BY 1""",
)

CATALOG_ITEMS = build_query(LISTINGS, "SELECT item_id FROM listings")
