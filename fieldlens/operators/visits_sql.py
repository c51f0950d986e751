"""Check SQL (DuckDB) for the visit and product-line grains and the export overlap."""

from fieldlens.sources.ingest_sql import ORDER_LINES_CTE, PRODUCT_LINES_CTE, SCOPED_CTE, VISITS_CTE, with_ctes

BUILD_VISITS_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, body="""
SELECT order_no, period, visit_date, zone, region, outlet_id, outlet_type, rep, rep_level, net, lines, productive,
       reason_category, reason FROM v""")

BUILD_PRODUCT_LINES_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, PRODUCT_LINES_CTE, body="SELECT * FROM pl")

EXPORT_OVERLAP_SQL = with_ctes(ORDER_LINES_CTE, body="""
SELECT order_no, count(DISTINCT src_file) AS files,
       count(DISTINCT src_file) = (SELECT count(DISTINCT src_file) FROM ol) AS in_all_files,
       count(*) AS rows
FROM ol WHERE order_no IS NOT NULL GROUP BY order_no HAVING count(DISTINCT src_file) > 1""")

# A stream's final result equals the batch report over the whole table.
STREAM_VISITS_SQL = BUILD_VISITS_SQL
STREAM_EXPORT_OVERLAP_SQL = EXPORT_OVERLAP_SQL
