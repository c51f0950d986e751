"""Check SQL (DuckDB) for the distributor of each visit's day: the latest line is searched for every visit."""

from fieldlens.sources.ingest_sql import BEATS_CTE, ORDER_LINES_CTE, SCOPED_CTE, SKU_CTE, VISITS_CTE, trim_ws, with_ctes

DISTRIBUTOR_AT_VISIT_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, SKU_CTE, BEATS_CTE, body="").rstrip() + f""",
vb AS (SELECT order_no, first(beat ORDER BY src_file, src_row) AS beat FROM sl WHERE order_no IS NOT NULL GROUP BY order_no),
served AS (SELECT * FROM sk WHERE date IS NOT NULL AND beat <> '' AND distributor <> 'Unmapped'),
latest AS (
  SELECT order_no, last(distributor ORDER BY date, src_file, src_row) AS by_line
  FROM v JOIN vb USING (order_no) JOIN served ON served.beat = vb.beat AND date <= visit_date GROUP BY order_no
),
master AS (
  SELECT {trim_ws('beat')} AS beat, min({trim_ws('distributor')}) AS by_master
  FROM bt WHERE {trim_ws('beat')} <> '' AND {trim_ws('distributor')} <> '' GROUP BY 1
)
SELECT order_no, visit_date, vb.beat, coalesce(by_line, by_master, 'Unmapped') AS distributor,
       CASE WHEN by_line IS NOT NULL THEN 'lines' WHEN by_master IS NOT NULL THEN 'master' ELSE 'none' END AS source, net
FROM v JOIN vb USING (order_no) LEFT JOIN latest USING (order_no) LEFT JOIN master ON master.beat = vb.beat"""
