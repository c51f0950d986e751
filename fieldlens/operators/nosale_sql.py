"""Check SQL (DuckDB) for the no-sale reports."""

from fieldlens.sources.ingest_sql import ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, label, pct, with_ctes

NO_SALES_CTE = f"""
ns AS (
  SELECT order_no, period, zone, rep, outlet_id, net, {label('reason_category', 'Not recorded')} AS reason_category,
         {label('reason', 'Not recorded')} AS reason
  FROM v WHERE NOT productive
)"""

_BASE = (ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, NO_SALES_CTE)

NO_SALE_VISITS_SQL = with_ctes(*_BASE, body="SELECT * FROM ns")

NO_SALE_BY_CATEGORY_SQL = with_ctes(*_BASE, body="SELECT reason_category, count(*) AS n FROM ns GROUP BY 1")

NO_SALE_BY_ZONE_SQL = with_ctes(*_BASE, body=f"""
SELECT zone, no_sales, tc, {pct('no_sales', 'tc')} AS pct FROM (
  SELECT zone, count(*) FILTER (WHERE NOT productive) AS no_sales, count(*) AS tc FROM v GROUP BY zone
) WHERE no_sales > 0""")

TOP_NO_SALE_REASONS_SQL = with_ctes(*_BASE, """
rc AS (SELECT reason, reason_category, count(*) AS c FROM ns GROUP BY 1, 2),
modal AS (
  SELECT reason, reason_category FROM (
    SELECT *, row_number() OVER (PARTITION BY reason ORDER BY c DESC, reason_category) AS k FROM rc) WHERE k = 1
),
r AS (SELECT reason, sum(c) AS n FROM rc GROUP BY reason)""", body="""
SELECT CAST(row_number() OVER (ORDER BY n DESC, reason) AS INTEGER) AS rank, r.reason, CAST(n AS BIGINT) AS n,
       modal.reason_category
FROM r JOIN modal USING (reason) ORDER BY n DESC, reason LIMIT 14""")

TOP_REASONS_BY_ZONE_SQL = with_ctes(*_BASE, """
zr AS (SELECT zone, reason, count(*) AS n FROM ns GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY zone ORDER BY n DESC, reason) AS INTEGER) AS rank FROM zr)""",
    body="""
SELECT zone, rank, reason, n, CAST(sum(n) OVER (PARTITION BY zone) AS BIGINT) AS top_sum FROM k WHERE rank <= 3""")

CONVERSION_BY_OUTLET_TYPE_SQL = with_ctes(*_BASE, body=f"""
SELECT outlet_type, tc, pc, {pct('pc', 'tc')} AS conversion, net,
       round_even(CAST(net AS DOUBLE) / CAST(greatest(pc, 1) AS DOUBLE), 0) AS avg_order FROM (
  SELECT outlet_type, count(*) AS tc, count(*) FILTER (WHERE productive) AS pc, CAST(sum(net) AS DECIMAL(18,2)) AS net
  FROM v GROUP BY 1)""")
