"""Check SQL (DuckDB) for outlet retention, from exact sets; the report is exact too for zones of up to 16,384 outlets."""

from fieldlens.sources.ingest_sql import ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, pct, with_ctes

OUTLET_RETENTION_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, body="").rstrip() + f""",
months AS (SELECT CAST(range AS DATE) AS period FROM range(DATE '2026-04-01', DATE '2026-09-01', INTERVAL 1 MONTH)),
zones AS (SELECT DISTINCT zone FROM v UNION SELECT NULL FROM v),
billed AS (
  SELECT DISTINCT zone, period, outlet_id FROM v WHERE productive AND outlet_id IS NOT NULL
  UNION SELECT DISTINCT NULL, period, outlet_id FROM v WHERE productive AND outlet_id IS NOT NULL
),
counted AS (
  SELECT z.zone, a.period AS from_period, b.period AS to_period, count(f.outlet_id) AS billed_from, count(t.outlet_id) AS billed_both
  FROM zones z JOIN months a ON true JOIN months b ON a.period < b.period
  LEFT JOIN billed f ON f.zone IS NOT DISTINCT FROM z.zone AND f.period = a.period
  LEFT JOIN billed t ON t.zone IS NOT DISTINCT FROM z.zone AND t.period = b.period AND t.outlet_id = f.outlet_id
  GROUP BY z.zone, a.period, b.period
)
SELECT *, {pct('billed_both', 'billed_from')} AS retained_pct FROM counted"""
