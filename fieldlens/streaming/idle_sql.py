"""Check SQL (DuckDB) for reps and outlets without visits: each visit day is set against all later ones."""

from fieldlens.sources.ingest_sql import ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, with_ctes

STREAM_IDLE_REPS_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, body="").rstrip() + """,
days AS (
  SELECT DISTINCT 'rep' AS kind, rep AS name, visit_date AS day, 3 AS days FROM v WHERE visit_date IS NOT NULL AND rep <> ''
  UNION
  SELECT DISTINCT 'outlet', outlet_id, visit_date, 30 FROM v WHERE visit_date IS NOT NULL AND outlet_id IS NOT NULL
)
SELECT a.kind, a.name, a.day AS last_visit, a.day + a.days AS alert_on, min(b.day) AS back_on
FROM days a LEFT JOIN days b ON b.kind = a.kind AND b.name = a.name AND b.day > a.day
GROUP BY a.kind, a.name, a.day, a.days
HAVING a.day + a.days <= (SELECT max(visit_date) FROM v) AND (min(b.day) IS NULL OR min(b.day) > a.day + a.days)"""
