"""Check SQL (DuckDB) for the people reports and the rep scorecard."""

from fieldlens.sources.ingest_sql import (
    ORDER_LINES_CTE, PRODUCTIVITY_CTE, SCOPED_CTE, STAFF_CTE, VISITS_CTE, pct, ratio, with_ctes,
)

PEOPLE_BREAKDOWN_SQL = with_ctes(STAFF_CTE, """
d AS (
  SELECT 'designation' AS dimension, designation AS name FROM st
  UNION ALL SELECT 'level', level FROM st
  UNION ALL SELECT 'region', region FROM st WHERE is_active
),
c AS (SELECT dimension, name, count(*) AS n FROM d GROUP BY dimension, name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY n DESC, name) AS INTEGER) AS rank FROM c)""",
    body="SELECT dimension, name, n, rank FROM r WHERE dimension <> 'region' OR rank <= 14")

PEOPLE_STATUS_SQL = with_ctes(STAFF_CTE, body="""
SELECT count(*) FILTER (WHERE is_active) AS active, count(*) FILTER (WHERE NOT is_active) AS inactive,
       count(*) FILTER (WHERE is_field) AS field FROM st""")

JOINERS_BY_MONTH_SQL = with_ctes(STAFF_CTE, body="""
SELECT month, n FROM (
  SELECT strftime(joined, '%Y-%m') AS month, count(*) AS n FROM st WHERE joined IS NOT NULL GROUP BY 1
) ORDER BY month DESC LIMIT 14""")

REP_SCORECARD_CTE = f"""
rs0 AS (
  SELECT rep, arg_min(zone, order_no) AS zone, arg_min(rep_level, order_no) AS level0,
         count(*) AS tc, count(*) FILTER (WHERE productive) AS pc, CAST(sum(net) AS DECIMAL(18,2)) AS net,
         count(DISTINCT outlet_id) AS outlets
  FROM v GROUP BY rep
),
days AS (SELECT rep, sum(present_days) AS days FROM prs GROUP BY rep),
rs1 AS (
  SELECT rs0.rep, zone, CASE WHEN level0 = '' THEN 'Unassigned' ELSE level0 END AS level, tc, pc, net, outlets,
         CAST(coalesce(days.days, 0) AS DOUBLE) AS days
  FROM rs0 LEFT JOIN days ON rs0.rep = days.rep
),
rs AS (
  SELECT rep, zone, level, tc, pc, net, outlets, days, {pct('pc', 'tc')} AS conversion,
         {ratio('tc', 'days', 1)} AS visits_per_day, {ratio('net', 'days', 0)} AS sales_per_day,
         CAST(row_number() OVER (ORDER BY net DESC, rep) AS INTEGER) AS rank
  FROM rs1
)"""

REP_SCORECARD_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, PRODUCTIVITY_CTE, REP_SCORECARD_CTE,
                              body="SELECT * FROM rs")

IDLE_REPS_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, STAFF_CTE, """
idle AS (SELECT rep FROM st WHERE is_active AND is_field AND rep NOT IN (SELECT rep FROM v))""", body="""
SELECT CAST(row_number() OVER (ORDER BY rep) AS INTEGER) AS rank, rep, (SELECT count(*) FROM idle) AS idle_total
FROM idle ORDER BY rep LIMIT 40""")
