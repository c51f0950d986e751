"""Check SQL (DuckDB) for the outlet-coverage reports."""

from fieldlens.sources.ingest_sql import (
    BEAT_COVERAGE_CTE, ORDER_LINES_CTE, OUTLETS_CTE, SCOPED_CTE, VISITS_CTE, pct, with_ctes,
)

ACTIVITY_CTE = """
act AS (
  SELECT o.outlet_id, o.zone, o.outlet_type,
         o.outlet_id IN (SELECT outlet_id FROM v WHERE outlet_id IS NOT NULL) AS visited,
         o.outlet_id IN (SELECT outlet_id FROM v WHERE productive AND outlet_id IS NOT NULL) AS ordered
  FROM o
),
activity AS (SELECT outlet_id, zone, outlet_type, coalesce(visited, false) AS visited, coalesce(ordered, false) AS ordered FROM act)"""

ZONE_COVERAGE_CTE = f"""
zc AS (
  SELECT a.zone, outlets, visited, ordered, {pct('visited', 'outlets')} AS visited_pct,
         {pct('ordered', 'outlets')} AS ordered_pct, CAST(coalesce(zn.net, 0) AS DECIMAL(18,2)) AS net
  FROM (SELECT zone, count(*) AS outlets, count(*) FILTER (WHERE visited) AS visited,
               count(*) FILTER (WHERE ordered) AS ordered FROM activity GROUP BY zone) a
  LEFT JOIN (SELECT zone, sum(net) AS net FROM v GROUP BY zone) zn ON a.zone = zn.zone
)"""

TYPE_COVERAGE_CTE = f"""
tcov AS (
  SELECT outlet_type, outlets, ordered, {pct('ordered', 'outlets')} AS ordered_pct FROM (
    SELECT outlet_type, count(*) AS outlets, count(*) FILTER (WHERE ordered) AS ordered FROM activity GROUP BY 1)
)"""

ZERO_SALE_BEATS_CTE = """
zsb AS (
  SELECT count(*) AS beats_total, count(*) FILTER (WHERE net <= 0) AS beats_zero
  FROM (SELECT beat, sum(net) AS net FROM bc WHERE beat IS NOT NULL GROUP BY beat)
)"""

_BASE = (ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, OUTLETS_CTE, ACTIVITY_CTE)

OUTLET_ACTIVITY_SQL = with_ctes(*_BASE, body="SELECT * FROM activity")

OUTLET_MIX_SQL = with_ctes(OUTLETS_CTE, body="""
SELECT 'total' AS dimension, '' AS name, count(*) AS n FROM o
UNION ALL SELECT 'untagged', '', count(*) FILTER (WHERE outlet_type = 'Untagged') FROM o
UNION ALL SELECT 'type', outlet_type, count(*) FROM o GROUP BY outlet_type
UNION ALL SELECT 'zone', zone, count(*) FROM o GROUP BY zone
UNION ALL SELECT 'channel', channel, count(*) FROM o GROUP BY channel""")

ZONE_COVERAGE_SQL = with_ctes(*_BASE, ZONE_COVERAGE_CTE, body="SELECT * FROM zc")

TYPE_COVERAGE_SQL = with_ctes(*_BASE, TYPE_COVERAGE_CTE, body="SELECT * FROM tcov")

ZERO_SALE_BEATS_SQL = with_ctes(BEAT_COVERAGE_CTE, ZERO_SALE_BEATS_CTE, body="SELECT beats_total, beats_zero FROM zsb")
