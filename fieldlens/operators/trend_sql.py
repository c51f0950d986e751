"""Check SQL (DuckDB) for the headline and trend reports."""

from fieldlens.sources.ingest_sql import (
    BEATS_CTE, ORDER_LINES_CTE, OUTLETS_CTE, PRODUCTIVITY_CTE, SCOPED_CTE, STAFF_CTE, VISITS_CTE,
    pct, ratio, with_ctes,
)

PERIOD_SPINE_CTE = """
spine AS (SELECT CAST(unnest([DATE '2026-04-01', DATE '2026-05-01', DATE '2026-06-01', DATE '2026-07-01', DATE '2026-08-01']) AS DATE) AS period)"""

TREND_CTE = f"""
mv AS (SELECT period, count(*) AS tc, count(*) FILTER (WHERE productive) AS pc, sum(net) AS net FROM v GROUP BY period),
mp AS (SELECT period, count(*) FILTER (WHERE present_days > 0) AS users, sum(present_days) AS present_days FROM prs GROUP BY period),
mt0 AS (
  SELECT s.period, CAST(coalesce(tc, 0) AS BIGINT) AS tc, CAST(coalesce(pc, 0) AS BIGINT) AS pc,
         CAST(coalesce(net, 0) AS DECIMAL(18,2)) AS net, CAST(coalesce(users, 0) AS BIGINT) AS users,
         CAST(coalesce(present_days, 0) AS DOUBLE) AS present_days
  FROM spine s LEFT JOIN mv USING (period) LEFT JOIN mp USING (period)
),
mt AS (
  SELECT period, tc, pc, {pct('pc', 'tc')} AS conversion, net, users, present_days,
         {ratio('tc', 'present_days', 1)} AS visits_per_day, {ratio('net', 'present_days', 0)} AS sales_per_day
  FROM mt0
)"""

COMPLETE_CTE = """
dpu AS (SELECT period, users, present_days,
               CASE WHEN users = 0 THEN 0.0 ELSE present_days / users END AS days_per_user FROM mt),
cm AS (SELECT period, users, present_days, days_per_user,
              days_per_user >= 0.7 * (SELECT median(days_per_user) FROM dpu) AS complete FROM dpu)"""

_BASE = (ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, PRODUCTIVITY_CTE, PERIOD_SPINE_CTE, TREND_CTE)

MONTHLY_TREND_SQL = with_ctes(*_BASE, body="SELECT * FROM mt")

COMPLETE_MONTHS_SQL = with_ctes(*_BASE, COMPLETE_CTE, body="SELECT * FROM cm")

KPI_DELTAS_SQL = with_ctes(
    *_BASE,
    COMPLETE_CTE,
    """
last2 AS (
  SELECT mt.*, row_number() OVER (ORDER BY period DESC) AS n FROM mt JOIN cm USING (period) WHERE cm.complete
),
long AS (
  SELECT period, n, unnest([
    {'metric': 'tc', 'v': CAST(tc AS DOUBLE)}, {'metric': 'pc', 'v': CAST(pc AS DOUBLE)},
    {'metric': 'conversion', 'v': conversion}, {'metric': 'net', 'v': CAST(net AS DOUBLE)},
    {'metric': 'visits_per_day', 'v': visits_per_day}, {'metric': 'sales_per_day', 'v': sales_per_day}
  ]) AS m FROM last2 WHERE n <= 2
),
pairs AS (
  SELECT b.m.metric AS metric, b.period AS base_period, c.period AS period, b.m.v AS base_value, c.m.v AS value
  FROM long b JOIN long c ON b.m.metric = c.m.metric AND b.n = 2 AND c.n = 1
)""",
    body="""
SELECT metric, base_period, period, base_value, value,
       CASE WHEN metric = 'conversion' THEN round_even(value - base_value, 1)
            WHEN base_value = 0 THEN 0.0
            ELSE round_even((value - base_value) / base_value * 100, 1) END AS change,
       CASE WHEN metric = 'conversion' THEN 'pp' ELSE '%' END AS unit
FROM pairs""",
)

HEADCOUNT_ARC_SQL = with_ctes(
    PRODUCTIVITY_CTE,
    body=f"""
SELECT period, roster, active, tc, pc, {pct('pc', 'tc')} AS conversion FROM (
  SELECT period, count(*) AS roster, count(*) FILTER (WHERE status = 'Active') AS active,
         CAST(sum(tc) AS BIGINT) AS tc, CAST(sum(pc) AS BIGINT) AS pc
  FROM prs GROUP BY period)""",
)

HEADLINE_KPIS_SQL = with_ctes(
    ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, PRODUCTIVITY_CTE, STAFF_CTE, OUTLETS_CTE, BEATS_CTE,
    f"""
k AS (
  SELECT (SELECT count(*) FROM st) AS users_total,
         (SELECT count(*) FILTER (WHERE is_active) FROM st) AS users_active,
         (SELECT count(*) FILTER (WHERE is_active AND is_field) FROM st) AS users_field,
         (SELECT count(*) FROM o) AS outlets,
         (SELECT count(*) FROM bt) AS beats,
         (SELECT count(*) FILTER (WHERE is_active) FROM bt) AS beats_active,
         count(*) AS tc, count(*) FILTER (WHERE productive) AS pc,
         CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS net,
         (SELECT CAST(coalesce(sum(present_days), 0) AS DOUBLE) FROM prs) AS present_days,
         count(DISTINCT outlet_id) AS outlets_visited,
         count(DISTINCT outlet_id) FILTER (WHERE productive) AS outlets_ordered,
         CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
         coalesce(sum(lines) FILTER (WHERE productive), 0) AS pc_lines
  FROM v
)""",
    body=f"""
SELECT users_total, users_active, users_field, outlets, beats, beats_active, tc, pc,
       {pct('pc', 'tc')} AS conversion, net, {ratio('net', 'pc', 0)} AS avg_order, present_days,
       {ratio('tc', 'present_days', 1)} AS visits_per_day, {ratio('net', 'present_days', 0)} AS sales_per_day,
       outlets_visited, outlets_ordered, lines, {ratio('pc_lines', 'pc', 2)} AS lines_per_pc,
       {pct('outlets_visited', 'outlets')} AS coverage_pct, {pct('outlets_ordered', 'outlets')} AS billed_pct
FROM k""",
)


# The streamed trend's final result equals the batch trend.
STREAM_MONTHLY_TREND_SQL = MONTHLY_TREND_SQL
