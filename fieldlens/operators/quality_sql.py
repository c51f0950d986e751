"""Check SQL (DuckDB) for the data-quality and reconciliation reports."""

from fieldlens.operators.coverage_sql import ZERO_SALE_BEATS_CTE
from fieldlens.operators.nosale_sql import NO_SALES_CTE
from fieldlens.sources.ingest_sql import (
    BEAT_COVERAGE_CTE, CHANNEL_CTE, ORDER_LINES_CTE, OUTLETS_CTE, PRODUCT_LINES_CTE, PRODUCTIVITY_CTE, SCOPED_CTE,
    STAFF_CTE, VISITS_CTE, pct, with_ctes,
)

DATA_QUALITY_SQL = with_ctes(
    ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, PRODUCT_LINES_CTE, NO_SALES_CTE, OUTLETS_CTE, STAFF_CTE,
    BEAT_COVERAGE_CTE, ZERO_SALE_BEATS_CTE, CHANNEL_CTE, body=f"""
SELECT count(*) FILTER (WHERE outlet_type = 'Untagged') AS outlets_untagged,
       {pct("count(*) FILTER (WHERE outlet_type = 'Untagged')", 'count(*)')} AS outlets_untagged_pct,
       (SELECT count(*) FILTER (WHERE category = 'Uncategorised') FROM pl) AS lines_uncategorised,
       count(*) FILTER (WHERE channel = 'MT') AS mt_outlets,
       (SELECT count(*) FILTER (WHERE designation = 'Unassigned') FROM st) AS users_no_designation,
       (SELECT beats_zero FROM zsb) AS beats_zero, (SELECT beats_total FROM zsb) AS beats_total,
       (SELECT count(*) FILTER (WHERE reason = 'Not recorded') FROM ns) AS reason_blank,
       (SELECT count(*) > 0 FROM cs) AS channel_summary_supplied
FROM o""")

RECONCILE_TOTALS_SQL = with_ctes(
    ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, PRODUCT_LINES_CTE, PRODUCTIVITY_CTE, CHANNEL_CTE, f"""
vals AS (
  SELECT CAST((SELECT coalesce(sum(net), 0) FROM ol) AS DOUBLE) AS dump_net,
         CAST((SELECT coalesce(sum(net), 0) FROM v) AS DOUBLE) AS visit_net,
         (SELECT {pct('sum(pc)', 'sum(tc)')} FROM prs) AS reported,
         (SELECT {pct('count(*) FILTER (WHERE productive)', 'count(*)')} FROM v) AS derived,
         CAST((SELECT coalesce(sum(net), 0) FROM cs) AS DOUBLE) AS summary_net,
         (SELECT count(*) FROM cs) AS summary_rows,
         CAST((SELECT coalesce(sum(net), 0) FROM pl) AS DOUBLE) AS lines_net
  FROM (SELECT 1)
)""", body="""
SELECT 'net_vs_dump' AS "check", dump_net AS expected, visit_net AS actual, abs(visit_net - dump_net) < 1 AS ok FROM vals
UNION ALL
SELECT 'conversion_vs_report', reported, derived, abs(derived - reported) <= 1 FROM vals
UNION ALL
SELECT 'channel_summary_vs_lines', summary_net, lines_net, abs(lines_net - summary_net) <= abs(summary_net) * 0.01
FROM vals WHERE summary_rows > 0""")
