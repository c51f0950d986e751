"""Check SQL (DuckDB) for the assortment and manager reports over the UPC pivot."""

from fieldlens.operators.category_sql import PRODUCT_CATEGORY_CTE
from fieldlens.operators.people_sql import REP_SCORECARD_CTE
from fieldlens.operators.trend_sql import PERIOD_SPINE_CTE
from fieldlens.sources.ingest_sql import (
    ORDER_LINES_CTE, PRODUCT_LINES_CTE, PRODUCTIVITY_CTE, SCOPED_CTE, UPC_CTE, VISITS_CTE, pct, ratio, with_ctes,
)

MONTHLY_CTE = f"""
am0 AS (
  SELECT s.period, coalesce(g.upc, 0.0) AS upc, coalesce(x.skus, 0) AS skus, coalesce(x.reps, 0) AS reps,
         coalesce(round_even(r.mean, 1), 0.0) AS skus_per_rep
  FROM spine s
  LEFT JOIN (SELECT period, sum(upc) AS upc FROM u GROUP BY 1) g USING (period)
  LEFT JOIN (SELECT period, count(DISTINCT product) AS skus, count(DISTINCT rep) AS reps FROM u WHERE upc > 0 GROUP BY 1) x
    USING (period)
  LEFT JOIN (SELECT period, avg(n) AS mean FROM (
               SELECT period, rep, count(DISTINCT product) AS n FROM u WHERE upc > 0 GROUP BY 1, 2) GROUP BY 1) r
    USING (period)
),
am AS (SELECT period, upc, skus, reps, skus_per_rep, {ratio('upc', 'reps', 0)} AS upc_per_rep FROM am0)"""

FULL_MONTHS_CTE = """
fm AS (
  SELECT period, upc,
         NOT coalesce(lead(period) OVER (ORDER BY period) IS NULL AND count(*) OVER () >= 2
                      AND upc < 0.7 * lag(upc) OVER (ORDER BY period), false) AS complete
  FROM am
),
bounds AS (SELECT min(period) FILTER (WHERE complete) AS first_p, max(period) FILTER (WHERE complete) AS last_p FROM fm)"""

_UPC = (UPC_CTE, PERIOD_SPINE_CTE, MONTHLY_CTE)

ASSORTMENT_MONTHLY_SQL = with_ctes(*_UPC, body="SELECT * FROM am")

ASSORTMENT_FULL_MONTHS_SQL = with_ctes(*_UPC, FULL_MONTHS_CTE, body="SELECT period, upc, complete FROM fm")

SKU_DISTRIBUTION_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, PRODUCT_LINES_CTE, PRODUCT_CATEGORY_CTE, UPC_CTE, """
sd AS (
  SELECT product, sum(upc) AS total, count(DISTINCT rep) AS reps,
         sum(CASE WHEN month(period) = 4 THEN upc ELSE 0.0 END) AS april_upc,
         sum(CASE WHEN month(period) = 5 THEN upc ELSE 0.0 END) AS may_upc,
         sum(CASE WHEN month(period) = 6 THEN upc ELSE 0.0 END) AS june_upc,
         sum(CASE WHEN month(period) = 7 THEN upc ELSE 0.0 END) AS july_upc,
         sum(CASE WHEN month(period) = 8 THEN upc ELSE 0.0 END) AS august_upc
  FROM u GROUP BY product HAVING sum(upc) > 0
)""", body="""
SELECT CAST(row_number() OVER (ORDER BY total DESC, sd.product) AS INTEGER) AS rank, sd.product, total, reps,
       april_upc, may_upc, june_upc, july_upc, august_upc, coalesce(pcat.category, 'Uncategorised') AS category,
       (SELECT count(*) FROM sd) AS sku_count
FROM sd LEFT JOIN pcat ON sd.product = pcat.product ORDER BY total DESC, sd.product LIMIT 150""")

SKU_CONCENTRATION_SQL = with_ctes(UPC_CTE, """
pt AS (SELECT product, sum(upc) AS total FROM u GROUP BY 1 HAVING sum(upc) > 0),
rk AS (SELECT total, row_number() OVER (ORDER BY total DESC, product) AS r FROM pt)""", body=f"""
SELECT (SELECT count(*) FROM pt) AS sku_count,
       {pct('(SELECT sum(total) FROM rk WHERE r <= 10)', '(SELECT sum(total) FROM pt)')} AS top10_share,
       {pct('(SELECT sum(total) FROM rk WHERE r <= 25)', '(SELECT sum(total) FROM pt)')} AS top25_share""")

SKU_MOVERS_SQL = with_ctes(*_UPC, FULL_MONTHS_CTE, """
mv AS (
  SELECT product, sum(CASE WHEN period = (SELECT first_p FROM bounds) THEN upc ELSE 0.0 END) AS first_upc,
         sum(CASE WHEN period = (SELECT last_p FROM bounds) THEN upc ELSE 0.0 END) AS last_upc
  FROM u GROUP BY product
  HAVING sum(upc) > 0 AND (SELECT first_p FROM bounds) < (SELECT last_p FROM bounds)
),
d AS (SELECT product, first_upc, last_upc, last_upc - first_upc AS delta FROM mv)""", body="""
SELECT * FROM (
  SELECT 'gaining' AS direction, CAST(row_number() OVER (ORDER BY delta DESC, product) AS INTEGER) AS rank,
         product, first_upc, last_upc, delta FROM d WHERE delta > 0)
WHERE rank <= 12
UNION ALL
SELECT * FROM (
  SELECT 'fading' AS direction, CAST(row_number() OVER (ORDER BY delta, product) AS INTEGER) AS rank,
         product, first_upc, last_upc, delta
  FROM d WHERE delta < 0)
WHERE rank <= 12""")

REP_ASSORTMENT_SQL = with_ctes(*_UPC, FULL_MONTHS_CTE, """
ra0 AS (
  SELECT rep, first(manager ORDER BY src_file, src_row) AS manager,
         count(DISTINCT product) FILTER (WHERE total > 0) AS skus,
         sum(total) FILTER (WHERE total > 0) AS upc,
         first(product ORDER BY total DESC, src_file, src_row) FILTER (WHERE total > 0) AS top_sku,
         max(total) FILTER (WHERE total > 0) AS top_total,
         bool_or(total > 0) AS sold
  FROM us GROUP BY rep
),
sl_last AS (
  SELECT rep, count(DISTINCT product) AS n FROM u WHERE period = (SELECT last_p FROM bounds) AND upc > 0 GROUP BY rep
)""", body=f"""
SELECT ra0.rep, manager, skus, coalesce(sl_last.n, 0) AS skus_last, upc, top_sku, {pct('top_total', 'upc')} AS top_share,
       CAST(row_number() OVER (ORDER BY upc DESC, ra0.rep) AS INTEGER) AS rank
FROM ra0 LEFT JOIN sl_last ON ra0.rep = sl_last.rep WHERE sold""")

MODAL_CTE = """
mgr_counts AS (SELECT rep, manager, count(*) AS c FROM us GROUP BY 1, 2),
modal AS (
  SELECT rep, manager FROM (
    SELECT *, row_number() OVER (PARTITION BY rep ORDER BY c DESC, manager) AS k FROM mgr_counts) WHERE k = 1
),
rep_skus AS (SELECT rep, count(DISTINCT product) AS skus FROM us WHERE total > 0 GROUP BY rep),
width AS (
  SELECT m.manager, coalesce(w.skus, 0) AS skus FROM (SELECT DISTINCT manager FROM modal) m
  LEFT JOIN (SELECT modal.manager, count(DISTINCT us.product) AS skus FROM us JOIN modal ON us.rep = modal.rep
             WHERE us.total > 0 GROUP BY modal.manager) w ON m.manager = w.manager
)"""

_CARD = (ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, PRODUCTIVITY_CTE, REP_SCORECARD_CTE, UPC_CTE, MODAL_CTE, """
rm AS (
  SELECT rs.rep, coalesce(modal.manager, 'Unmapped') AS manager, coalesce(rep_skus.skus, 0) AS skus
  FROM rs LEFT JOIN modal ON rs.rep = modal.rep LEFT JOIN rep_skus ON rs.rep = rep_skus.rep
)""")

REP_MANAGERS_SQL = with_ctes(*_CARD, body="SELECT * FROM rm")

MANAGER_SKU_WIDTH_SQL = with_ctes(UPC_CTE, MODAL_CTE, body="SELECT * FROM width")

MANAGER_COVERAGE_SQL = with_ctes(*_CARD, body="""
SELECT count(*) FILTER (WHERE manager <> 'Unmapped') AS mapped_reps, count(*) FILTER (WHERE manager = 'Unmapped') AS unmapped_reps
FROM rm""")

MANAGER_SCORECARD_SQL = with_ctes(*_CARD, f"""
ms0 AS (
  SELECT rm.manager, count(*) AS reps, CAST(sum(tc) AS BIGINT) AS tc, CAST(sum(pc) AS BIGINT) AS pc,
         CAST(sum(net) AS DECIMAL(18,2)) AS net, sum(days) AS days, CAST(sum(outlets) AS BIGINT) AS outlets
  FROM rs JOIN rm ON rs.rep = rm.rep GROUP BY rm.manager
)""", body=f"""
SELECT ms0.manager, reps, tc, pc, net, days, outlets, coalesce(width.skus, 0) AS skus, {pct('pc', 'tc')} AS conversion,
       {ratio('tc', 'days', 1)} AS visits_per_day, {ratio('net', 'days', 0)} AS sales_per_day,
       {ratio('net', 'pc', 0)} AS avg_order, CAST(row_number() OVER (ORDER BY net DESC, ms0.manager) AS INTEGER) AS rank
FROM ms0 LEFT JOIN width ON ms0.manager = width.manager""")
