"""Check SQL (DuckDB) for the category and product reports."""

from fieldlens.operators.coverage_sql import ACTIVITY_CTE, TYPE_COVERAGE_CTE
from fieldlens.sources.ingest_sql import (
    ORDER_LINES_CTE, OUTLETS_CTE, PRODUCT_LINES_CTE, SCOPED_CTE, VISITS_CTE, pct, with_ctes,
)

ZONES_CTE = """
ez AS (
  SELECT zone, count(*) AS master_outlets FROM o WHERE zone <> 'Unmapped'
    AND zone IN (SELECT zone FROM sl GROUP BY zone HAVING sum(net) > 0)
  GROUP BY zone
)"""

CATEGORY_TOTALS_CTE = f"""
ct0 AS (SELECT category, CAST(sum(net) AS DECIMAL(18,2)) AS net, count(DISTINCT outlet_id) AS outlets FROM pl GROUP BY 1),
ct AS (
  SELECT category, net, outlets, {pct('net', '(SELECT sum(net) FROM pl)')} AS share,
         CAST(row_number() OVER (ORDER BY net DESC, category) AS INTEGER) AS rank,
         (SELECT count(*) FROM ct0) AS categories
  FROM ct0
)"""

MATRIX_CTE = f"""
cells AS (SELECT category, zone, sum(net) AS net, count(DISTINCT outlet_id) AS outlets FROM pl GROUP BY 1, 2),
znet AS (SELECT zone, sum(net) AS zone_net FROM pl GROUP BY 1),
grid AS (SELECT c.category, z.zone FROM (SELECT DISTINCT category FROM pl) c, ez z),
mx AS (
  SELECT g.category, g.zone, CAST(coalesce(cells.net, 0) AS DECIMAL(18,2)) AS net,
         {pct('coalesce(cells.net, 0)', 'znet.zone_net')} AS share, coalesce(cells.outlets, 0) AS outlets
  FROM grid g LEFT JOIN cells ON g.category = cells.category AND g.zone = cells.zone
  LEFT JOIN znet ON g.zone = znet.zone
)"""

_BASE = (ORDER_LINES_CTE, SCOPED_CTE, PRODUCT_LINES_CTE)
_ZONED = (*_BASE, OUTLETS_CTE, ZONES_CTE)

ZONE_TOTALS_SQL = with_ctes(*_ZONED, body="""
SELECT ez.zone, CAST(row_number() OVER (ORDER BY master_outlets DESC, ez.zone) AS INTEGER) AS rank,
       CAST(coalesce(p.net, 0) AS DECIMAL(18,2)) AS net, coalesce(p.outlets, 0) AS outlets
FROM ez LEFT JOIN (SELECT zone, sum(net) AS net, count(DISTINCT outlet_id) AS outlets FROM pl GROUP BY zone) p
  ON ez.zone = p.zone""")

CATEGORY_TOTALS_SQL = with_ctes(*_BASE, CATEGORY_TOTALS_CTE, body="SELECT * FROM ct")

CATEGORY_ZONE_MATRIX_SQL = with_ctes(*_ZONED, MATRIX_CTE, body="SELECT * FROM mx")

CATEGORY_TAIL_ROLLUP_SQL = with_ctes(*_ZONED, MATRIX_CTE, CATEGORY_TOTALS_CTE, """
folded AS (SELECT category FROM ct WHERE rank > 18),
k AS (SELECT count(*) AS k FROM folded),
lbl AS (SELECT 'All other categories (' || CAST(k AS VARCHAR) || ')' AS label FROM k),
fold_outlets AS (
  SELECT zone, count(DISTINCT outlet_id) AS outlets FROM pl WHERE category IN (SELECT category FROM folded) GROUP BY zone
),
fold_tot AS (
  SELECT CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS cat_net, count(DISTINCT outlet_id) AS cat_outlets
  FROM pl WHERE category IN (SELECT category FROM folded)
)""", body="""
SELECT mx.category AS label, mx.zone, mx.net, mx.share, mx.outlets, ct.net AS cat_net, ct.outlets AS cat_outlets
FROM mx JOIN ct ON mx.category = ct.category WHERE ct.rank <= 18
UNION ALL
SELECT (SELECT label FROM lbl), f.zone, CAST(f.net AS DECIMAL(18,2)), round_even(f.share, 1),
       coalesce(fo.outlets, 0), (SELECT cat_net FROM fold_tot), (SELECT cat_outlets FROM fold_tot)
FROM (SELECT zone, sum(net) AS net, sum(share) AS share FROM mx WHERE category IN (SELECT category FROM folded) GROUP BY zone) f
LEFT JOIN fold_outlets fo ON f.zone = fo.zone
WHERE (SELECT k FROM k) > 0""")

WHITE_SPACE_SQL = with_ctes(*_ZONED, MATRIX_CTE, CATEGORY_TOTALS_CTE, """
tot AS (SELECT CAST(sum(net) AS DOUBLE) AS t FROM pl),
nat AS (SELECT category, CAST(net AS DOUBLE) / (SELECT t FROM tot) * 100 AS national FROM ct WHERE rank <= 18),
ws AS (
  SELECT mx.category, mx.zone, mx.share AS zone_share, round_even(nat.national, 1) AS national_share,
         nat.national - mx.share AS gap0, mx.net,
         round_even(CAST(coalesce(znet.zone_net, 0) AS DOUBLE) * (nat.national - mx.share) / 100, 0) AS upside,
         mx.outlets
  FROM mx JOIN nat ON mx.category = nat.category LEFT JOIN znet ON mx.zone = znet.zone
  WHERE CAST(coalesce(znet.zone_net, 0) AS DOUBLE) / (SELECT t FROM tot) * 100 >= 3.0
    AND nat.national >= 1.5 AND nat.national - mx.share > 1.5
)""", body="""
SELECT CAST(row_number() OVER (ORDER BY upside DESC, category, zone) AS INTEGER) AS rank, category, zone, zone_share,
       national_share, round_even(gap0, 1) AS gap, net, upside, outlets
FROM ws ORDER BY upside DESC, category, zone LIMIT 24""")

CATEGORY_BY_OUTLET_TYPE_SQL = with_ctes(*_BASE, VISITS_CTE, OUTLETS_CTE, ACTIVITY_CTE, TYPE_COVERAGE_CTE,
                                        CATEGORY_TOTALS_CTE, """
cats AS (SELECT category FROM ct WHERE rank <= 8),
types AS (SELECT outlet_type FROM tcov ORDER BY outlets DESC, outlet_type LIMIT 7),
cn AS (SELECT category, outlet_type, sum(net) AS net FROM pl GROUP BY 1, 2)""", body="""
SELECT c.category, t.outlet_type, CAST(coalesce(cn.net, 0) AS DECIMAL(18,2)) AS net
FROM cats c CROSS JOIN types t LEFT JOIN cn ON c.category = cn.category AND t.outlet_type = cn.outlet_type""")

PERFORMANCE_CTE = """
pp AS (
  SELECT product, CAST(sum(net) AS DECIMAL(18,2)) AS net, CAST(sum(CAST(qty AS DECIMAL(38,6))) AS DOUBLE) AS qty,
         count(DISTINCT outlet_id) AS outlets, count(*) AS lines
  FROM pl GROUP BY product
)"""

PRODUCT_CATEGORY_CTE = """
pcat AS (SELECT product, first(category ORDER BY src_file, src_row) AS category FROM pl GROUP BY product)"""

PRODUCT_PERFORMANCE_SQL = with_ctes(*_BASE, PERFORMANCE_CTE, body="SELECT * FROM pp")

PRODUCT_CATEGORY_SQL = with_ctes(*_BASE, PRODUCT_CATEGORY_CTE, body="SELECT * FROM pcat")

SKU_LIVENESS_SQL = with_ctes(*_BASE, PERFORMANCE_CTE, body="""
SELECT count(*) FILTER (WHERE net > 0) AS selling, count(*) FILTER (WHERE net <= 0) AS dead FROM pp""")

DIVISION_SALES_SQL = with_ctes(*_BASE, body="""
SELECT division, net, CAST(row_number() OVER (ORDER BY net DESC, division) AS INTEGER) AS rank FROM (
  SELECT division, CAST(sum(net) AS DECIMAL(18,2)) AS net FROM pl GROUP BY 1)""")

TOP_PRODUCTS_SQL = with_ctes(*_BASE, PERFORMANCE_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY net DESC, product) AS INTEGER) AS rank, product, net, qty, outlets, lines
FROM pp ORDER BY net DESC, product LIMIT 20""")

PRODUCT_CATALOGUE_SQL = with_ctes(*_BASE, PERFORMANCE_CTE, PRODUCT_CATEGORY_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY net DESC, pp.product) AS INTEGER) AS rank, pp.product, pcat.category,
       net, qty, outlets, lines
FROM pp LEFT JOIN pcat ON pp.product = pcat.product WHERE net > 0 ORDER BY net DESC, pp.product LIMIT 250""")

TAIL_PRODUCTS_SQL = with_ctes(*_BASE, PERFORMANCE_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY net, product) AS INTEGER) AS rank, product, net, qty, outlets, lines
FROM pp WHERE net > 0 ORDER BY net, product LIMIT 20""")
