"""Check SQL (DuckDB) for the outlet-churn and distributor reports."""

from fieldlens.sources.ingest_sql import ORDER_LINES_CTE, SCOPED_CTE, SKU_CTE, VISITS_CTE, pct, ratio, with_ctes

RFM_CTE = """
asof_date AS (SELECT max(date) AS d FROM sk),
shops AS (
  SELECT shop, min(date) AS first_date, max(date) AS last_date, count(DISTINCT visit_id) AS visits,
         CAST(sum(net) AS DECIMAL(18,2)) AS net, CAST(sum(CAST(units AS DECIMAL(38,6))) AS DOUBLE) AS units,
         count(DISTINCT product) AS skus,
         last(rep ORDER BY src_file, src_row) AS rep, last(distributor ORDER BY src_file, src_row) AS distributor,
         last(beat ORDER BY src_file, src_row) AS beat
  FROM sk GROUP BY shop
),
rfm AS (
  SELECT shop, first_date, last_date, visits, net, units, skus, rep, distributor, beat,
         CAST(date_diff('day', last_date, (SELECT d FROM asof_date)) AS INTEGER) AS recency,
         CAST(date_diff('day', first_date, (SELECT d FROM asof_date)) AS INTEGER) AS tenure,
         CASE WHEN last_date IS NULL THEN 'Churned'
              WHEN date_diff('day', last_date, (SELECT d FROM asof_date)) <= 30
               AND date_diff('day', first_date, (SELECT d FROM asof_date)) <= 30 THEN 'New'
              WHEN date_diff('day', last_date, (SELECT d FROM asof_date)) <= 30 THEN 'Active'
              WHEN date_diff('day', last_date, (SELECT d FROM asof_date)) <= 60 THEN 'At risk'
              ELSE 'Churned' END AS segment
  FROM shops WHERE (SELECT d FROM asof_date) IS NOT NULL
)"""

OUTLET_RFM_SQL = with_ctes(SKU_CTE, RFM_CTE, body="SELECT * FROM rfm")

RFM_SEGMENTS_SQL = with_ctes(SKU_CTE, RFM_CTE, f"""
segs AS (SELECT unnest(['Active', 'New', 'At risk', 'Churned']) AS segment),
sg AS (
  SELECT segs.segment, coalesce(g.n, 0) AS outlets, CAST(coalesce(g.net, 0) AS DECIMAL(18,2)) AS net
  FROM segs LEFT JOIN (SELECT segment, count(*) AS n, sum(net) AS net FROM rfm GROUP BY 1) g ON segs.segment = g.segment
)""", body=f"""
SELECT segment, outlets, net, {pct('outlets', '(SELECT count(*) FROM rfm)')} AS pct,
       {pct('net', '(SELECT sum(net) FROM rfm)')} AS share_net, {ratio('net', 'outlets', 0)} AS avg
FROM sg""")

RFM_BY_REP_SQL = with_ctes(SKU_CTE, RFM_CTE, """
rr AS (
  SELECT rep, count(*) AS outlets, count(*) FILTER (WHERE segment IN ('New', 'Active')) AS active,
         count(*) FILTER (WHERE segment = 'At risk') AS at_risk, count(*) FILTER (WHERE segment = 'Churned') AS churned,
         CAST(coalesce(sum(net) FILTER (WHERE segment IN ('At risk', 'Churned')), 0) AS DECIMAL(18,2)) AS lapsed_net
  FROM rfm GROUP BY rep
)""", body=f"""
SELECT rep, outlets, active, at_risk, churned, {pct('at_risk + churned', 'outlets')} AS lapsed_pct, lapsed_net,
       CAST(row_number() OVER (ORDER BY lapsed_net DESC, rep) AS INTEGER) AS rank
FROM rr""")

RFM_SUMMARY_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, SKU_CTE, RFM_CTE, """
nat AS (SELECT coalesce(sum(net), 0) AS n FROM v)""", body=f"""
SELECT (SELECT d FROM asof_date) AS as_of, 30 AS band_active, 60 AS band_risk, count(*) AS outlets,
       CAST(coalesce(sum(net) FILTER (WHERE segment = 'Churned'), 0) AS DECIMAL(18,2)) AS churn_net,
       CAST(coalesce(sum(net) FILTER (WHERE segment = 'At risk'), 0) AS DECIMAL(18,2)) AS risk_net,
       {pct('count(*) FILTER (WHERE visits > 1)', 'count(*)')} AS repeat_pct,
       count(DISTINCT rep) AS reps,
       CASE WHEN (SELECT n FROM nat) = 0 THEN NULL
            ELSE {pct('(SELECT sum(net) FROM sk)', '(SELECT n FROM nat)')} END AS scope_net_pct
FROM rfm HAVING (SELECT d FROM asof_date) IS NOT NULL""")

LAPSED_WORKLIST_SQL = with_ctes(SKU_CTE, RFM_CTE, body="""
SELECT row_number() OVER (ORDER BY net DESC, shop) AS rank, shop, rep, distributor, beat, segment, recency, visits,
       CAST(round_even(net, 0) AS BIGINT) AS net_rounded, skus, last_date
FROM rfm WHERE segment IN ('At risk', 'Churned')""")

SCORECARD_CTE = f"""
dtop AS (
  SELECT distributor, first(product ORDER BY pnet DESC, product) AS top_sku
  FROM (SELECT distributor, product, sum(net) AS pnet FROM sk GROUP BY 1, 2) GROUP BY distributor
),
dc0 AS (
  SELECT distributor, CAST(sum(net) AS DECIMAL(18,2)) AS net, CAST(sum(CAST(units AS DECIMAL(38,6))) AS DOUBLE) AS units,
         count(DISTINCT visit_id) AS visits, count(DISTINCT shop) AS outlets, count(DISTINCT beat) AS beats,
         count(DISTINCT product) AS skus, count(DISTINCT rep) AS reps
  FROM sk GROUP BY distributor
),
dc AS (
  SELECT dc0.distributor, net, units, visits, outlets, beats, skus, reps, {ratio('net', 'visits', 0)} AS avg_order,
         {ratio('net', 'outlets', 0)} AS per_outlet, dtop.top_sku, {pct('net', '(SELECT sum(net) FROM sk)')} AS share,
         CAST(row_number() OVER (ORDER BY net DESC, dc0.distributor) AS INTEGER) AS rank
  FROM dc0 LEFT JOIN dtop ON dc0.distributor = dtop.distributor
)"""

DISTRIBUTOR_SCORECARD_SQL = with_ctes(SKU_CTE, SCORECARD_CTE, body="SELECT * FROM dc")

DISTRIBUTOR_SUMMARY_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, SKU_CTE, """
nat AS (SELECT coalesce(sum(net), 0) AS n FROM v)""", body=f"""
SELECT count(DISTINCT distributor) AS distributors, CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS net,
       count(DISTINCT shop) AS outlets, count(DISTINCT visit_id) AS visits, count(DISTINCT beat) AS beats,
       count(DISTINCT product) AS skus, count(DISTINCT rep) AS reps, min(date) AS date_from, max(date) AS date_to,
       CASE WHEN (SELECT n FROM nat) = 0 THEN NULL ELSE {pct('coalesce(sum(net), 0)', '(SELECT n FROM nat)')} END AS national_pct
FROM sk""")

DISTRIBUTOR_CONCENTRATION_SQL = with_ctes(SKU_CTE, SCORECARD_CTE, body=f"""
SELECT {pct('sum(net) FILTER (WHERE rank <= 5)', 'sum(net)')} AS top5_share,
       {pct('sum(net) FILTER (WHERE rank <= 10)', 'sum(net)')} AS top10_share
FROM dc""")

REORDER_FREQUENCY_SQL = with_ctes(SKU_CTE, body=f"""
SELECT once, twice, thrice_plus, total, {pct('total - once', 'total')} AS repeat_pct FROM (
  SELECT count(*) FILTER (WHERE v = 1) AS once, count(*) FILTER (WHERE v = 2) AS twice,
         count(*) FILTER (WHERE v >= 3) AS thrice_plus, count(*) AS total
  FROM (SELECT shop, count(DISTINCT visit_id) AS v FROM sk GROUP BY shop))""")

TOP_BEATS_SQL = with_ctes(SKU_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY net DESC, beat, distributor) AS INTEGER) AS rank, beat, distributor, net,
       outlets, visits, skus FROM (
  SELECT beat, distributor, CAST(sum(net) AS DECIMAL(18,2)) AS net, count(DISTINCT shop) AS outlets,
         count(DISTINCT visit_id) AS visits, count(DISTINCT product) AS skus
  FROM sk GROUP BY 1, 2)
ORDER BY net DESC, beat, distributor LIMIT 60""")

SKU_VELOCITY_SQL = with_ctes(SKU_CTE, body=f"""
SELECT CAST(row_number() OVER (ORDER BY net DESC, product) AS INTEGER) AS rank, product, net, units, outlets,
       distributors, {ratio('units', 'outlets', 1)} AS per_outlet FROM (
  SELECT product, CAST(sum(net) AS DECIMAL(18,2)) AS net, CAST(sum(CAST(units AS DECIMAL(38,6))) AS DOUBLE) AS units,
         count(DISTINCT shop) AS outlets, count(DISTINCT distributor) AS distributors
  FROM sk GROUP BY 1)
ORDER BY net DESC, product LIMIT 40""")

# The streamed churn table's final result equals the batch one.
STREAM_OUTLET_RFM_SQL = OUTLET_RFM_SQL
