"""Check SQL (DuckDB) for days without visits, found in a calendar, and for the days until shops order again."""

from fieldlens.sources.ingest_sql import ORDER_LINES_CTE, SCOPED_CTE, SKU_CTE, VISITS_CTE, with_ctes

REP_ABSENCE_STREAKS_SQL = with_ctes(ORDER_LINES_CTE, SCOPED_CTE, VISITS_CTE, body="").rstrip() + """,
vb AS (SELECT order_no, first(beat ORDER BY src_file, src_row) AS beat FROM sl WHERE order_no IS NOT NULL GROUP BY order_no),
known AS (SELECT rep, beat, visit_date AS day FROM v JOIN vb USING (order_no) WHERE visit_date IS NOT NULL AND rep <> ''),
days AS (SELECT DISTINCT rep, NULL AS beat, day FROM known UNION SELECT DISTINCT rep, beat, day FROM known WHERE beat <> ''),
worked AS (SELECT rep, beat, count(*) AS visit_days, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY rep, beat),
calendar AS (SELECT CAST(range AS DATE) AS day FROM range((SELECT min(day) FROM known), (SELECT max(day) + 1 FROM known), INTERVAL 1 DAY)),
missing AS (
  SELECT w.rep, w.beat, c.day FROM worked w JOIN calendar c ON c.day > w.first_day
  LEFT JOIN days d ON d.rep = w.rep AND d.beat IS NOT DISTINCT FROM w.beat AND d.day = c.day WHERE d.day IS NULL
),
numbered AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY rep, beat ORDER BY day) AS INTEGER) AS run FROM missing),
runs AS (SELECT rep, beat, count(*) AS gap, min(day) AS start FROM numbered GROUP BY rep, beat, run),
longest AS (SELECT rep, beat, max(gap) AS gap, first(start ORDER BY gap DESC, start) AS start FROM runs GROUP BY rep, beat)
SELECT w.rep, w.beat, visit_days, CAST(coalesce(gap, 0) AS INTEGER) AS longest_gap, start AS gap_start,
       CAST((SELECT max(day) FROM known) - last_day AS INTEGER) AS absent_now
FROM worked w LEFT JOIN longest l ON l.rep = w.rep AND l.beat IS NOT DISTINCT FROM w.beat"""

REORDER_SURVIVAL_SQL = with_ctes(SKU_CTE, body="").rstrip() + """,
days AS (SELECT DISTINCT shop, date AS day FROM sk WHERE date IS NOT NULL AND shop <> ''),
waits AS (
  SELECT a.day AS start, (SELECT min(b.day) FROM days b WHERE b.shop = a.shop AND b.day > a.day) AS again FROM days a
),
lengths AS (SELECT coalesce(again, (SELECT max(day) FROM days)) - start AS days, again IS NOT NULL AS reordered FROM waits),
rows AS (
  SELECT days, count(*) FILTER (WHERE reordered) AS reordered, count(*) FILTER (WHERE NOT reordered) AS cut_off
  FROM lengths WHERE days > 0 GROUP BY days
),
risk AS (SELECT *, (SELECT sum(b.reordered + b.cut_off) FROM rows b WHERE b.days >= a.days) AS at_risk FROM rows a)
SELECT CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, reordered, cut_off,
       (SELECT product(1 - b.reordered / b.at_risk) FROM risk b WHERE b.days <= a.days) AS waiting
FROM risk a"""
