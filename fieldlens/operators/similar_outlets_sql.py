"""Check SQL (DuckDB) for outlets under nearly equal names: every outlet of a place is compared with every other."""

from fieldlens.sources.ingest_sql import OUTLETS_CTE, WS, clean, with_ctes

SIMILAR_OUTLETS_SQL = with_ctes(OUTLETS_CTE, body="").rstrip() + f""",
named AS (
  SELECT outlet_id, zone, territory, lower({clean(f"regexp_replace(outlet_name, '{WS}+', ' ', 'g')")}) AS name
  FROM o WHERE outlet_id IS NOT NULL
),
known AS (SELECT *, regexp_extract_all(name, '[0-9]+') AS digits FROM named WHERE name <> ''),
pairs AS (
  SELECT a.outlet_id, a.name, b.outlet_id AS other, levenshtein(a.name, b.name) AS edits
  FROM known a JOIN known b ON a.zone = b.zone AND a.territory = b.territory AND a.digits = b.digits AND a.outlet_id <> b.outlet_id
   AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT outlet_id, name, count(*) AS similar, first(other ORDER BY edits, other) AS nearest_id, CAST(min(edits) AS INTEGER) AS edits
FROM pairs WHERE edits <= 2 GROUP BY outlet_id, name"""
