"""Check SQL (DuckDB) for products bought together: sets grow by one product at a time, each with its visits."""

from fieldlens.sources.ingest_sql import SKU_CTE

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH RECURSIVE " + SKU_CTE.strip() + """,
bought AS (SELECT DISTINCT visit_id, product FROM sk WHERE visit_id IS NOT NULL AND product <> ''),
total AS (SELECT count(DISTINCT visit_id) AS n FROM bought),
singles AS (
  SELECT product, list(visit_id) AS visits FROM bought GROUP BY product
  HAVING count(*) >= 10 AND count(*) * 100 >= (SELECT n FROM total)
),
sets AS (
  SELECT [product] AS products, visits, len(visits) / (SELECT n FROM total) AS by_chance FROM singles
  UNION ALL
  SELECT list_append(s.products, i.product), list_intersect(s.visits, i.visits), s.by_chance * len(i.visits) / (SELECT n FROM total)
  FROM sets s JOIN singles i ON i.product > s.products[-1]
  WHERE len(list_intersect(s.visits, i.visits)) >= 10
    AND len(list_intersect(s.visits, i.visits)) * 100 >= (SELECT n FROM total)
)
SELECT products, CAST(len(products) AS INTEGER) AS size, CAST(len(visits) AS BIGINT) AS baskets,
       len(visits) / (SELECT n FROM total) * 100 AS support, len(visits) / (SELECT n FROM total) / by_chance AS lift
FROM sets WHERE len(products) > 1"""
