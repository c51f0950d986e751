"""Check SQL (DuckDB) for the audit of number and date cells: one query per column."""

from fieldlens.sources.ingest_sql import clean, unarmour

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _numbers(table: str, column: str, cell: str | None = None) -> str:
    text = clean(cell or column)
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS cells, count(*) FILTER (t = '') AS blank,
       count(*) FILTER (bad) AS unreadable, count(*) FILTER (bad AND regexp_matches(replace(t, ',', ''), '{_NUMBER}')) AS recoverable,
       CAST(coalesce(sum(TRY_CAST(replace(t, ',', '') AS DECIMAL(38,6)))
                     FILTER (bad AND regexp_matches(replace(t, ',', ''), '{_NUMBER}')), 0) AS DOUBLE) AS lost_value
FROM (SELECT t, t <> '' AND NOT regexp_matches(t, '{_NUMBER}') AS bad FROM (SELECT {text} AS t FROM {table}))"""


def _dates(table: str, column: str, cell: str, shape: str, pattern: str) -> str:
    return f"""
SELECT '{table}', '{column}', count(*), count(*) FILTER ({clean('c')} = ''),
       count(*) FILTER ({clean('c')} <> '' AND NOT (regexp_matches(c, '{shape}') AND try_strptime(c, '{pattern}') IS NOT NULL)), 0, 0.0
FROM (SELECT {cell} AS c FROM {table})"""


AUDIT_EXPORT_CELLS_SQL = "\nUNION ALL".join([
    _numbers("order_lines", "net_value"),
    _numbers("order_lines", "qty_std_unit"),
    _dates("staff", "doj", unarmour("doj"), "^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "%Y-%m-%d"),
    _numbers("beats", "mapped_outlets", unarmour("mapped_outlets")),
    *[_numbers("productivity", c) for c in ("tc", "pc", "total_present", "absent", "count_retailing_days", "count_total_days")],
    _numbers("beat_coverage", "net_sale_value"),
    _numbers("beat_coverage", "visits"),
    *[_numbers("upc_report", f"{month}_upc") for month in ("april", "may", "june", "july", "august")],
    _dates("sku_lines", "date", '"date"', "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y"),
    _numbers("sku_lines", "order_in_unit"),
    _numbers("sku_lines", "net_value_order"),
    _numbers("channel_summary", "net_value"),
    _numbers("channel_summary", "outlets"),
])
