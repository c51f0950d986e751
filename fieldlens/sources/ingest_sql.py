"""Check SQL (DuckDB dialect) for the cleaned tables.

These are independent statements of what the cleaners compute, written as
common table expressions over the raw export tables registered as views under
their kind names. Report check SQL is composed from them; the tests run
both sides and compare.
"""

from __future__ import annotations

# Characters stripped around text cells (same set as the Spark cleaners).
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]"


def clean(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '^{WS}+|{WS}+$', '', 'g')"


def trim_ws(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def label(expr: str, text: str) -> str:
    return f"CASE WHEN {expr} = '' THEN '{text}' ELSE {expr} END"


def num(c: str, kind: str = "DECIMAL(38,6)") -> str:
    t = trim_ws(c)
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN CAST({t} AS {kind}) ELSE CAST(0 AS {kind}) END"
    )


def money(c: str) -> str:
    return num(c, "DECIMAL(18,2)")


def amount(c: str) -> str:
    return f"CAST({num(c)} AS DOUBLE)"


def flag(c: str) -> str:
    return f"coalesce(lower({c}) = 'true', false)"


def unarmour(c: str) -> str:
    t = trim_ws(c)
    return f"CASE WHEN regexp_matches({t}, '^=\"(?s:.*)\"$') THEN regexp_extract({t}, '^=\"((?s:.*))\"$', 1) ELSE {c} END"


MONTHS = ["January", "February", "March", "April", "May", "June",
          "July", "August", "September", "October", "November", "December"]


def month(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{m}' THEN DATE '2026-{i:02d}-01'" for i, m in enumerate(MONTHS, 1))
    return f"CASE {whens} ELSE NULL END"


def pct(n: str, d: str, digits: int = 1) -> str:
    return f"(CASE WHEN coalesce(CAST({d} AS DOUBLE), 0) = 0 THEN 0.0 ELSE round_even(CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE) * 100, {digits}) END)"


def ratio(n: str, d: str, digits: int) -> str:
    return f"(CASE WHEN coalesce(CAST({d} AS DOUBLE), 0) = 0 THEN 0.0 ELSE round_even(CAST({n} AS DOUBLE) / CAST({d} AS DOUBLE), {digits}) END)"


ORDER_LINES_CTE = f"""
ol AS (
  SELECT src_file, CAST(src_row AS BIGINT) AS src_row, CAST(order_no AS BIGINT) AS order_no,
         CAST(order_date AS DATE) AS order_date, {month(clean('period'))} AS period,
         {label(clean('zone'), 'Unmapped')} AS zone, {clean('region')} AS region,
         outlet_erp_id AS outlet_id, {label(clean('outlet_type'), 'Untagged')} AS outlet_type,
         {clean('user_name')} AS rep, {clean('user_position_level')} AS rep_level,
         {clean('product')} AS product, {clean('primary_category')} AS category,
         {clean('secondary_category')} AS subcategory, {clean('product_division')} AS division,
         {clean('beat')} AS beat, {clean('order_type')} AS order_type,
         {money('net_value')} AS net, {amount('qty_std_unit')} AS qty,
         {clean('no_sales_reason_category')} AS reason_category, {clean('no_sales_reason')} AS reason
  FROM order_lines
)"""

SCOPED_CTE = """
sl AS (SELECT * FROM ol WHERE period BETWEEN DATE '2026-04-01' AND DATE '2026-08-01')"""

VISITS_CTE = """
v AS (
  SELECT order_no,
         first(period ORDER BY src_file, src_row) AS period,
         first(order_date ORDER BY src_file, src_row) FILTER (WHERE order_date IS NOT NULL) AS visit_date,
         first(zone ORDER BY src_file, src_row) AS zone,
         first(region ORDER BY src_file, src_row) AS region,
         first(outlet_id ORDER BY src_file, src_row) FILTER (WHERE outlet_id IS NOT NULL) AS outlet_id,
         first(outlet_type ORDER BY src_file, src_row) AS outlet_type,
         first(rep ORDER BY src_file, src_row) AS rep,
         first(rep_level ORDER BY src_file, src_row) AS rep_level,
         CAST(sum(net) AS DECIMAL(18,2)) AS net,
         CAST(count(*) FILTER (WHERE product <> '') AS BIGINT) AS lines,
         sum(net) > 0 AS productive,
         first(reason_category ORDER BY src_file, src_row) AS reason_category,
         first(reason ORDER BY src_file, src_row) AS reason
  FROM sl WHERE order_no IS NOT NULL GROUP BY order_no
)"""

PRODUCT_LINES_CTE = f"""
pl AS (
  SELECT src_file, src_row, order_no, period, zone, outlet_id, outlet_type, rep, product,
         {label('category', 'Uncategorised')} AS category, {label('division', 'Unassigned')} AS division, net, qty
  FROM sl WHERE product <> ''
)"""

OUTLETS_CTE = f"""
o_first AS (
  SELECT *, row_number() OVER (PARTITION BY outlet_erp_id ORDER BY src_file, src_row) AS rn FROM outlets
),
o AS (
  SELECT outlet_erp_id AS outlet_id, outlet_name, {label(clean('zone'), 'Unmapped')} AS zone,
         {clean('region')} AS region, {clean('territory')} AS territory,
         {label(clean('outlets_type'), 'Untagged')} AS outlet_type, {clean('outlets_channel')} AS channel
  FROM o_first WHERE rn = 1
)"""

STAFF_CTE = f"""
st_raw AS (
  SELECT {unarmour('user_name')} AS user_name, {unarmour('is_active')} AS is_active,
         {unarmour('is_field')} AS is_field, {unarmour('doj')} AS doj,
         {unarmour('designation')} AS designation, {unarmour('position_level')} AS position_level,
         {unarmour('region')} AS region, {unarmour('position')} AS position
  FROM staff
),
st AS (
  SELECT {clean('user_name')} AS rep, {flag('is_active')} AS is_active, {flag('is_field')} AS is_field,
         CAST(try_strptime(doj, '%Y-%m-%d') AS DATE) AS joined,
         {label(clean('designation'), 'Unassigned')} AS designation,
         {label(clean('position_level'), 'Unassigned')} AS level,
         {label(clean('region'), 'Unmapped')} AS region, {clean('position')} AS position
  FROM st_raw
)"""

BEATS_CTE = f"""
bt AS (
  SELECT {unarmour('beat_name')} AS beat, {unarmour('zone')} AS zone, {unarmour('distributor')} AS distributor,
         {flag(unarmour('is_active'))} AS is_active, {amount(unarmour('mapped_outlets'))} AS mapped_outlets
  FROM beats
)"""

PRODUCTIVITY_CTE = f"""
pr AS (
  SELECT src_file, CAST(src_row AS BIGINT) AS src_row,
         make_date(2000 + CAST(regexp_extract(src_file, '(\\d{{2}})-(\\d{{2}})-(\\d{{2}})_to_', 3) AS INTEGER),
                   CAST(regexp_extract(src_file, '(\\d{{2}})-(\\d{{2}})-(\\d{{2}})_to_', 2) AS INTEGER), 1) AS period,
         {clean('"user"')} AS rep, {clean('zone')} AS zone, {clean('region')} AS region,
         {label(clean('position_of_employee'), 'Unassigned')} AS position, user_status AS status,
         {amount('tc')} AS tc, {amount('pc')} AS pc, {amount('total_present')} AS present_days,
         {amount('absent')} AS absent_days, {amount('count_retailing_days')} AS retailing_days,
         {amount('count_total_days')} AS total_days
  FROM productivity
),
prs AS (SELECT * FROM pr WHERE period BETWEEN DATE '2026-04-01' AND DATE '2026-08-01')"""

BEAT_COVERAGE_CTE = f"""
bc AS (
  SELECT src_file, CAST(src_row AS BIGINT) AS src_row, beats AS beat, {clean('zone')} AS zone,
         {money('net_sale_value')} AS net
  FROM beat_coverage
)"""

_UPC_MONTHS = [("april_upc", 4), ("may_upc", 5), ("june_upc", 6), ("july_upc", 7), ("august_upc", 8)]


def _fill(c: str) -> str:
    return (
        f"coalesce(nullif({c}, ''), last_value(nullif({c}, '') IGNORE NULLS) OVER "
        f"(PARTITION BY src_file ORDER BY src_row ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), {c})"
    )


UPC_CTE = (
    f"""
upc_filled AS (
  SELECT src_file, src_row, {_fill('l2position_user')} AS manager, {_fill('rep_code')} AS rep_code,
         {_fill('l1position_user')} AS rep, {_fill('product')} AS product,
         april_upc, may_upc, june_upc, july_upc, august_upc
  FROM upc_report
),
u AS (
"""
    + "\n  UNION ALL\n".join(
        f"  SELECT src_file, CAST(src_row AS BIGINT) AS src_row, DATE '2026-{m:02d}-01' AS period, "
        f"{label(clean('manager'), 'Unassigned')} AS manager, {clean('rep_code')} AS rep_code, "
        f"{clean('rep')} AS rep, {clean('product')} AS product, {amount(c)} AS upc FROM upc_filled"
        for c, m in _UPC_MONTHS
    )
    + """
),
us AS (
  SELECT src_file, src_row, any_value(manager) AS manager, any_value(rep) AS rep, any_value(product) AS product,
         sum(upc) AS total
  FROM u GROUP BY src_file, src_row
)"""
)

SKU_CTE = f"""
sk_first AS (
  SELECT *, row_number() OVER (
    PARTITION BY visit_id, "date", l1position_user, distributor, beats, shop, product_name, order_in_unit, net_value_order
    ORDER BY src_file, src_row) AS rn
  FROM sku_lines
),
sk AS (
  SELECT src_file, CAST(src_row AS BIGINT) AS src_row, CAST(visit_id AS BIGINT) AS visit_id,
         CASE WHEN regexp_matches("date", '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
              THEN CAST(try_strptime("date", '%d/%m/%Y') AS DATE) END AS date,
         {clean('l1position_user')} AS rep, {label(clean('distributor'), 'Unmapped')} AS distributor,
         {clean('beats')} AS beat, {clean('shop')} AS shop, {clean('product_name')} AS product,
         {amount('order_in_unit')} AS units, {money('net_value_order')} AS net
  FROM sk_first WHERE rn = 1
)"""

CHANNEL_CTE = f"""
cs AS (
  SELECT {clean('shop_channel')} AS channel, {clean('primary_category')} AS category,
         {money('net_value')} AS net, {amount('outlets')} AS outlets
  FROM channel_summary
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """One statement: ``WITH`` the given fragments, then ``body``."""
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n" + body


INGEST_ORDER_LINES_SQL = with_ctes(ORDER_LINES_CTE, body="SELECT * FROM ol")
INGEST_OUTLETS_SQL = with_ctes(OUTLETS_CTE, body="SELECT * FROM o")
INGEST_STAFF_SQL = with_ctes(STAFF_CTE, body="SELECT * FROM st")
INGEST_BEATS_SQL = with_ctes(BEATS_CTE, body="SELECT * FROM bt")
INGEST_PRODUCTIVITY_SQL = with_ctes(PRODUCTIVITY_CTE, body="SELECT * FROM pr")
INGEST_BEAT_COVERAGE_SQL = with_ctes(BEAT_COVERAGE_CTE, body="SELECT * FROM bc")
INGEST_UPC_REPORT_SQL = with_ctes(UPC_CTE, body="SELECT * FROM u")
INGEST_SKU_LINES_SQL = with_ctes(SKU_CTE, body="SELECT * FROM sk")
