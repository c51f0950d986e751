"""Cleaners: raw export cells (text) to typed tables.

Each cleaner is a single projection (plus one aggregation where rows are
merged), so it fuses with the scan under whole-stage code generation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import (
    clean_text,
    label_blank,
    month_start,
    to_amount,
    to_flag,
    to_money,
    unarmour,
)
from fieldlens.operators.fill import fill_down

# The reporting window: April to August 2026, one date per month.
DEFAULT_PERIODS: tuple[date, ...] = tuple(date(2026, m, 1) for m in range(4, 9))
# Months of the UPC pivot, as (column, month number).
UPC_MONTH_COLUMNS: tuple[tuple[str, int], ...] = (
    ("april_upc", 4),
    ("may_upc", 5),
    ("june_upc", 6),
    ("july_upc", 7),
    ("august_upc", 8),
)


def file_order(file_col: str = "src_file", row_col: str = "src_row"):
    """The file-order key: file name, then sheet row."""
    return F.struct(F.col(file_col).alias("f"), F.col(row_col).alias("r"))


def clean_order_lines(raw: DataFrame, year: int = 2026) -> DataFrame:
    """Typed order lines, one per raw row; repeats across files are kept."""
    t = {
        "zone": "zone", "region": "region", "outlet_type": "outlet_type", "rep": "user_name",
        "rep_level": "user_position_level", "product": "product", "category": "primary_category",
        "subcategory": "secondary_category", "division": "product_division", "beat": "beat",
        "order_type": "order_type", "reason_category": "no_sales_reason_category",
        "reason": "no_sales_reason",
    }
    c = {k: clean_text(v) for k, v in t.items()}
    return raw.select(
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("order_no").cast("bigint").alias("order_no"),
        F.to_date(F.col("order_date")).alias("order_date"),
        month_start(clean_text("period"), year).alias("period"),
        label_blank(c["zone"], "Unmapped").alias("zone"),
        c["region"].alias("region"),
        F.col("outlet_erp_id").alias("outlet_id"),
        label_blank(c["outlet_type"], "Untagged").alias("outlet_type"),
        c["rep"].alias("rep"),
        c["rep_level"].alias("rep_level"),
        c["product"].alias("product"),
        c["category"].alias("category"),
        c["subcategory"].alias("subcategory"),
        c["division"].alias("division"),
        c["beat"].alias("beat"),
        c["order_type"].alias("order_type"),
        to_money("net_value").alias("net"),
        to_amount("qty_std_unit").alias("qty"),
        c["reason_category"].alias("reason_category"),
        c["reason"].alias("reason"),
    )


def scope_periods(df: DataFrame, periods=DEFAULT_PERIODS, col: str = "period") -> DataFrame:
    """Keep rows whose period is one of the reporting months."""
    return df.filter(F.col(col).isin(list(periods)))


def clean_outlets(raw: DataFrame) -> DataFrame:
    """One row per outlet id, the first row in file order winning.

    Ids compare exactly; all null ids make one row. ``min_by`` over the file
    order aggregates partially on the map side, so repeated ids meet before the shuffle.
    """
    first = raw.groupBy("outlet_erp_id").agg(
        F.min_by(
            F.struct("outlet_name", "zone", "region", "territory", "outlets_type", "outlets_channel"),
            file_order(),
        ).alias("o")
    )
    return first.select(
        F.col("outlet_erp_id").alias("outlet_id"),
        F.col("o.outlet_name").alias("outlet_name"),
        label_blank(clean_text("o.zone"), "Unmapped").alias("zone"),
        clean_text("o.region").alias("region"),
        clean_text("o.territory").alias("territory"),
        label_blank(clean_text("o.outlets_type"), "Untagged").alias("outlet_type"),
        clean_text("o.outlets_channel").alias("channel"),
    )


def clean_staff(raw: DataFrame) -> DataFrame:
    """The roster: cells unwrapped from ``="..."``, flags and joining date typed."""
    u = {c: unarmour(c) for c in raw.columns}
    return raw.select(
        clean_text(u["user_name"]).alias("rep"),
        to_flag(u["is_active"]).alias("is_active"),
        to_flag(u["is_field"]).alias("is_field"),
        F.try_to_date(u["doj"], "yyyy-MM-dd").alias("joined"),
        label_blank(clean_text(u["designation"]), "Unassigned").alias("designation"),
        label_blank(clean_text(u["position_level"]), "Unassigned").alias("level"),
        label_blank(clean_text(u["region"]), "Unmapped").alias("region"),
        clean_text(u["position"]).alias("position"),
    )


def clean_beats(raw: DataFrame) -> DataFrame:
    """The beat master, cells unwrapped, repeated rows kept."""
    return raw.select(
        unarmour("beat_name").alias("beat"),
        unarmour("zone").alias("zone"),
        unarmour("distributor").alias("distributor"),
        to_flag(unarmour("is_active")).alias("is_active"),
        to_amount(unarmour("mapped_outlets")).alias("mapped_outlets"),
    )


def period_from_file_name(file_col: str = "src_file") -> F.Column:
    """First day of the month of the first ``DD-MM-YY`` date in the ``DD-MM-YY_to_`` token.

    A file name without the token fails the job.
    """
    pattern = r"(\d{2})-(\d{2})-(\d{2})_to_"
    mm = F.regexp_extract(F.col(file_col), pattern, 2)
    yy = F.regexp_extract(F.col(file_col), pattern, 3)
    period = F.make_date(F.lit(2000) + yy.cast("int"), mm.cast("int"), F.lit(1))
    return F.when(
        mm == "", F.raise_error(F.concat(F.lit("productivity file name lacks a DD-MM-YY_to_ token: "), F.col(file_col)))
    ).otherwise(period)


def clean_productivity(raw: DataFrame) -> DataFrame:
    """Employee x month rows, each tagged with the month of its file name."""
    return raw.select(
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
        period_from_file_name().cast("date").alias("period"),
        clean_text("user").alias("rep"),
        clean_text("zone").alias("zone"),
        clean_text("region").alias("region"),
        label_blank(clean_text("position_of_employee"), "Unassigned").alias("position"),
        F.col("user_status").alias("status"),
        to_amount("tc").alias("tc"),
        to_amount("pc").alias("pc"),
        to_amount("total_present").alias("present_days"),
        to_amount("absent").alias("absent_days"),
        to_amount("count_retailing_days").alias("retailing_days"),
        to_amount("count_total_days").alias("total_days"),
    )


def clean_beat_coverage(raw: DataFrame) -> DataFrame:
    """Beat coverage rows; the beat cell is kept untrimmed."""
    return raw.select(
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("beats").alias("beat"),
        clean_text("zone").alias("zone"),
        to_money("net_sale_value").alias("net"),
    )


def clean_upc_report(raw: DataFrame, year: int = 2026) -> DataFrame:
    """The wide manager x rep x SKU pivot as a long (row, month) table.

    Key cells blank below a merged block are filled down within their file,
    each column on its own, then trimmed; a blank manager is ``Unassigned``.
    """
    keys = ["l2position_user", "rep_code", "l1position_user", "product"]
    filled = fill_down(raw, keys)
    long = filled.unpivot(
        ["src_file", "src_row", *keys],
        [c for c, _ in UPC_MONTH_COLUMNS],
        "month_col",
        "cell",
    )
    month = F.lit(None).cast("int")
    for c, m in UPC_MONTH_COLUMNS:
        month = F.when(F.col("month_col") == c, F.lit(m)).otherwise(month)
    return long.select(
        F.col("src_file"),
        F.col("src_row").cast("bigint").alias("src_row"),
        F.make_date(F.lit(year), month, F.lit(1)).alias("period"),
        label_blank(clean_text("l2position_user"), "Unassigned").alias("manager"),
        clean_text("rep_code").alias("rep_code"),
        clean_text("l1position_user").alias("rep"),
        clean_text("product").alias("product"),
        to_amount("cell").alias("upc"),
    )


def clean_sku_lines(raw: DataFrame) -> DataFrame:
    """Visit-line product export: exact repeats removed, cells typed.

    Rows equal in every raw cell but the lineage are one row, the first in file
    order keeping its lineage. Grouping on all cells with ``min`` of the file
    order aggregates partially, so hot repeated rows are merged map-side.
    """
    data_cols = [c for c in raw.columns if c not in ("src_file", "src_row")]
    first = raw.groupBy(*data_cols).agg(F.min(file_order()).alias("o"))
    return first.select(
        F.col("o.f").alias("src_file"),
        F.col("o.r").cast("bigint").alias("src_row"),
        F.col("visit_id").cast("bigint").alias("visit_id"),
        F.try_to_date(F.col("date"), "d/M/yyyy").alias("date"),
        clean_text("l1position_user").alias("rep"),
        label_blank(clean_text("distributor"), "Unmapped").alias("distributor"),
        clean_text("beats").alias("beat"),
        clean_text("shop").alias("shop"),
        clean_text("product_name").alias("product"),
        to_amount("order_in_unit").alias("units"),
        to_money("net_value_order").alias("net"),
    )


def clean_channel_summary(raw: DataFrame) -> DataFrame:
    """Channel x category totals."""
    return raw.select(
        clean_text("shop_channel").alias("channel"),
        clean_text("primary_category").alias("category"),
        to_money("net_value").alias("net"),
        to_amount("outlets").alias("outlets"),
    )
