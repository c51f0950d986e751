"""The visit grain and the product-line grain, shared by most reports.

A visit (call) is one order number. Its attributes come from its first line in
file order (export file, then sheet row); its value is the sum of its lines and
it is productive when that sum is positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, label_blank
from fieldlens.sources.ingest import file_order


FIRST_LINE_ATTRIBUTES = ("period", "zone", "region", "outlet_type", "rep", "rep_level", "reason_category", "reason")


def build_visits(
    lines: DataFrame,
    more: tuple[str, ...] = (),
    totals: dict[str, Column] | None = None,
    versions: tuple[str, ...] = (),
    whole: bool = False,
) -> DataFrame:
    """One row per non-null order number of the (in-scope, cleaned) order lines.

    ``min_by`` over the file order is a partial aggregate, so a visit's lines
    are combined on the map side before the shuffle on order number. Each
    attribute has its own ``min_by``, so a report that uses only some of them
    lets Catalyst drop the others from the aggregate, the shuffle and the scan.
    Where all are used, ``whole`` takes them by one ``min_by``: the file order is then kept once, not per attribute.
    ``more`` names further columns to take from the first line, ``totals`` further aggregates over all lines.
    With ``versions``, columns of the lines, there is a row for each of their values that an order number has.
    """
    totals = totals or {}
    o = file_order()
    first = (*FIRST_LINE_ATTRIBUTES, *more)
    agg = (
        lines.filter(F.col("order_no").isNotNull())
        .groupBy("order_no", *versions)
        .agg(
            *([F.min_by(F.struct(*first), o).alias("_first")] if whole else [F.min_by(c, o).alias(c) for c in first]),
            F.min_by("outlet_id", F.when(F.col("outlet_id").isNotNull(), o)).alias("outlet_id"),
            F.min_by("order_date", F.when(F.col("order_date").isNotNull(), o)).alias("visit_date"),
            F.sum("net").cast(MONEY_TYPE).alias("net"),
            F.count_if(F.col("product") != "").alias("lines"),
            *[c.alias(name) for name, c in totals.items()],
        )
    )
    if whole:
        agg = agg.select("*", "_first.*")
    return agg.select(
        "order_no", "period", "visit_date", "zone", "region", "outlet_id", "outlet_type", "rep", "rep_level",
        "net", "lines", (F.col("net") > 0).alias("productive"), "reason_category", "reason", *more, *totals, *versions,
    )


def build_product_lines(lines: DataFrame) -> DataFrame:
    """In-scope lines that name a product, blank category and division labelled."""
    return lines.filter(F.col("product") != "").select(
        "src_file",
        "src_row",
        "order_no",
        "period",
        "zone",
        "outlet_id",
        "outlet_type",
        "rep",
        "product",
        label_blank("category", "Uncategorised").alias("category"),
        label_blank("division", "Unassigned").alias("division"),
        "net",
        "qty",
    )


def export_overlap(order_lines: DataFrame) -> DataFrame:
    """Order numbers held by two or more export files; nothing is removed.

    ``in_all_files`` marks numbers present in every file of the table.
    """
    all_files = order_lines.select(F.count_distinct("src_file")).scalar()
    return (
        order_lines.filter(F.col("order_no").isNotNull())
        .groupBy("order_no")
        .agg(F.count_distinct("src_file").alias("files"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("files") > 1)
        .select("order_no", "files", (F.col("files") == all_files).alias("in_all_files"), "rows")
    )


def repeated_orders(order_lines: DataFrame) -> DataFrame:
    """Order numbers that several export files have, and the first of these files by name (``first_file``)."""
    files = order_lines.where("order_no is not null").groupBy("order_no").agg(
        F.min("src_file").alias("first_file"), F.max("src_file").alias("_last")
    )
    return files.where("first_file <> _last").drop("_last")


def split_overlap(order_lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Add ``removed``: whether an order's line stands in another file than the first that has the order.

    Files are taken by name. Lines without an order number stay, as do equal lines within a file.
    ``repeated`` is the result of ``repeated_orders``, if it is at hand.
    """
    first = (repeated_orders(order_lines) if repeated is None else repeated).withColumnRenamed("first_file", "_first")
    marked = order_lines.join(first, "order_no", "left")
    return marked.select(*order_lines.columns, F.coalesce(F.col("src_file") != F.col("_first"), F.lit(False)).alias("removed"))
