"""Assortment reports over the long UPC table (one outlet buying one SKU in one month).

A source row is one row of the UPC pivot (``src_file``, ``src_row``): one
manager x rep x SKU, whose total is the sum of its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import pct, ratio
from fieldlens.operators.ranking import global_rank, spine, top_k
from fieldlens.sources.ingest import DEFAULT_PERIODS, UPC_MONTH_COLUMNS, file_order


def upc_source_rows(upc: DataFrame) -> DataFrame:
    """One row per pivot row with its keys, its total and its monthly values."""
    months = [F.sum(F.when(F.month("period") == m, F.col("upc"))).alias(c) for c, m in UPC_MONTH_COLUMNS]
    return upc.groupBy("src_file", "src_row", "manager", "rep_code", "rep", "product").agg(
        F.sum("upc").alias("total"), *months
    )


def assortment_monthly(upc: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Per month: total UPC; SKUs and reps selling; SKUs per such rep; UPC per rep."""
    spark = upc.sparkSession
    selling = upc.filter(F.col("upc") > 0)
    per_rep = selling.groupBy("period", "rep").agg(F.count_distinct("product").alias("_skus"))
    g = upc.groupBy("period").agg(F.sum("upc").alias("upc"))
    s = selling.groupBy("period").agg(
        F.count_distinct("product").alias("skus"), F.count_distinct("rep").alias("reps")
    )
    r = per_rep.groupBy("period").agg(F.avg("_skus").alias("_mean"))
    out = (
        spine(spark, list(periods), "period date")
        .join(g, "period", "left")
        .join(s, "period", "left")
        .join(r, "period", "left")
        .select(
            "period",
            F.coalesce("upc", F.lit(0.0)).alias("upc"),
            F.coalesce("skus", F.lit(0)).alias("skus"),
            F.coalesce("reps", F.lit(0)).alias("reps"),
            F.coalesce(F.bround("_mean", 1), F.lit(0.0)).alias("skus_per_rep"),
        )
    )
    return out.select("period", "upc", "skus", "reps", "skus_per_rep", ratio("upc", "reps", 0).alias("upc_per_rep"))


def assortment_full_months(monthly: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Mark only the final month partial, when its UPC is below ``threshold`` x the month before."""
    w = Window.orderBy("period")
    marked = monthly.select(
        "period",
        "upc",
        F.lag("upc").over(w).alias("_prev"),
        F.lead("period").over(w).isNull().alias("_last"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_months"),
    )
    partial = F.col("_last") & (F.col("_months") >= 2) & (F.col("upc") < F.lit(threshold) * F.col("_prev"))
    return marked.select("period", "upc", (~F.coalesce(partial, F.lit(False))).alias("complete"))


def complete_month_bounds(full_months: DataFrame):
    """First and last complete months, as scalar-subquery columns."""
    c = full_months.filter("complete")
    return c.select(F.min("period")).scalar(), c.select(F.max("period")).scalar()


def product_totals(upc: DataFrame) -> DataFrame:
    """Per product: total UPC over all rows and months."""
    return upc.groupBy("product").agg(F.sum("upc").alias("total"))


def sku_distribution(upc: DataFrame, categories: DataFrame, k: int = 150) -> DataFrame:
    """Top ``k`` SKUs by total UPC with reps, monthly UPC and category, plus the count of SKUs with UPC."""
    months = [F.sum(F.when(F.month("period") == m, F.col("upc")).otherwise(0.0)).alias(c) for c, m in UPC_MONTH_COLUMNS]
    g = upc.groupBy("product").agg(F.sum("upc").alias("total"), F.count_distinct("rep").alias("reps"), *months)
    positive = g.filter(F.col("total") > 0)
    sku_count = positive.select(F.count(F.lit(1))).scalar()
    t = top_k(positive, [F.col("total").desc(), F.col("product")], k)
    cats = categories.join(F.broadcast(t.select("product")), "product", "left_semi")
    return t.join(F.broadcast(cats), "product", "left").select(
        "rank",
        "product",
        "total",
        "reps",
        *[c for c, _ in UPC_MONTH_COLUMNS],
        F.coalesce("category", F.lit("Uncategorised")).alias("category"),
        sku_count.alias("sku_count"),
    )


def sku_concentration(upc: DataFrame, ns: tuple[int, ...] = (10, 25)) -> DataFrame:
    """Share of all UPC held by the top 10 and top 25 SKUs (all of them when fewer)."""
    totals = product_totals(upc).filter(F.col("total") > 0)
    grand = totals.select(F.sum("total")).scalar()
    count = totals.select(F.count(F.lit(1))).scalar()
    top = top_k(totals, [F.col("total").desc(), F.col("product")], max(ns))
    sums = top.agg(*[F.sum(F.when(F.col("rank") <= n, F.col("total"))).alias(f"_top{n}") for n in ns])
    return sums.select(count.alias("sku_count"), *[pct(f"_top{n}", grand).alias(f"top{n}_share") for n in ns])


def sku_movers(upc: DataFrame, full_months: DataFrame, k: int = 12) -> DataFrame:
    """SKUs gaining and fading most between the first and last complete months."""
    first, last = complete_month_bounds(full_months)
    g = upc.groupBy("product").agg(
        F.sum("upc").alias("total"),
        F.sum(F.when(F.col("period") == first, F.col("upc")).otherwise(0.0)).alias("first_upc"),
        F.sum(F.when(F.col("period") == last, F.col("upc")).otherwise(0.0)).alias("last_upc"),
    )
    d = g.filter((F.col("total") > 0) & (first < last)).withColumn("delta", F.col("last_upc") - F.col("first_upc"))
    gaining = top_k(d.filter(F.col("delta") > 0), [F.col("delta").desc(), F.col("product")], k)
    fading = top_k(d.filter(F.col("delta") < 0), [F.col("delta"), F.col("product")], k)
    cols = ["rank", "product", "first_upc", "last_upc", "delta"]
    return gaining.select(F.lit("gaining").alias("direction"), *cols).unionByName(
        fading.select(F.lit("fading").alias("direction"), *cols)
    )


def rep_assortment(upc: DataFrame, full_months: DataFrame) -> DataFrame:
    """Per rep who sold anything: manager, SKUs, SKUs last complete month, UPC, top SKU and its share."""
    _, last = complete_month_bounds(full_months)
    rows = upc_source_rows(upc)
    o = file_order()
    selling = F.col("total") > 0
    g = rows.groupBy("rep").agg(
        F.min_by("manager", o).alias("manager"),
        F.count_distinct(F.when(selling, F.col("product"))).alias("skus"),
        F.sum(F.when(selling, F.col("total"))).alias("upc"),
        F.min_by(
            F.when(selling, F.struct("product", "total")),
            F.when(selling, F.struct((-F.col("total")).alias("t"), F.col("src_file"), F.col("src_row"))),
        ).alias("_top"),
        F.max(selling).alias("_sold"),
    )
    last_skus = (
        upc.filter((F.col("period") == last) & (F.col("upc") > 0))
        .groupBy("rep")
        .agg(F.count_distinct("product").alias("_skus_last"))
    )
    card = g.filter("_sold").join(last_skus, "rep", "left").select(
        "rep",
        "manager",
        "skus",
        F.coalesce("_skus_last", F.lit(0)).alias("skus_last"),
        "upc",
        F.col("_top.product").alias("top_sku"),
        pct("_top.total", "upc").alias("top_share"),
    )
    return global_rank(card, [F.col("upc").desc(), F.col("rep")])
