"""Product reports over the product-line grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE
from fieldlens.operators.ranking import global_rank, top_k
from fieldlens.sources.ingest import file_order


def product_performance(product_lines: DataFrame) -> DataFrame:
    """Per product: value, quantity, distinct outlets and line count."""
    return product_lines.groupBy("product").agg(
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.sum(F.col("qty").cast("decimal(38,6)")).cast("double").alias("qty"),
        F.count_distinct("outlet_id").alias("outlets"),
        F.count(F.lit(1)).alias("lines"),
    )


def product_category(product_lines: DataFrame) -> DataFrame:
    """Each product's category on its first product line in file order."""
    return product_lines.groupBy("product").agg(F.min_by("category", file_order()).alias("category"))


def sku_liveness(performance: DataFrame) -> DataFrame:
    """Products that sold (net > 0) and dead ones (net <= 0)."""
    return performance.agg(
        F.count_if(F.col("net") > 0).alias("selling"), F.count_if(F.col("net") <= 0).alias("dead")
    )


def division_sales(product_lines: DataFrame) -> DataFrame:
    """Product-line value per division, ranked."""
    g = product_lines.groupBy("division").agg(F.sum("net").cast(MONEY_TYPE).alias("net"))
    return global_rank(g, [F.col("net").desc(), F.col("division")])


def top_products(performance: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest value, whatever its sign."""
    t = top_k(performance, [F.col("net").desc(), F.col("product")], k)
    return t.select("rank", "product", "net", "qty", "outlets", "lines")


def product_catalogue(performance: DataFrame, categories: DataFrame, k: int = 250) -> DataFrame:
    """The ``k`` best-selling products with positive value, with their category."""
    t = top_k(performance.filter(F.col("net") > 0), [F.col("net").desc(), F.col("product")], k)
    # The top-k side is bounded by k rows: cut the category map down to those
    # products, then join it back (both broadcast sides hold at most k rows).
    cats = categories.join(F.broadcast(t.select("product")), "product", "left_semi")
    return t.join(F.broadcast(cats), "product", "left").select(
        "rank", "product", "category", "net", "qty", "outlets", "lines"
    )


def tail_products(performance: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` weakest products that still sold, smallest value first."""
    t = top_k(performance.filter(F.col("net") > 0), [F.col("net"), F.col("product")], k)
    return t.select("rank", "product", "net", "qty", "outlets", "lines")
