"""No-sale analysis: unproductive visits by reason, zone and outlet type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, label_blank, pct
from fieldlens.operators.ranking import top_k

NOT_RECORDED = "Not recorded"


def no_sale_visits(visits: DataFrame) -> DataFrame:
    """Unproductive visits, blank reasons labelled ``Not recorded``."""
    return visits.filter(~F.col("productive")).select(
        "order_no",
        "period",
        "zone",
        "rep",
        "outlet_id",
        "net",
        label_blank("reason_category", NOT_RECORDED).alias("reason_category"),
        label_blank("reason", NOT_RECORDED).alias("reason"),
    )


def no_sale_by_category(no_sales: DataFrame) -> DataFrame:
    return no_sales.groupBy("reason_category").agg(F.count(F.lit(1)).alias("n"))


def no_sale_by_zone(visits: DataFrame) -> DataFrame:
    """Per visit zone with a no-sale: no-sales, all visits and the no-sale rate."""
    g = visits.groupBy("zone").agg(
        F.count_if(~F.col("productive")).alias("no_sales"), F.count(F.lit(1)).alias("tc")
    )
    return g.filter(F.col("no_sales") > 0).select("zone", "no_sales", "tc", pct("no_sales", "tc").alias("pct"))


def top_no_sale_reasons(no_sales: DataFrame, k: int = 14) -> DataFrame:
    """The ``k`` most frequent reasons, each with its modal category (ties to the smallest)."""
    g = no_sales.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"), F.mode("reason_category", True).alias("reason_category")
    )
    return top_k(g, [F.col("n").desc(), F.col("reason")], k).select("rank", "reason", "n", "reason_category")


def top_reasons_by_zone(no_sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent reasons per zone, with the sum of those counts per zone."""
    g = no_sales.groupBy("zone", "reason").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("zone").orderBy(F.col("n").desc(), F.col("reason"))
    kept = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return kept.select(
        "zone", "rank", "reason", "n", F.sum("n").over(Window.partitionBy("zone")).cast("bigint").alias("top_sum")
    )


def conversion_by_outlet_type(visits: DataFrame) -> DataFrame:
    """Per visit outlet type: calls, conversion, value and value per productive call."""
    g = visits.groupBy("outlet_type").agg(
        F.count(F.lit(1)).alias("tc"),
        F.count_if("productive").alias("pc"),
        F.sum("net").cast(MONEY_TYPE).alias("net"),
    )
    return g.select(
        "outlet_type",
        "tc",
        "pc",
        pct("pc", "tc").alias("conversion"),
        "net",
        F.bround(F.col("net").cast("double") / F.greatest(F.col("pc"), F.lit(1)).cast("double"), 0).alias("avg_order"),
    )
