"""Distributor reports over the visit-line product export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, pct, ratio
from fieldlens.operators.ranking import global_rank, top_k


def distributor_scorecard(sku_lines: DataFrame) -> DataFrame:
    """Per distributor: value, units, distinct visits/shops/beats/SKUs/reps, rates, top SKU, share."""
    total = sku_lines.select(F.sum("net")).scalar()
    g = sku_lines.groupBy("distributor").agg(
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.sum(F.col("units").cast("decimal(38,6)")).cast("double").alias("units"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("shop").alias("outlets"),
        F.count_distinct("beat").alias("beats"),
        F.count_distinct("product").alias("skus"),
        F.count_distinct("rep").alias("reps"),
    )
    # Top SKU: product value per distributor, then the largest (ties by product).
    top = (
        sku_lines.groupBy("distributor", "product")
        .agg(F.sum("net").alias("_pnet"))
        .groupBy("distributor")
        .agg(F.min_by("product", F.struct((-F.col("_pnet")).alias("n"), F.col("product"))).alias("top_sku"))
    )
    card = g.join(top, "distributor", "left").select(
        "distributor", "net", "units", "visits", "outlets", "beats", "skus", "reps",
        ratio("net", "visits", 0).alias("avg_order"),
        ratio("net", "outlets", 0).alias("per_outlet"),
        "top_sku",
        pct("net", total).alias("share"),
    )
    return global_rank(card, [F.col("net").desc(), F.col("distributor")])


def distributor_summary(sku_lines: DataFrame, national_net) -> DataFrame:
    """One row over the export: distributors, value, distinct counts, date range, national share."""
    g = sku_lines.agg(
        F.count_distinct("distributor").alias("distributors"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY_TYPE).alias("net"),
        F.count_distinct("shop").alias("outlets"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("beat").alias("beats"),
        F.count_distinct("product").alias("skus"),
        F.count_distinct("rep").alias("reps"),
        F.min("date").alias("date_from"),
        F.max("date").alias("date_to"),
    )
    return g.select(
        "*",
        F.when(F.coalesce(national_net, F.lit(0)) == 0, F.lit(None).cast("double"))
        .otherwise(pct("net", national_net))
        .alias("national_pct"),
    )


def distributor_concentration(scorecard: DataFrame, ns: tuple[int, ...] = (5, 10)) -> DataFrame:
    """Share of the export's value held by the top 5 and top 10 distributors."""
    g = scorecard.agg(
        F.sum("net").alias("_all"), *[F.sum(F.when(F.col("rank") <= n, F.col("net"))).alias(f"_top{n}") for n in ns]
    )
    return g.select(*[pct(f"_top{n}", "_all").alias(f"top{n}_share") for n in ns])


def reorder_frequency(sku_lines: DataFrame) -> DataFrame:
    """Shops with one, two, and three or more distinct visits, and the repeat share."""
    per_shop = sku_lines.groupBy("shop").agg(F.count_distinct("visit_id").alias("v"))
    g = per_shop.agg(
        F.count_if(F.col("v") == 1).alias("once"),
        F.count_if(F.col("v") == 2).alias("twice"),
        F.count_if(F.col("v") >= 3).alias("thrice_plus"),
        F.count(F.lit(1)).alias("total"),
    )
    return g.select("*", pct(F.col("total") - F.col("once"), "total").alias("repeat_pct"))


def top_beats(sku_lines: DataFrame, k: int = 60) -> DataFrame:
    """The ``k`` beat x distributor pairs with the most value."""
    g = sku_lines.groupBy("beat", "distributor").agg(
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.count_distinct("shop").alias("outlets"),
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("product").alias("skus"),
    )
    t = top_k(g, [F.col("net").desc(), F.col("beat"), F.col("distributor")], k)
    return t.select("rank", "beat", "distributor", "net", "outlets", "visits", "skus")


def sku_velocity(sku_lines: DataFrame, k: int = 40) -> DataFrame:
    """The ``k`` SKUs with the most value, with units, shops, distributors and units per shop."""
    g = sku_lines.groupBy("product").agg(
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.sum(F.col("units").cast("decimal(38,6)")).cast("double").alias("units"),
        F.count_distinct("shop").alias("outlets"),
        F.count_distinct("distributor").alias("distributors"),
    )
    t = top_k(g, [F.col("net").desc(), F.col("product")], k)
    return t.select("rank", "product", "net", "units", "outlets", "distributors", ratio("units", "outlets", 1).alias("per_outlet"))
