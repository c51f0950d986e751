"""Manager reports: each rep's modal manager from the UPC pivot, rolled up from the rep scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, pct, ratio
from fieldlens.operators.assortment import upc_source_rows
from fieldlens.operators.ranking import global_rank

UNMAPPED = "Unmapped"


def modal_managers(upc: DataFrame) -> DataFrame:
    """Each UPC rep's most frequent manager over its source rows, ties to the smallest."""
    rows = upc_source_rows(upc)
    return rows.groupBy("rep").agg(F.mode("manager", True).alias("manager"))


def rep_skus(upc: DataFrame) -> DataFrame:
    """Per UPC rep: distinct products over its source rows with a positive total."""
    rows = upc_source_rows(upc)
    return rows.filter(F.col("total") > 0).groupBy("rep").agg(F.count_distinct("product").alias("skus"))


def rep_managers(scorecard: DataFrame, upc: DataFrame) -> DataFrame:
    """Each scorecard rep with its modal manager (``Unmapped`` if none) and SKUs sold."""
    return (
        scorecard.select("rep")
        .join(modal_managers(upc), "rep", "left")
        .join(rep_skus(upc), "rep", "left")
        .select(
            "rep",
            F.coalesce("manager", F.lit(UNMAPPED)).alias("manager"),
            F.coalesce("skus", F.lit(0)).alias("skus"),
        )
    )


def manager_sku_width(upc: DataFrame) -> DataFrame:
    """Per modal manager: distinct SKUs sold (positive totals) by all its reps, a union."""
    managers = modal_managers(upc)
    rows = upc_source_rows(upc).filter(F.col("total") > 0).select("rep", "product")
    width = rows.join(managers, "rep").groupBy("manager").agg(F.count_distinct("product").alias("_skus"))
    return (
        managers.select("manager")
        .distinct()
        .join(width, "manager", "left")
        .select("manager", F.coalesce("_skus", F.lit(0)).alias("skus"))
    )


def manager_scorecard(scorecard: DataFrame, managers: DataFrame, width: DataFrame) -> DataFrame:
    """Per manager of scorecard reps: summed rep figures and rates recomputed from the sums."""
    g = (
        scorecard.join(managers.select("rep", "manager"), "rep")
        .groupBy("manager")
        .agg(
            F.count(F.lit(1)).alias("reps"),
            F.sum("tc").alias("tc"),
            F.sum("pc").alias("pc"),
            F.sum("net").cast(MONEY_TYPE).alias("net"),
            F.sum("days").alias("days"),
            F.sum("outlets").alias("outlets"),
        )
    )
    card = g.join(width, "manager", "left").select(
        "manager",
        "reps",
        "tc",
        "pc",
        "net",
        "days",
        "outlets",
        F.coalesce("skus", F.lit(0)).alias("skus"),
        pct("pc", "tc").alias("conversion"),
        ratio("tc", "days", 1).alias("visits_per_day"),
        ratio("net", "days", 0).alias("sales_per_day"),
        ratio("net", "pc", 0).alias("avg_order"),
    )
    return global_rank(card, [F.col("net").desc(), F.col("manager")])


def manager_coverage(managers: DataFrame) -> DataFrame:
    """Scorecard reps with a manager (``Unassigned`` counts) and without."""
    return managers.agg(
        F.count_if(F.col("manager") != UNMAPPED).alias("mapped_reps"),
        F.count_if(F.col("manager") == UNMAPPED).alias("unmapped_reps"),
    )
