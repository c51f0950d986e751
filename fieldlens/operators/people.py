"""Staff roster reports and the per-rep scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, label_blank, pct, ratio
from fieldlens.operators.ranking import global_rank, top_k


def people_breakdown(staff: DataFrame, regions: int = 14) -> DataFrame:
    """Headcount by designation and level (all staff) and by region (active staff, top ``regions``)."""
    dims = staff.select(
        F.explode(
            F.array(
                F.struct(F.lit("designation").alias("dimension"), F.col("designation").alias("name")),
                F.struct(F.lit("level").alias("dimension"), F.col("level").alias("name")),
                F.when(F.col("is_active"), F.struct(F.lit("region").alias("dimension"), F.col("region").alias("name"))),
            )
        ).alias("d")
    ).filter(F.col("d").isNotNull())
    counts = dims.groupBy("d.dimension", "d.name").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("dimension").orderBy(F.col("n").desc(), F.col("name"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.filter((F.col("dimension") != "region") | (F.col("rank") <= regions)).select(
        "dimension", "name", "n", "rank"
    )


def people_status(staff: DataFrame) -> DataFrame:
    """Active, inactive and field staff counts (field regardless of activity)."""
    return staff.agg(
        F.count_if("is_active").alias("active"),
        F.count_if(~F.col("is_active")).alias("inactive"),
        F.count_if("is_field").alias("field"),
    )


def joiners_by_month(staff: DataFrame, last: int = 14) -> DataFrame:
    """Joiners per ``yyyy-MM`` of joining date, the latest ``last`` months that have any."""
    g = (
        staff.filter(F.col("joined").isNotNull())
        .groupBy(F.date_format("joined", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return g.orderBy(F.col("month").desc()).limit(last).select("month", "n")


def field_days(productivity: DataFrame) -> DataFrame:
    """Summed present days per rep name."""
    return productivity.groupBy("rep").agg(F.sum("present_days").alias("days"))


def rep_figures(visits: DataFrame, productivity: DataFrame) -> DataFrame:
    """Per visit rep: calls, conversion, value, outlets, field days and per-day rates."""
    g = visits.groupBy("rep").agg(
        F.min_by(F.struct("zone", "rep_level"), "order_no").alias("f"),
        F.count(F.lit(1)).alias("tc"),
        F.count_if("productive").alias("pc"),
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.count_distinct("outlet_id").alias("outlets"),
    )
    joined = g.join(field_days(productivity), "rep", "left")
    return joined.select(
        "rep",
        F.col("f.zone").alias("zone"),
        label_blank("f.rep_level", "Unassigned").alias("level"),
        "tc",
        "pc",
        "net",
        "outlets",
        F.coalesce(F.col("days"), F.lit(0.0)).cast("double").alias("days"),
    ).select(
        "*",
        pct("pc", "tc").alias("conversion"),
        ratio("tc", "days", 1).alias("visits_per_day"),
        ratio("net", "days", 0).alias("sales_per_day"),
    )


def rep_scorecard(figures: DataFrame) -> DataFrame:
    """The figures of each rep (``rep_figures``), ranked by value."""
    return global_rank(figures, [F.col("net").desc(), F.col("rep")])


def idle_reps(staff: DataFrame, visits: DataFrame, limit: int = 40) -> DataFrame:
    """Active field staff with no visit: the full count and the first ``limit`` names."""
    idle = staff.filter(F.col("is_active") & F.col("is_field")).join(
        visits.select("rep").distinct(), "rep", "left_anti"
    )
    total = idle.select(F.count(F.lit(1))).scalar()
    firsts = top_k(idle.select("rep"), [F.col("rep")], limit)
    return firsts.select("rank", "rep", total.alias("idle_total"))
