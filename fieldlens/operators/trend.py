"""Headline numbers and the month-by-month trend of calls, conversion and field days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, pct, ratio
from fieldlens.operators.ranking import spine
from fieldlens.sources.ingest import DEFAULT_PERIODS

TREND_METRICS = ("tc", "pc", "conversion", "net", "visits_per_day", "sales_per_day")


def visit_totals(visits: DataFrame) -> DataFrame:
    """Per period: calls, productive calls and value (additive, so partial sums can be combined)."""
    return visits.groupBy("period").agg(
        F.count(F.lit(1)).alias("tc"),
        F.count_if("productive").alias("pc"),
        F.sum("net").alias("net"),
    )


def trend_from_totals(totals: DataFrame, productivity: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """The monthly trend from per-period call totals and the productivity rows."""
    spark = productivity.sparkSession
    p = productivity.groupBy("period").agg(
        F.count_if(F.col("present_days") > 0).alias("users"),
        F.sum("present_days").alias("present_days"),
    )
    out = (
        spine(spark, list(periods), "period date")
        .join(totals, "period", "left")
        .join(p, "period", "left")
        .select(
            "period",
            F.coalesce("tc", F.lit(0)).cast("bigint").alias("tc"),
            F.coalesce("pc", F.lit(0)).cast("bigint").alias("pc"),
            F.coalesce("net", F.lit(0)).cast(MONEY_TYPE).alias("net"),
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
            F.coalesce("present_days", F.lit(0.0)).cast("double").alias("present_days"),
        )
    )
    return out.select(
        "period",
        "tc",
        "pc",
        pct("pc", "tc").alias("conversion"),
        "net",
        "users",
        "present_days",
        ratio("tc", "present_days", 1).alias("visits_per_day"),
        ratio("net", "present_days", 0).alias("sales_per_day"),
    )


def monthly_trend(visits: DataFrame, productivity: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Per reporting month, empty months as zeros: calls, conversion, value and field days."""
    return trend_from_totals(visit_totals(visits), productivity, periods)


def headcount_arc(productivity: DataFrame) -> DataFrame:
    """Per month of the productivity report: roster rows, active rows, reported calls."""
    g = productivity.groupBy("period").agg(
        F.count(F.lit(1)).alias("roster"),
        F.count_if(F.col("status") == "Active").alias("active"),
        F.sum("tc").cast("bigint").alias("tc"),
        F.sum("pc").cast("bigint").alias("pc"),
    )
    return g.select("period", "roster", "active", "tc", "pc", pct("pc", "tc").alias("conversion"))


def complete_months(trend: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Flag months whose field days per active rep reach ``threshold`` x the median month.

    A part month (the export stops mid-month) then is not read as a collapse.
    """
    dpu = trend.select(
        "period",
        "users",
        "present_days",
        F.when(F.col("users") == 0, F.lit(0.0)).otherwise(F.col("present_days") / F.col("users")).alias("days_per_user"),
    )
    median = dpu.select(F.median("days_per_user")).scalar()
    return dpu.withColumn("complete", F.col("days_per_user") >= F.lit(threshold) * median)


def kpi_deltas(trend: DataFrame, complete: DataFrame) -> DataFrame:
    """Change of each trend metric between the last two complete months.

    Conversion moves in percentage points, the rest in percent.
    """
    last_two = (
        trend.join(complete.filter("complete").select("period"), "period", "left_semi")
        .withColumn("_n", F.row_number().over(Window.orderBy(F.col("period").desc())))
        .filter(F.col("_n") <= 2)
    )
    long = last_two.select(
        "period",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in TREND_METRICS])
        ).alias("m"),
    ).select("period", "m.metric", "m.v")
    g = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("_months"),
        F.min("period").alias("base_period"),
        F.max("period").alias("period"),
        F.min_by("v", "period").alias("base_value"),
        F.max_by("v", "period").alias("value"),
    )
    is_pp = F.col("metric") == "conversion"
    change = F.when(is_pp, F.bround(F.col("value") - F.col("base_value"), 1)).otherwise(
        F.when(F.col("base_value") == 0, F.lit(0.0)).otherwise(
            F.bround((F.col("value") - F.col("base_value")) / F.col("base_value") * 100, 1)
        )
    )
    return g.filter(F.col("_months") == 2).select(
        "metric",
        "base_period",
        "period",
        "base_value",
        "value",
        change.alias("change"),
        F.when(is_pp, F.lit("pp")).otherwise(F.lit("%")).alias("unit"),
    )


def headline_kpis(
    visits: DataFrame,
    productivity: DataFrame,
    staff: DataFrame,
    outlets: DataFrame,
    beats: DataFrame,
) -> DataFrame:
    """One row of headline numbers.

    The visit figures are one aggregate; the small per-table counts join it as
    scalar subqueries, so no table is joined to another.
    """
    v = visits.agg(
        F.count(F.lit(1)).alias("tc"),
        F.count_if("productive").alias("pc"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY_TYPE).alias("net"),
        F.count_distinct("outlet_id").alias("outlets_visited"),
        F.count_distinct(F.when(F.col("productive"), F.col("outlet_id"))).alias("outlets_ordered"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("productive"), F.col("lines"))), F.lit(0)).alias("_pc_lines"),
    )
    s = staff.agg(
        F.count(F.lit(1)).alias("t"),
        F.count_if("is_active").alias("a"),
        F.count_if(F.col("is_active") & F.col("is_field")).alias("f"),
    )
    b = beats.agg(F.count(F.lit(1)).alias("t"), F.count_if("is_active").alias("a"))
    users_total = s.select("t").scalar()
    users_active = s.select("a").scalar()
    users_field = s.select("f").scalar()
    n_outlets = outlets.select(F.count(F.lit(1))).scalar()
    beats_total = b.select("t").scalar()
    beats_active = b.select("a").scalar()
    present = productivity.select(F.coalesce(F.sum("present_days"), F.lit(0.0)).cast("double")).scalar()
    return v.select(
        users_total.alias("users_total"),
        users_active.alias("users_active"),
        users_field.alias("users_field"),
        n_outlets.alias("outlets"),
        beats_total.alias("beats"),
        beats_active.alias("beats_active"),
        "tc",
        "pc",
        pct("pc", "tc").alias("conversion"),
        "net",
        ratio("net", "pc", 0).alias("avg_order"),
        present.alias("present_days"),
        ratio("tc", present, 1).alias("visits_per_day"),
        ratio("net", present, 0).alias("sales_per_day"),
        "outlets_visited",
        "outlets_ordered",
        "lines",
        ratio("_pc_lines", "pc", 2).alias("lines_per_pc"),
        pct("outlets_visited", n_outlets).alias("coverage_pct"),
        pct("outlets_ordered", n_outlets).alias("billed_pct"),
    )
