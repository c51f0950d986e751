"""Month-by-month trends per zone, rep and no-sale reason, months without anything included as zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, label_blank, pct, ratio
from fieldlens.sources.ingest import DEFAULT_PERIODS


def every_month(sums: DataFrame, key: str, periods=DEFAULT_PERIODS) -> DataFrame:
    """One row per ``key`` and month; measures of missing months are 0.

    ``sums`` holds ``key``, ``period`` and measures that add up. Its rows are few, as they are
    aggregated, so each is spread over the months and summed again instead of joined to a grid.
    """
    measures = [c for c in sums.columns if c not in (key, "period")]
    spread = sums.select("*", F.explode(F.array(*map(F.lit, periods))).alias("_month"))
    own = [F.coalesce(F.sum(F.when(F.col("period") == F.col("_month"), F.col(m))), F.lit(0)).alias(m) for m in measures]
    return spread.groupBy(key, "_month").agg(*own).withColumnRenamed("_month", "period")


def _calls_and_days(visits: DataFrame, productivity: DataFrame, key: str, periods) -> DataFrame:
    calls = visits.groupBy(key, "period").agg(
        F.count(F.lit(1)).alias("tc"), F.count_if("productive").alias("pc"), F.sum("net").alias("net")
    )
    days = productivity.groupBy(key, "period").agg(
        F.count_if(F.col("present_days") > 0).alias("users"), F.sum("present_days").alias("present_days")
    )
    both = every_month(calls.unionByName(days, allowMissingColumns=True), key, periods)
    return both.withColumns({"net": F.col("net").cast(MONEY_TYPE), "present_days": F.col("present_days").cast("double")})


def zone_month_trend(visits: DataFrame, productivity: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """The monthly trend of each zone found in visits or productivity rows (blank there: ``Unmapped``)."""
    named = productivity.withColumn("zone", label_blank("zone", "Unmapped"))
    days_per_user = F.when(F.col("users") == 0, F.lit(0.0)).otherwise(F.col("present_days") / F.col("users"))
    return _calls_and_days(visits, named, "zone", periods).select(
        "zone", "period", "tc", "pc", pct("pc", "tc").alias("conversion"), "net", "users", "present_days",
        days_per_user.alias("days_per_user"),
        ratio("tc", "present_days", 1).alias("visits_per_day"), ratio("net", "present_days", 0).alias("sales_per_day"),
    )


def rep_month_scorecard(visits: DataFrame, productivity: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """Each month of every rep with a visit in the window."""
    card = _calls_and_days(visits, productivity, "rep", periods)
    card = card.withColumn("_visits", F.sum("tc").over(Window.partitionBy("rep"))).where("_visits > 0")
    return card.select(
        "rep", "period", "tc", "pc", pct("pc", "tc").alias("conversion"), "net", F.col("present_days").alias("days"),
        ratio("tc", "present_days", 1).alias("visits_per_day"), ratio("net", "present_days", 0).alias("sales_per_day"),
    )


def reason_trend(no_sales: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """No-sale visits of each reason and month, their share of the month, and its change in points."""
    counts = every_month(no_sales.groupBy("reason", "period").agg(F.count(F.lit(1)).alias("no_sales")), "reason", periods)
    totals = no_sales.groupBy("period").agg(F.count(F.lit(1)).alias("_all"))
    shares = counts.join(totals, "period", "left").withColumn("share", pct("no_sales", "_all"))
    before = F.lag("share").over(Window.partitionBy("reason").orderBy("period"))
    return shares.select("reason", "period", "no_sales", "share", F.bround(F.col("share") - before, 1).alias("share_change"))
