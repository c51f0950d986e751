"""Outlet churn: recency, frequency and value per shop from the visit-line product export.

Recency and tenure run back from the latest valid date in the data (never
today), so a rerun on the same files gives the same segments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, pct, ratio
from fieldlens.operators.ranking import global_rank, spine
from fieldlens.sources.ingest import DEFAULT_PERIODS, file_order

SEGMENTS = ("Active", "New", "At risk", "Churned")
LAPSED = ("At risk", "Churned")


def segment_of(recency: F.Column, tenure: F.Column, active: int = 30, risk: int = 60) -> F.Column:
    return (
        F.when(recency.isNull(), F.lit("Churned"))
        .when((recency <= active) & (tenure <= active), F.lit("New"))
        .when(recency <= active, F.lit("Active"))
        .when(recency <= risk, F.lit("At risk"))
        .otherwise(F.lit("Churned"))
    )


def shop_activity(sku_lines: DataFrame) -> DataFrame:
    """Per shop: dates, visits, value, units, SKUs and the last line's rep, distributor and beat.

    All parts are partial aggregates except the two distinct counts, which
    Spark expands into a (shop, value) pre-aggregation, so a hot shop is
    combined on the map side.
    """
    return sku_lines.groupBy("shop").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("visit_id").alias("visits"),
        F.sum("net").cast(MONEY_TYPE).alias("net"),
        F.sum(F.col("units").cast("decimal(38,6)")).cast("double").alias("units"),
        F.count_distinct("product").alias("skus"),
        F.max_by(F.struct("rep", "distributor", "beat"), file_order()).alias("_last"),
    )


def score_shops(shops: DataFrame, as_of, active: int = 30, risk: int = 60) -> DataFrame:
    """Recency, tenure and segment of per-shop activity as of ``as_of`` (a date column)."""
    recency = F.datediff(as_of, F.col("last_date"))
    tenure = F.datediff(as_of, F.col("first_date"))
    return shops.filter(as_of.isNotNull()).select(
        "shop",
        "first_date",
        "last_date",
        "visits",
        "net",
        "units",
        "skus",
        F.col("_last.rep").alias("rep"),
        F.col("_last.distributor").alias("distributor"),
        F.col("_last.beat").alias("beat"),
        recency.alias("recency"),
        tenure.alias("tenure"),
        segment_of(recency, tenure, active, risk).alias("segment"),
    )


def outlet_rfm(sku_lines: DataFrame, active: int = 30, risk: int = 60) -> DataFrame:
    """Per shop: first and last date, visits, value, units, SKUs, last rep/distributor/beat, segment.

    No rows when no line has a valid date.
    """
    as_of = sku_lines.select(F.max("date")).scalar()
    return score_shops(shop_activity(sku_lines), as_of, active, risk)


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Always four rows: outlets and value per segment with shares and mean value."""
    totals = rfm.agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("v"))
    all_outlets = totals.select("n").scalar()
    all_net = totals.select("v").scalar()
    g = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("_n"), F.sum("net").alias("_net"))
    s = spine(rfm.sparkSession, list(SEGMENTS), "segment string").join(g, "segment", "left").select(
        "segment",
        F.coalesce("_n", F.lit(0)).alias("outlets"),
        F.coalesce("_net", F.lit(0)).cast(MONEY_TYPE).alias("net"),
    )
    return s.select(
        "segment",
        "outlets",
        "net",
        pct("outlets", all_outlets).alias("pct"),
        pct("net", all_net).alias("share_net"),
        ratio("net", "outlets", 0).alias("avg"),
    )


def rfm_by_rep(rfm: DataFrame) -> DataFrame:
    """Per last-line rep: shops, active, at-risk and churned counts, lapsed share and value."""
    lapsed = F.col("segment").isin(*LAPSED)
    g = rfm.groupBy("rep").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.count_if(F.col("segment").isin("New", "Active")).alias("active"),
        F.count_if(F.col("segment") == "At risk").alias("at_risk"),
        F.count_if(F.col("segment") == "Churned").alias("churned"),
        F.coalesce(F.sum(F.when(lapsed, F.col("net"))), F.lit(0)).cast(MONEY_TYPE).alias("lapsed_net"),
    )
    card = g.select(
        "rep", "outlets", "active", "at_risk", "churned",
        pct(F.col("at_risk") + F.col("churned"), "outlets").alias("lapsed_pct"),
        "lapsed_net",
    )
    return global_rank(card, [F.col("lapsed_net").desc(), F.col("rep")])


def rfm_summary(rfm: DataFrame, sku_lines: DataFrame, national_net, active: int = 30, risk: int = 60) -> DataFrame:
    """One row: as-of date, bands, shops, churned and at-risk value, repeat share, reps, export share."""
    as_of = sku_lines.select(F.max("date")).scalar()
    scope_net = sku_lines.select(F.sum("net")).scalar()
    g = rfm.agg(
        F.count(F.lit(1)).alias("outlets"),
        F.coalesce(F.sum(F.when(F.col("segment") == "Churned", F.col("net"))), F.lit(0)).cast(MONEY_TYPE).alias("churn_net"),
        F.coalesce(F.sum(F.when(F.col("segment") == "At risk", F.col("net"))), F.lit(0)).cast(MONEY_TYPE).alias("risk_net"),
        F.count_if(F.col("visits") > 1).alias("_repeat"),
        F.count_distinct("rep").alias("reps"),
    )
    return g.filter(as_of.isNotNull()).select(
        as_of.alias("as_of"),
        F.lit(active).alias("band_active"),
        F.lit(risk).alias("band_risk"),
        "outlets",
        "churn_net",
        "risk_net",
        pct("_repeat", "outlets").alias("repeat_pct"),
        "reps",
        F.when(F.coalesce(national_net, F.lit(0)) == 0, F.lit(None).cast("double"))
        .otherwise(pct(scope_net, national_net))
        .alias("scope_net_pct"),
    )


def lapsed_worklist(rfm: DataFrame) -> DataFrame:
    """Every at-risk or churned shop, highest former value first (uncapped, stays distributed)."""
    lapsed = rfm.filter(F.col("segment").isin(*LAPSED)).select(
        "shop", "rep", "distributor", "beat", "segment", "recency", "visits",
        F.bround("net", 0).cast("bigint").alias("net_rounded"), "skus", "last_date", "net",
    )
    ranked = global_rank(lapsed, [F.col("net").desc(), F.col("shop")], as_int=False)
    return ranked.select(
        "rank", "shop", "rep", "distributor", "beat", "segment", "recency", "visits", "net_rounded", "skus", "last_date"
    )


def segment_moves(sku_lines: DataFrame, periods=DEFAULT_PERIODS, active: int = 30, risk: int = 60) -> DataFrame:
    """Shops, and their value so far, that moved between churn segments from one month's end to the next.

    Each month's end is judged as if the export stopped there. Shops without a line by the end of the
    month before come from ``Not seen``. Undated lines are ignored.
    """
    # A line counts from the end of its month on; lines are summed per shop and month before they are spread.
    open_months = F.filter(F.array(*map(F.lit, periods)), lambda p: F.last_day(p) >= F.col("date"))
    by_month = sku_lines.where("date is not null").groupBy("shop", open_months.alias("_months")).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"), F.sum("net").alias("_net")
    )
    so_far = by_month.select("shop", F.explode("_months").alias("period"), "_first", "_last", "_net").groupBy("shop", "period").agg(
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"), F.sum("_net").alias("net")
    )
    ends = so_far.groupBy("period").agg(F.max("last_date").alias("as_of"))
    segment = segment_of(F.datediff("as_of", "last_date"), F.datediff("as_of", "first_date"), active, risk)
    before = F.lag("to_segment", 1, "Not seen").over(Window.partitionBy("shop").orderBy("period"))
    moves = so_far.join(ends, "period").withColumn("to_segment", segment).withColumn("from_segment", before)
    return moves.where(F.col("period") > min(periods)).groupBy("period", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("shops"), F.sum("net").cast(MONEY_TYPE).alias("net")
    )
