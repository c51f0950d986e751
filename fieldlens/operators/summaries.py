"""Small summaries per zone and month that answer later questions without the order lines.

A summary is a sketch of fixed size, built by partial aggregation. Order values are kept as a quantile sketch
(KLL), which can be merged over months and zones; billed outlets as a set sketch (theta), which can be merged and
intersected. Small groups are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import pct
from fieldlens.sources.ingest import DEFAULT_PERIODS

# Ranks are off by less than half a point; sets of up to 2^14 outlets are exact, larger ones within about 2%.
VALUES_KEPT = 800
OUTLETS_KEPT = 14  # as a power of two
SHARES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def order_value_summaries(visits: DataFrame) -> DataFrame:
    """Per zone and month with productive visits: their number and a sketch of their values."""
    return visits.where("productive").groupBy("zone", "period").agg(
        F.count("*").alias("orders"), F.kll_sketch_agg_double(F.col("net").cast("double"), VALUES_KEPT).alias("order_values")
    )


def order_value_spread(summaries: DataFrame) -> DataFrame:
    """Quantiles of order value per zone and month, and per zone over all months of ``summaries`` (``period`` null)."""
    months = summaries.select("zone", "period", "orders", "order_values")
    whole = summaries.groupBy("zone").agg(
        F.lit(None).cast("date").alias("period"), F.sum("orders").alias("orders"), F.kll_merge_agg_double("order_values", VALUES_KEPT).alias("order_values")
    )
    return months.unionByName(whole).select(
        "zone", "period", "orders", *(F.kll_sketch_get_quantile_double("order_values", F.lit(share)).alias(p) for p, share in SHARES.items())
    )


def billed_outlet_summaries(visits: DataFrame) -> DataFrame:
    """Per visit zone and month: a sketch of the outlets with a productive visit."""
    billed = F.when(F.col("productive"), F.col("outlet_id"))
    return visits.groupBy("zone", "period").agg(F.theta_sketch_agg(billed, OUTLETS_KEPT).alias("outlets"))


def outlet_retention(summaries: DataFrame, periods: Sequence[date] = DEFAULT_PERIODS) -> DataFrame:
    """Outlets billed in one month and again in a later one, per zone and for all zones together (``zone`` null).

    One row per pair of ``periods``, whatever happened between.
    """
    by_month = F.map_from_entries(F.collect_list(F.struct("period", "outlets"))).alias("months")
    everywhere = summaries.groupBy("period").agg(F.theta_union_agg("outlets", OUTLETS_KEPT).alias("outlets"))
    zones = summaries.groupBy("zone").agg(by_month).unionByName(
        everywhere.groupBy(F.lit(None).cast("string").alias("zone")).agg(by_month)
    )
    pairs = [F.struct(F.lit(a).alias("from_period"), F.lit(b).alias("to_period")) for a in periods for b in periods if a < b]
    found = zones.select("zone", "months", F.inline(F.array(*pairs)))
    first, later = F.try_element_at("months", "from_period"), F.try_element_at("months", "to_period")
    counted = found.select(
        "zone", "from_period", "to_period",
        F.coalesce(F.theta_sketch_estimate(first), F.lit(0)).alias("billed_from"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection(first, later)), F.lit(0)).alias("billed_both"),
    )
    return counted.withColumn("retained_pct", pct("billed_both", "billed_from"))
