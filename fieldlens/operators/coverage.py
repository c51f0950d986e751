"""Outlet-base coverage: which master outlets were visited and billed, by zone and type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, pct, strip_space


def outlet_activity(outlets: DataFrame, visits: DataFrame) -> DataFrame:
    """Each outlet-base row flagged as visited and as ordered (a mark join).

    Visits are first reduced to one row per outlet with partial aggregation,
    so a hot wholesale outlet is combined on the map side.
    """
    acts = (
        visits.filter(F.col("outlet_id").isNotNull())
        .groupBy("outlet_id")
        .agg(F.bool_or("productive").alias("_ordered"))
        .withColumn("_visited", F.lit(True))
    )
    return outlets.join(acts, "outlet_id", "left").select(
        "outlet_id",
        "zone",
        "outlet_type",
        F.coalesce("_visited", F.lit(False)).alias("visited"),
        F.coalesce("_ordered", F.lit(False)).alias("ordered"),
    )


def outlet_mix(outlets: DataFrame) -> DataFrame:
    """Outlet-base counts: total, untagged, and per type, zone and channel."""
    totals = outlets.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("outlet_type") == "Untagged").alias("untagged")
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("total").alias("dimension"), F.lit("").alias("name"), F.col("total").alias("n")),
                F.struct(F.lit("untagged").alias("dimension"), F.lit("").alias("name"), F.col("untagged").alias("n")),
            )
        ).alias("d")
    ).select("d.*")
    dims = outlets.select(
        F.explode(
            F.array(
                F.struct(F.lit("type").alias("dimension"), F.col("outlet_type").alias("name")),
                F.struct(F.lit("zone").alias("dimension"), F.col("zone").alias("name")),
                F.struct(F.lit("channel").alias("dimension"), F.col("channel").alias("name")),
            )
        ).alias("d")
    )
    counts = dims.groupBy("d.dimension", "d.name").agg(F.count(F.lit(1)).alias("n"))
    return totals.unionByName(counts)


def zone_coverage(activity: DataFrame, visits: DataFrame) -> DataFrame:
    """Per master zone: outlets, visited, ordered, shares, and the visit value of that zone."""
    g = activity.groupBy("zone").agg(
        F.count(F.lit(1)).alias("outlets"),
        F.count_if("visited").alias("visited"),
        F.count_if("ordered").alias("ordered"),
    )
    net = visits.groupBy("zone").agg(F.sum("net").alias("_net"))
    return g.join(net, "zone", "left").select(
        "zone",
        "outlets",
        "visited",
        "ordered",
        pct("visited", "outlets").alias("visited_pct"),
        pct("ordered", "outlets").alias("ordered_pct"),
        F.coalesce("_net", F.lit(0)).cast(MONEY_TYPE).alias("net"),
    )


def type_coverage(activity: DataFrame) -> DataFrame:
    """Per master outlet type: outlets, ordered and the ordered share."""
    g = activity.groupBy("outlet_type").agg(
        F.count(F.lit(1)).alias("outlets"), F.count_if("ordered").alias("ordered")
    )
    return g.select("outlet_type", "outlets", "ordered", pct("ordered", "outlets").alias("ordered_pct"))


def zero_sale_beats(beat_coverage: DataFrame) -> DataFrame:
    """Distinct non-null (untrimmed) beats and how many sum to net <= 0."""
    per_beat = beat_coverage.filter(F.col("beat").isNotNull()).groupBy("beat").agg(F.sum("net").alias("net"))
    return per_beat.agg(
        F.count(F.lit(1)).alias("beats_total"), F.count_if(F.col("net") <= 0).alias("beats_zero")
    )


def beat_productivity(visits: DataFrame, beats: DataFrame) -> DataFrame:
    """Per beat: visits, productive visits, value and outlets reached, against the outlets mapped to it.

    ``visits`` carry the ``beat`` of their first line. Beats of the master without a visit count 0;
    repeated master rows count once, with the largest number of mapped outlets.
    """
    master = beats.groupBy(strip_space("beat").alias("beat")).agg(F.max("mapped_outlets").alias("mapped_outlets")).where("beat <> ''")
    calls = visits.groupBy("beat").agg(
        F.count(F.lit(1)).alias("tc"), F.count_if("productive").alias("pc"), F.sum("net").alias("net"),
        F.count_distinct("outlet_id").alias("outlets"),
    )
    both = calls.join(master, "beat", "full").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("tc", "pc", "net", "outlets")})
    return both.select(
        "beat", "mapped_outlets", "tc", "pc", F.col("net").cast(MONEY_TYPE).alias("net"), "outlets",
        pct("pc", "tc").alias("conversion"), F.when(F.col("mapped_outlets").isNotNull(), pct("outlets", "mapped_outlets")).alias("visited_pct"),
    )
