"""Links between names and ids that different exports use for the same shops and people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, WHITESPACE_CLASS, clean_text


def plain_name(c: Column | str) -> Column:
    """A name for comparison: trimmed, in lower case, each run of white space as one space."""
    return F.regexp_replace(F.lower(clean_text(c)), f"{WHITESPACE_CLASS}+", " ")


def match_shops_to_outlets(sku_lines: DataFrame, outlets: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per shop name and beat of the visit-line export: the one outlet of that name seen on that beat.

    ``same_name`` counts outlets of the name and ``on_beat`` those with an order line on the beat;
    ``outlet_id`` is null unless exactly one is. Empty names and beats match nothing.
    """
    shops = sku_lines.groupBy(plain_name("shop").alias("shop"), "beat").agg(F.sum("net").cast(MONEY_TYPE).alias("net"))
    named = outlets.where("outlet_id is not null").select("outlet_id", plain_name("outlet_name").alias("shop")).where("shop <> ''")
    same_name = named.groupBy("shop").agg(F.count(F.lit(1)).alias("same_name"))
    seen = order_lines.where("outlet_id is not null and beat <> ''").select("outlet_id", "beat").distinct()
    on_beat = named.join(seen, "outlet_id").groupBy("shop", "beat").agg(F.count(F.lit(1)).alias("on_beat"), F.min("outlet_id").alias("_id"))
    return shops.join(same_name, "shop", "left").join(on_beat, ["shop", "beat"], "left").select(
        "shop", "beat", "net",
        F.coalesce("same_name", F.lit(0)).alias("same_name"), F.coalesce("on_beat", F.lit(0)).alias("on_beat"),
        F.when(F.col("on_beat") == 1, F.col("_id")).alias("outlet_id"),
    )


def rep_export_coverage(staff: DataFrame, visits: DataFrame, productivity: DataFrame, upc: DataFrame, sku_lines: DataFrame) -> DataFrame:
    """Per rep name: which of the five exports know it, and the visits and value booked under it."""
    sources = {"in_roster": staff, "in_visits": visits, "in_productivity": productivity, "in_upc": upc, "in_lines": sku_lines}
    rows = None
    for name, df in sources.items():
        net = F.col("net") if name == "in_visits" else F.lit(None)
        part = df.where("rep <> ''").select("rep", F.lit(name).alias("source"), net.cast(MONEY_TYPE).alias("net"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("rep").agg(
        *(F.bool_or(F.col("source") == name).alias(name) for name in sources),
        F.count_if(F.col("source") == "in_visits").alias("tc"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY_TYPE).alias("net"),
    )
