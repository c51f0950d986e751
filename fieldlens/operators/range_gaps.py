"""Products that an outlet lacks although outlets like it buy them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import pct

PEERS = ("zone", "outlet_type")


def outlet_range_gaps(product_lines: DataFrame, outlets: DataFrame, most: int = 5) -> DataFrame:
    """Per buying outlet: up to ``most`` products that it doesn't buy and most of its peers do.

    Peers share zone and outlet type in the outlet master. Each peer group ranks its products once.
    An outlet that buys k products finds its gaps among the first k + ``most`` places, so it is never
    paired with the whole catalogue.
    """
    base = outlets.where("outlet_id is not null").select("outlet_id", *PEERS)
    bought = product_lines.where("outlet_id is not null").groupBy("outlet_id", "product").agg(F.sum("net").alias("net")).where("net > 0")
    bought = bought.join(base, "outlet_id")

    sold = bought.groupBy(*PEERS, "product").agg(F.count(F.lit(1)).alias("buyers"), F.sum("net").cast("double").alias("_net"))
    ranked = sold.withColumn("place", F.row_number().over(Window.partitionBy(*PEERS).orderBy(F.desc("buyers"), "product")))

    own = bought.join(ranked.select(*PEERS, "product", "place"), [*PEERS, "product"]).groupBy("outlet_id", *PEERS).agg(F.collect_list("place").alias("_own"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("_own") + most), "_own"), 1, most)
    gaps = own.select("outlet_id", *PEERS, F.posexplode(free).alias("_at", "place"))
    peers = own.groupBy(*PEERS).agg(F.count(F.lit(1)).alias("peers"))
    return gaps.join(ranked, [*PEERS, "place"]).join(peers, [*PEERS]).select(
        "outlet_id", (F.col("_at") + 1).alias("rank"), "product", "peers", "buyers", pct("buyers", "peers").alias("buyer_pct"),
        (F.col("_net") / F.col("buyers")).alias("typical_net"),
    )
