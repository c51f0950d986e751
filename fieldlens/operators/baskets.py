"""Sets of products that shops order in the same visit."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.streaming.common import work_dir


def products_bought_together(sku_lines: DataFrame, min_percent: float = 1, min_baskets: int = 10) -> DataFrame:
    """Every set of two or more products that ``min_percent`` of the baskets and ``min_baskets`` of them hold.

    A basket is the distinct named products of one visit, whatever their value. ``support`` is the share of baskets
    in percent; ``lift`` compares it with what the products' own shares would give by chance. Products that are too
    rare can be in no such set, so they leave before baskets are gathered: what is left of a basket, however large it
    was, has at most 100 / ``min_percent`` times as many products as an average basket.
    """
    work_dir(sku_lines.sparkSession)
    bought = sku_lines.where("visit_id is not null and product <> ''").select("visit_id", "product").distinct().checkpoint()
    total = bought.select("visit_id").distinct().count()
    needed = max(min_baskets, math.ceil(total * min_percent / 100))
    singles = bought.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= needed).checkpoint()
    baskets = bought.join(singles, "product").groupBy("visit_id").agg(F.collect_list("product").alias("items")).checkpoint()
    # Half a basket less than needed: the learner rounds its share of the baskets up to a count.
    growth = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / max(baskets.count(), needed))
    found = growth.fit(baskets).freqItemsets.where("size(items) > 1")
    sets = found.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets")).checkpoint()
    by_chance = (
        sets.select("products", F.explode("products").alias("product")).join(singles, "product")
        .groupBy("products").agg(F.product(F.col("n") / total).alias("by_chance"))
    )
    share = F.col("baskets") / total
    return sets.join(by_chance, "products").select(
        "products", F.size("products").alias("size"), "baskets", (share * 100).alias("support"), (share / F.col("by_chance")).alias("lift")
    )
