"""Category reports: national totals, the category x zone grid, its tail roll-up and white space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, pct
from fieldlens.operators.ranking import global_rank, top_k


def eligible_zones(outlets: DataFrame, scoped_lines: DataFrame) -> DataFrame:
    """Master zones other than ``Unmapped`` whose in-scope lines (by line zone) sum to net > 0.

    Returns the zone with its master outlet count.
    """
    master = outlets.groupBy("zone").agg(F.count(F.lit(1)).alias("master_outlets"))
    positive = scoped_lines.groupBy("zone").agg(F.sum("net").alias("_net")).filter(F.col("_net") > 0)
    return master.filter(F.col("zone") != "Unmapped").join(positive.select("zone"), "zone", "left_semi")


def zone_totals(zones: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Eligible zones ranked by outlet-base size, with product-line value and outlets."""
    g = product_lines.groupBy("zone").agg(
        F.sum("net").alias("_net"), F.count_distinct("outlet_id").alias("_outlets")
    )
    z = zones.join(g, "zone", "left").select(
        "zone",
        "master_outlets",
        F.coalesce("_net", F.lit(0)).cast(MONEY_TYPE).alias("net"),
        F.coalesce("_outlets", F.lit(0)).alias("outlets"),
    )
    return global_rank(z, [F.col("master_outlets").desc(), F.col("zone")]).select("zone", "rank", "net", "outlets")


def category_totals(product_lines: DataFrame) -> DataFrame:
    """Per category: value, outlets, share of all product-line value, rank, and the category count."""
    total = product_lines.select(F.sum("net")).scalar()
    g = product_lines.groupBy("category").agg(
        F.sum("net").cast(MONEY_TYPE).alias("net"), F.count_distinct("outlet_id").alias("outlets")
    )
    n_categories = g.select(F.count(F.lit(1))).scalar()
    ranked = global_rank(g.withColumn("share", pct("net", total)), [F.col("net").desc(), F.col("category")])
    return ranked.select("category", "net", "outlets", "share", "rank", n_categories.alias("categories"))


def _zone_array(zones: DataFrame):
    """All eligible zones as one array value (a scalar subquery bounded by the zone count)."""
    return zones.select(F.sort_array(F.collect_list("zone"))).scalar()


def category_zone_matrix(product_lines: DataFrame, zones: DataFrame) -> DataFrame:
    """Dense category x eligible-zone grid of value, share of the zone's value and outlets.

    The grid is every product-line category paired with the zone list (an
    array from a scalar subquery), then left-joined to the aggregated cells,
    so no fact rows are crossed.
    """
    cells = product_lines.groupBy("category", "zone").agg(
        F.sum("net").alias("_net"), F.count_distinct("outlet_id").alias("_outlets")
    )
    zone_net = product_lines.groupBy("zone").agg(F.sum("net").alias("_zone_net"))
    grid = product_lines.select("category").distinct().select("category", F.explode(_zone_array(zones)).alias("zone"))
    m = grid.join(cells, ["category", "zone"], "left").join(zone_net, "zone", "left")
    return m.select(
        "category",
        "zone",
        F.coalesce("_net", F.lit(0)).cast(MONEY_TYPE).alias("net"),
        pct(F.coalesce("_net", F.lit(0)), "_zone_net").alias("share"),
        F.coalesce("_outlets", F.lit(0)).alias("outlets"),
    )


def category_tail_rollup(
    matrix: DataFrame, totals: DataFrame, product_lines: DataFrame, zones: DataFrame, top_n: int = 18
) -> DataFrame:
    """The grid with the top ``top_n`` categories kept and the rest folded into one labelled row.

    Distinct outlets do not add up, so the fold's outlet counts go back to the
    product lines of the folded categories.
    """
    ranks = totals.select("category", "rank", F.col("net").alias("cat_net"), F.col("outlets").alias("cat_outlets"))
    kept = matrix.join(ranks.filter(F.col("rank") <= top_n), "category").select(
        F.col("category").alias("label"), "zone", "net", "share", "outlets", "cat_net", "cat_outlets"
    )
    folded_cats = ranks.filter(F.col("rank") > top_n).select("category")
    k = folded_cats.select(F.count(F.lit(1))).scalar()
    label = F.concat(F.lit("All other categories ("), k.cast("string"), F.lit(")"))
    folded_lines = product_lines.join(folded_cats, "category", "left_semi")
    fold_cells = matrix.join(folded_cats, "category", "left_semi").groupBy("zone").agg(
        F.sum("net").alias("_net"), F.sum("share").alias("_share")
    )
    fold_outlets = folded_lines.groupBy("zone").agg(F.count_distinct("outlet_id").alias("_outlets"))
    fold_totals = folded_lines.agg(F.sum("net").alias("_cat_net"), F.count_distinct("outlet_id").alias("_cat_outlets"))
    cat_net = fold_totals.select(F.coalesce("_cat_net", F.lit(0)).cast(MONEY_TYPE)).scalar()
    cat_outlets = fold_totals.select("_cat_outlets").scalar()
    fold = fold_cells.join(fold_outlets, "zone", "left").select(
        label.alias("label"),
        "zone",
        F.col("_net").cast(MONEY_TYPE).alias("net"),
        F.bround(F.col("_share"), 1).alias("share"),
        F.coalesce("_outlets", F.lit(0)).alias("outlets"),
        cat_net.alias("cat_net"),
        cat_outlets.alias("cat_outlets"),
    )
    return kept.unionByName(fold.filter(k > 0))


def white_space(
    matrix: DataFrame,
    totals: DataFrame,
    product_lines: DataFrame,
    top_n: int = 18,
    zone_min_pct: float = 3.0,
    national_min_pct: float = 1.5,
    gap_min: float = 1.5,
    k: int = 24,
) -> DataFrame:
    """Under-indexed cells: categories selling nationally but thin in a zone with real volume.

    ``upside`` is the zone's product-line value times the share gap.
    """
    total = product_lines.select(F.sum("net")).scalar()
    zone_net = product_lines.groupBy("zone").agg(F.sum("net").alias("_zone_net"))
    national = totals.filter(F.col("rank") <= top_n).select(
        "category", (F.col("net").cast("double") / total.cast("double") * 100).alias("_national")
    )
    cells = (
        matrix.join(national, "category")
        .join(zone_net, "zone", "left")
        .withColumn("_zone_net", F.coalesce("_zone_net", F.lit(0)))
        .withColumn("_gap", F.col("_national") - F.col("share"))
        .filter(
            (F.col("_zone_net").cast("double") / total.cast("double") * 100 >= zone_min_pct)
            & (F.col("_national") >= national_min_pct)
            & (F.col("_gap") > gap_min)
        )
        .select(
            "category",
            "zone",
            F.col("share").alias("zone_share"),
            F.bround("_national", 1).alias("national_share"),
            F.bround("_gap", 1).alias("gap"),
            "net",
            F.bround(F.col("_zone_net").cast("double") * F.col("_gap") / 100, 0).alias("upside"),
            "outlets",
        )
    )
    t = top_k(cells, [F.col("upside").desc(), F.col("category"), F.col("zone")], k)
    return t.select("rank", "category", "zone", "zone_share", "national_share", "gap", "net", "upside", "outlets")


def category_by_outlet_type(
    product_lines: DataFrame, totals: DataFrame, type_coverage: DataFrame, n_categories: int = 8, n_types: int = 7
) -> DataFrame:
    """Value of the top categories across the most common master outlet types.

    Both sides are capped (8 and 7 by default), so the pair grid is bounded.
    """
    cats = totals.filter(F.col("rank") <= n_categories).select("category")
    types = top_k(type_coverage, [F.col("outlets").desc(), F.col("outlet_type")], n_types).select("outlet_type")
    type_array = types.select(F.sort_array(F.collect_list("outlet_type"))).scalar()
    grid = cats.select("category", F.explode(type_array).alias("outlet_type"))
    net = (
        product_lines.join(F.broadcast(cats), "category", "left_semi")
        .groupBy("category", "outlet_type")
        .agg(F.sum("net").alias("_net"))
    )
    return grid.join(net, ["category", "outlet_type"], "left").select(
        "category", "outlet_type", F.coalesce("_net", F.lit(0)).cast(MONEY_TYPE).alias("net")
    )
