"""Outlets that seem to stand twice in the outlet master, under nearly equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import WHITESPACE_CLASS, clean_text

MOST_EDITS = 2
PLACE = ["zone", "territory", "digits"]


def _pairs(names: DataFrame, most_edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different names of a place within ``most_edits``, with their ``edits``; each pair once.

    The shorter name is cut into one part more than there may be edits, so one part stays whole: it stands in the
    longer name, moved by no more places than there are edits. Names meet where such a part is equal.
    """
    parts = most_edits + 1
    numbered = F.explode(F.sequence(F.lit(0), F.lit(most_edits)))
    size = F.length("name")

    def cut(df: DataFrame, shift) -> DataFrame:
        """The part ``no`` of names of ``short`` letters, taken ``shift`` places further on."""
        begin, end = F.floor(F.col("no") * F.col("short") / parts), F.floor((F.col("no") + 1) * F.col("short") / parts)
        at = begin + shift
        return df.where((at >= 0) & (end + shift <= size)).withColumn("part", F.substring("name", (at + 1).cast("int"), (end - begin).cast("int")))

    shorter = cut(names.withColumn("short", size).withColumn("no", numbered), F.lit(0))
    longer = names.withColumn("short", F.explode(F.sequence(F.greatest(size - most_edits, F.lit(1)), size)))
    longer = longer.withColumn("no", numbered).withColumn("shift", F.explode(F.sequence(F.lit(-most_edits), F.lit(most_edits))))
    longer = cut(longer, F.col("shift"))

    key = [*PLACE, "short", "no", "part"]
    met = shorter.select(*key, F.col("name").alias("a")).join(longer.select(*key, F.col("name").alias("b")).distinct(), key)
    # Names of equal length meet in both orders.
    met = met.where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))).select(*PLACE, "a", "b").distinct()
    return met.withColumn("edits", F.levenshtein("a", "b", most_edits)).where("edits >= 0")


def similar_outlets(outlets: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """Each outlet that has others of its zone and territory under a name at most ``most_edits`` letters away.

    Case and white space don't count, and names with different numbers in them ("Store 12", "Store 13") are never
    similar. Returns the cleaned ``name``, how many outlets are ``similar``, and the one with the fewest ``edits``
    (``nearest_id``). Equal names are compared once, however many outlets have them.
    """
    name = F.lower(clean_text(F.regexp_replace("outlet_name", f"{WHITESPACE_CLASS}+", " ")))
    known = outlets.where("outlet_id is not null").select("outlet_id", "zone", "territory", name.alias("name")).where("name <> ''")
    known = known.withColumn("digits", F.array_join(F.regexp_extract_all("name", F.lit("[0-9]+"), F.lit(0)), " "))
    # Cutting names multiplies the rows, which the optimizer doesn't foresee: it would broadcast tables too large for that.
    known = known.hint("merge")
    key = [*PLACE, "name"]
    names = known.groupBy(*key).agg(F.count("*").alias("n"), F.min("outlet_id").alias("first_id"))

    pairs = _pairs(names, most_edits)
    both = pairs.select(*PLACE, F.col("a").alias("name"), F.col("b").alias("other"), "edits").union(
        pairs.select(*PLACE, F.col("b"), F.col("a"), "edits")
    )
    others = names.select(*PLACE, F.col("name").alias("other"), F.col("n").alias("other_n"), F.col("first_id").alias("other_id"))
    near = both.join(others, [*PLACE, "other"]).groupBy(*key).agg(
        F.sum("other_n").alias("near"), F.min(F.struct("edits", F.col("other_id").alias("id"))).alias("nearest")
    )

    with_name = known.join(names, key)
    # The outlet with a name's smallest id looks at the next one.
    second = with_name.where("outlet_id <> first_id").groupBy(*key).agg(F.min("outlet_id").alias("second_id"))
    found = with_name.join(second, key, "left").join(near, key, "left")
    twin = F.when(F.col("outlet_id") != F.col("first_id"), F.col("first_id")).otherwise(F.col("second_id"))
    return found.select(
        "outlet_id", "name", (F.col("n") - 1 + F.coalesce("near", F.lit(0))).alias("similar"),
        F.coalesce(twin, "nearest.id").alias("nearest_id"), F.when(twin.isNotNull(), 0).otherwise(F.col("nearest.edits")).alias("edits"),
    ).where("similar > 0")
