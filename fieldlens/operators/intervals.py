"""How long nothing happened: days without a visit, and days until a shop orders again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rep_absence_streaks(visits: DataFrame) -> DataFrame:
    """The longest run of days without a visit, per rep (``beat`` null) and per beat that the rep works.

    ``visits`` carry the ``beat`` of their first line; those without a date or a rep are ignored. Runs begin after
    the first visit and end at the latest visit date of all reps. ``gap_start`` is the first day of the (earliest)
    longest run, ``absent_now`` the days since the last visit. Visits are reduced to days before they are sorted.
    """
    known = visits.where("visit_date is not null and rep <> ''")
    beat = F.explode(F.when(F.col("beat") != "", F.array(F.lit(None), "beat")).otherwise(F.array(F.lit(None).cast("string"))))
    days = known.select("rep", beat.alias("beat"), F.col("visit_date").alias("day")).distinct()
    as_of = known.select(F.max("visit_date")).scalar()
    following = F.lead("day").over(Window.partitionBy("rep", "beat").orderBy("day"))
    missing = F.coalesce(F.datediff(following, "day") - 1, F.datediff(as_of, "day"))
    longest = days.withColumn("missing", missing).groupBy("rep", "beat").agg(
        F.count("*").alias("visit_days"), F.min(F.struct((-F.col("missing")).alias("gap"), "day")).alias("longest"), F.max("day").alias("last_day")
    )
    gap = -F.col("longest.gap")
    return longest.select(
        "rep", "beat", "visit_days", gap.alias("longest_gap"), F.when(gap > 0, F.date_add("longest.day", 1)).alias("gap_start"),
        F.datediff(as_of, "last_day").alias("absent_now"),
    )


def reorder_survival(sku_lines: DataFrame) -> DataFrame:
    """How long shops take to order again, with those that haven't yet (Kaplan and Meier's estimate).

    Each day on which a shop has a line starts a wait, which ends with the shop's next such day or is cut off at the
    latest day of all. One row per length in ``days``: waits ``at_risk`` (that long or longer), ``reordered`` and
    ``cut_off`` then, and the estimated share still ``waiting`` afterwards.
    """
    known = sku_lines.where("date is not null and shop <> ''").select("shop", F.col("date").alias("day")).distinct()
    as_of = known.select(F.max("day")).scalar()
    following = F.lead("day").over(Window.partitionBy("shop").orderBy("day"))
    waits = known.select(F.datediff(F.coalesce(following, as_of), "day").alias("days"), following.isNotNull().alias("again")).where("days > 0")
    lengths = waits.groupBy("days").agg(F.count_if("again").alias("reordered"), F.count_if(~F.col("again")).alias("cut_off"))
    # There are no more lengths than days between the first line and the last.
    later, earlier = Window.orderBy(F.desc("days")), Window.orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum(F.col("reordered") + F.col("cut_off")).over(later))
    left = F.product(1 - F.col("reordered") / F.col("at_risk")).over(earlier)
    return at_risk.select("days", "at_risk", "reordered", "cut_off", left.alias("waiting"))
