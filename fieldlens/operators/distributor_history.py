"""The distributor behind each visit, as it was on the day of the visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.columns import strip_space
from fieldlens.sources.ingest import file_order


def distributor_at_visit(visits: DataFrame, sku_lines: DataFrame, beats: DataFrame) -> DataFrame:
    """Give every visit the distributor that served its beat on that day.

    ``visits`` carry the ``beat`` of their first line. The distributor is that of the beat's latest visit line
    up to the visit's date (``source`` is "lines"), else the beat's in the beat master ("master"; of several the
    smallest), else "Unmapped" ("none"). Later lines never change a visit.

    The latest line is looked up per beat and day, not per visit: a beat has one row for each day on which it
    has visits or lines, however many there are, and the last distributor is carried from day to day.
    """
    lines = sku_lines.where("date is not null and beat <> '' and distributor <> 'Unmapped'")
    served = lines.groupBy("beat", "date").agg(F.max_by("distributor", file_order()).alias("distributor"))
    visited = visits.where("visit_date is not null and beat <> ''").select("beat", F.col("visit_date").alias("date")).distinct()
    days = served.unionByName(visited, allowMissingColumns=True).groupBy("beat", "date").agg(F.max("distributor").alias("distributor"))
    so_far = Window.partitionBy("beat").orderBy("date")
    by_day = days.select(
        "beat", F.col("date").alias("visit_date"), F.last("distributor", ignorenulls=True).over(so_far).alias("by_line")
    ).where("by_line is not null")

    known = beats.select(strip_space("beat").alias("beat"), strip_space("distributor").alias("distributor"))
    master = known.where("beat <> '' and distributor <> ''").groupBy("beat").agg(F.min("distributor").alias("by_master"))

    found = visits.join(by_day, ["beat", "visit_date"], "left").join(master, "beat", "left")
    return found.select(
        "order_no", "visit_date", "beat",
        F.coalesce("by_line", "by_master", F.lit("Unmapped")).alias("distributor"),
        F.when(F.col("by_line").isNotNull(), "lines").when(F.col("by_master").isNotNull(), "master").otherwise("none").alias("source"),
        "net",
    )
