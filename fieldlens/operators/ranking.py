"""Ranks and top-k lists that hold at any table size.

``global_rank`` numbers rows in a total order without moving every row to one
task (which a window with no partition would do): rows are range-partitioned
on the sort key and stored, each range numbers its own rows, and the rows
before a range (one number per range) give its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.streaming.common import work_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", as_int: bool = True) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order``.

    ``order`` must end in a unique key so that the rank is deterministic.
    Spark samples the bounds of a range shuffle anew each time it runs, so the
    ranges are checkpointed: counts and rows come from the same ranges.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = ranges.join(F.broadcast(offsets), "_range").withColumn(name, position.cast("int") if as_int else position)
    return ranked.drop("_range", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of at most
    ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def spine(spark, values: list, schema: str) -> DataFrame:
    """A small fixed dimension (months, segments) to left-join results onto."""
    return spark.createDataFrame([(v,) for v in values], schema)
