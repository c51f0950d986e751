"""Streaming export-overlap watch: order numbers that show up in more than one export file.

A stateful aggregation keeps, per order number (the null number included, so
that every file of the table is known), the set of files holding it and its
row count; the set is bounded by the number of export files. Each micro-batch
upserts the changed numbers into a change log and warns about numbers that
just crossed into a second file.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fieldlens.streaming.common import ChangeLog, checkpoint_path, file_stream, prefer_rocksdb_state, run_to_end
from fieldlens.streaming.visits import raw_order_line_schema

log = logging.getLogger(__name__)

OVERLAP_SCHEMA = StructType([
    StructField("order_no", LongType()), StructField("file_set", ArrayType(StringType())), StructField("rows", LongType()),
])


def overlap_log(spark: SparkSession, out_dir: str) -> ChangeLog:
    return ChangeLog(spark, posixpath.join(out_dir, "order_files"), OVERLAP_SCHEMA)


def start_overlap_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    sample: int = 10,
):
    prefer_rocksdb_state(spark)
    files_log = overlap_log(spark, out_dir)
    raw = file_stream(spark, source_dir, schema or raw_order_line_schema(spark), file_glob, max_files_per_trigger)
    per_order = raw.groupBy(F.col("order_no").cast("bigint").alias("order_no")).agg(
        F.collect_set("src_file").alias("file_set"), F.count(F.lit(1)).alias("rows")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        files_log.write(batch, batch_id)
        changed = files_log.batch(batch_id)
        before = files_log.latest(["order_no"], upto=batch_id - 1).select(
            "order_no", F.size("file_set").alias("_before")
        )
        fresh = (
            changed.filter(F.col("order_no").isNotNull() & (F.size("file_set") > 1))
            .join(before, "order_no", "left")
            .filter(F.coalesce(F.col("_before"), F.lit(0)) <= 1)
        )
        examples = [r["order_no"] for r in fresh.select("order_no").limit(sample).collect()]
        if examples:
            log.warning("order numbers now in more than one export file (batch %s), e.g. %s", batch_id, examples)
        files_log.compact_at_times(["order_no"], batch_id)

    writer = (
        per_order.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_overlap(spark: SparkSession, out_dir: str) -> DataFrame:
    """Order numbers in two or more files, with file count, presence in every file, and rows."""
    latest = overlap_log(spark, out_dir).latest(["order_no"])
    all_files = latest.select(F.explode("file_set").alias("f")).select(F.count_distinct("f")).scalar()
    return (
        latest.filter(F.col("order_no").isNotNull())
        .select("order_no", F.size("file_set").cast("bigint").alias("files"), "rows")
        .filter(F.col("files") > 1)
        .select("order_no", "files", (F.col("files") == all_files).alias("in_all_files"), "rows")
    )


def run_overlap_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet", **kw) -> None:
    run_to_end(start_overlap_stream(spark, source_dir, out_dir, file_glob, available_now=True, **kw))
