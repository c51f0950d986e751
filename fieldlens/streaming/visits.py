"""Streaming visit table and monthly trend.

Order-dump files arriving in a folder are cleaned and scoped as in batch, and
the visit aggregation (first line by file order, summed value, line count) runs
as a stateful streaming aggregation in update mode: each micro-batch emits the
new values of the visits it touched. ``foreachBatch`` then

* upserts them by order number into the visit change log (``visits/``), and
* records the change of each month's calls, productive calls and value
  (``trend_deltas/``): new values minus the values the same visits had before
  this batch, looked up in earlier batches of the log.

Both writes replace only the batch's own folder, so a replayed batch rewrites
identical rows: no row is lost or counted twice across restarts. The state
store keeps the file-order minimum of each visit, so late rows from an earlier
file still win their visit's attributes.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType,
)

from fieldlens.operators.trend import trend_from_totals, visit_totals
from fieldlens.operators.visits import build_visits
from fieldlens.sources.ingest import DEFAULT_PERIODS, clean_order_lines, scope_periods
from fieldlens.sources.tables import RAW_COLUMNS
from fieldlens.streaming.common import (
    ChangeLog, checkpoint_path, file_stream, prefer_rocksdb_state, run_to_end,
)

VISIT_SCHEMA = StructType([
    StructField("order_no", LongType()), StructField("period", DateType()), StructField("visit_date", DateType()),
    StructField("zone", StringType()), StructField("region", StringType()), StructField("outlet_id", StringType()),
    StructField("outlet_type", StringType()), StructField("rep", StringType()), StructField("rep_level", StringType()),
    StructField("net", DecimalType(18, 2)), StructField("lines", LongType()), StructField("productive", BooleanType()),
    StructField("reason_category", StringType()), StructField("reason", StringType()),
])
DELTA_SCHEMA = StructType([
    StructField("period", DateType()), StructField("tc", LongType()), StructField("pc", LongType()),
    StructField("net", DecimalType(28, 2)),
])


def raw_order_line_schema(spark: SparkSession, sample_file: str | None = None) -> StructType:
    """Schema of raw order-dump files: taken from one file when given, else all text columns."""
    if sample_file:
        return spark.read.parquet(sample_file).schema
    types = {"src_row": LongType(), "order_no": LongType()}
    return StructType([StructField(c, types.get(c, StringType())) for c in RAW_COLUMNS["order_lines"]])


def _signed_totals(visits: DataFrame, sign: int) -> DataFrame:
    t = visit_totals(visits)
    return t.select("period", (F.col("tc") * sign).alias("tc"), (F.col("pc") * sign).alias("pc"),
                    (F.col("net") * sign).cast("decimal(28,2)").alias("net"))


def visits_logs(spark: SparkSession, out_dir: str) -> tuple[ChangeLog, ChangeLog]:
    return (
        ChangeLog(spark, posixpath.join(out_dir, "visits"), VISIT_SCHEMA),
        ChangeLog(spark, posixpath.join(out_dir, "trend_deltas"), DELTA_SCHEMA),
    )


def start_visits_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    schema: StructType | None = None,
    periods=DEFAULT_PERIODS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the visit stream over order-dump files in ``source_dir``; returns the query."""
    prefer_rocksdb_state(spark)
    visits_log, deltas_log = visits_logs(spark, out_dir)
    raw = file_stream(spark, source_dir, schema or raw_order_line_schema(spark), file_glob, max_files_per_trigger)
    visits = build_visits(scope_periods(clean_order_lines(raw), periods), whole=True)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        visits_log.write(batch, batch_id)
        changed = visits_log.batch(batch_id)
        before = visits_log.latest(["order_no"], upto=batch_id - 1).join(
            changed.select("order_no"), "order_no", "left_semi"
        )
        delta = (
            _signed_totals(changed, 1)
            .unionByName(_signed_totals(before, -1))
            .groupBy("period")
            .agg(F.sum("tc").alias("tc"), F.sum("pc").alias("pc"), F.sum("net").cast("decimal(28,2)").alias("net"))
        )
        deltas_log.write(delta, batch_id)
        visits_log.compact_at_times(["order_no"], batch_id)

    writer = (
        visits.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visit table as of the last completed batch."""
    visits_log, _ = visits_logs(spark, out_dir)
    return visits_log.latest(["order_no"]).select(*VISIT_SCHEMA.fieldNames())


def current_trend(spark: SparkSession, out_dir: str, productivity: DataFrame, periods=DEFAULT_PERIODS) -> DataFrame:
    """The monthly trend from the summed per-batch deltas and the productivity rows."""
    _, deltas_log = visits_logs(spark, out_dir)
    totals = deltas_log.read().groupBy("period").agg(
        F.sum("tc").alias("tc"), F.sum("pc").alias("pc"), F.sum("net").alias("net")
    )
    return trend_from_totals(totals, productivity, periods)


def run_visits_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet", **kw) -> None:
    """Process every file available now, then stop (a restart resumes from the checkpoint)."""
    run_to_end(start_visits_stream(spark, source_dir, out_dir, file_glob, available_now=True, **kw))
