"""Streaming watch over reps and outlets that have had no visit for days.

Order lines are gathered into visits by a stateful aggregation, whose changes go
to a change log of visits. After each batch the alerts that follow from the
visits so far are compared with those that followed before the batch; alerts
raised, corrected or withdrawn go to a change log of alerts. Both states come
from the logs alone, so a batch that is replayed after a restart writes the same
rows. Today is the latest visit date seen, so an alert needs no row of its own
rep or outlet: any visit that moves the date on raises it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from fieldlens.operators.visits import build_visits
from fieldlens.sources.ingest import DEFAULT_PERIODS, clean_order_lines, scope_periods
from fieldlens.streaming.common import ChangeLog, checkpoint_path, file_stream, prefer_rocksdb_state, run_to_end
from fieldlens.streaming.visits import raw_order_line_schema

VISIT_DAY_SCHEMA = StructType([
    StructField("order_no", LongType()), StructField("visit_date", DateType()), StructField("rep", StringType()),
    StructField("outlet_id", StringType()),
])
ALERT_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("name", StringType()), StructField("last_visit", DateType()),
    StructField("alert_on", DateType()), StructField("back_on", DateType()), StructField("withdrawn", BooleanType()),
])
ALERT_KEYS = ["kind", "name", "last_visit"]


def idle_alerts(visits: DataFrame, rep_days: int = 3, outlet_days: int = 30) -> DataFrame:
    """One row per time that a rep or an outlet had no visit for its number of days, up to the latest visit date.

    ``alert_on`` is the day on which the limit was reached, ``back_on`` the first visit after it, if there is one.
    Visits without a date, empty rep names and missing outlet ids are ignored.
    """
    dated = visits.where("visit_date is not null")
    today = dated.select(F.max("visit_date")).scalar()
    watched = F.array(
        F.struct(F.lit("rep").alias("kind"), F.nullif("rep", F.lit("")).alias("name"), F.lit(rep_days).alias("days")),
        F.struct(F.lit("outlet").alias("kind"), F.col("outlet_id").alias("name"), F.lit(outlet_days).alias("days")),
    )
    days = dated.select(F.inline(watched), F.col("visit_date").alias("last_visit")).where("name is not null").distinct()
    following = F.lead("last_visit").over(Window.partitionBy("kind", "name").orderBy("last_visit"))
    waits = days.select("kind", "name", "last_visit", F.date_add("last_visit", F.col("days")).alias("alert_on"), following.alias("back_on"))
    return waits.where((F.col("alert_on") <= today) & (F.col("back_on").isNull() | (F.col("back_on") > F.col("alert_on"))))


def idle_logs(spark: SparkSession, out_dir: str) -> tuple[ChangeLog, ChangeLog]:
    return (
        ChangeLog(spark, posixpath.join(out_dir, "visit_days"), VISIT_DAY_SCHEMA),
        ChangeLog(spark, posixpath.join(out_dir, "alerts"), ALERT_SCHEMA),
    )


def start_idle_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    schema: StructType | None = None,
    periods=DEFAULT_PERIODS,
    rep_days: int = 3,
    outlet_days: int = 30,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the watch over order-dump files in ``source_dir``; returns the query."""
    prefer_rocksdb_state(spark)
    visits_log, alerts_log = idle_logs(spark, out_dir)
    raw = file_stream(spark, source_dir, schema or raw_order_line_schema(spark), file_glob, max_files_per_trigger)
    visits = build_visits(scope_periods(clean_order_lines(raw), periods)).select(*VISIT_DAY_SCHEMA.fieldNames())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        visits_log.write(batch, batch_id)
        before, now = (
            idle_alerts(visits_log.latest(["order_no"], upto=upto), rep_days, outlet_days) for upto in (batch_id - 1, batch_id)
        )
        withdrawn = before.join(now, ALERT_KEYS, "left_anti").withColumn("withdrawn", F.lit(True))
        alerts_log.write(now.exceptAll(before).withColumn("withdrawn", F.lit(False)).unionByName(withdrawn), batch_id)
        visits_log.compact_at_times(["order_no"], batch_id)
        alerts_log.compact_at_times(ALERT_KEYS, batch_id)

    writer = visits.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint_path(out_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that stand as of the last completed batch."""
    _, alerts_log = idle_logs(spark, out_dir)
    return alerts_log.latest(ALERT_KEYS).where("not withdrawn").drop("withdrawn")


def run_idle_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet", **kw) -> None:
    """Process every file available now, then stop (a restart resumes from the checkpoint)."""
    run_to_end(start_idle_stream(spark, source_dir, out_dir, file_glob, available_now=True, **kw))
