"""Streaming outlet churn: per-shop activity kept current as visit-line rows arrive.

1. Exact repeats are merged by a stateful aggregation keyed on every raw cell
   but the lineage, keeping the smallest file order (so the first copy in file
   order wins whatever the arrival order).
2. Each micro-batch upserts those rows into a change log, then sums up the
   current de-duplicated lines per shop and upserts the shops it touched into
   the shop log.
3. Readers score the shops against the latest valid date over all shops, so
   segments move as the as-of date moves.

Every write replaces only the batch's own folder, so replays are idempotent.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, LongType, StringType, StructField, StructType,
)

from fieldlens.operators.rfm import score_shops, shop_activity
from fieldlens.sources.ingest import clean_sku_lines, file_order
from fieldlens.sources.tables import RAW_COLUMNS
from fieldlens.streaming.common import ChangeLog, checkpoint_path, file_stream, prefer_rocksdb_state, run_to_end
from fieldlens.functions.columns import clean_text

DATA_COLUMNS = [c for c in RAW_COLUMNS["sku_lines"] if c not in ("src_file", "src_row")]

SHOP_SCHEMA = StructType([
    StructField("shop", StringType()), StructField("first_date", DateType()), StructField("last_date", DateType()),
    StructField("visits", LongType()), StructField("net", DecimalType(18, 2)), StructField("units", DoubleType()),
    StructField("skus", LongType()), StructField("rep", StringType()), StructField("distributor", StringType()),
    StructField("beat", StringType()),
])


def raw_sku_line_schema() -> StructType:
    return StructType([
        StructField(c, LongType() if c in ("src_row", "visit_id") else StringType()) for c in RAW_COLUMNS["sku_lines"]
    ])


def _logs(spark: SparkSession, out_dir: str, schema: StructType) -> tuple[ChangeLog, ChangeLog]:
    dedup_schema = StructType([f for f in schema.fields if f.name in DATA_COLUMNS] + [
        StructField("src_file", StringType()), StructField("src_row", LongType())
    ])
    return (
        ChangeLog(spark, posixpath.join(out_dir, "lines"), dedup_schema),
        ChangeLog(spark, posixpath.join(out_dir, "shops"), SHOP_SCHEMA),
    )


def _flat_activity(lines: DataFrame) -> DataFrame:
    a = shop_activity(lines)
    return a.select(
        *[c for c in SHOP_SCHEMA.fieldNames() if c not in ("rep", "distributor", "beat")],
        F.col("_last.rep").alias("rep"), F.col("_last.distributor").alias("distributor"), F.col("_last.beat").alias("beat"),
    )


def touched_shops(lines: DataFrame, touched: DataFrame) -> DataFrame:
    """The activity of the shops in ``touched``.

    Lines are summed up before shops are picked, as the lines of one shop may be too many for a task.
    """
    return _flat_activity(lines).join(touched, "shop", "left_semi")


def start_rfm_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_glob: str = "*.parquet",
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    prefer_rocksdb_state(spark)
    schema = schema or raw_sku_line_schema()
    lines_log, shops_log = _logs(spark, out_dir, schema)
    raw = file_stream(spark, source_dir, schema, file_glob, max_files_per_trigger)
    firsts = raw.groupBy(*DATA_COLUMNS).agg(F.min(file_order()).alias("_o")).select(
        *DATA_COLUMNS, F.col("_o.f").alias("src_file"), F.col("_o.r").alias("src_row")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        lines_log.write(batch, batch_id)
        changed = lines_log.batch(batch_id)
        touched = changed.select(clean_text("shop").alias("shop")).distinct()
        current = lines_log.latest(DATA_COLUMNS, upto=batch_id)
        # Clean the current rows as in batch; they are unique already.
        cleaned = clean_sku_lines(current)
        shops_log.write(touched_shops(cleaned, touched), batch_id)
        lines_log.compact_at_times(DATA_COLUMNS, batch_id)
        shops_log.compact_at_times(["shop"], batch_id)

    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_path(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_outlet_rfm(spark: SparkSession, out_dir: str, active: int = 30, risk: int = 60, schema=None) -> DataFrame:
    """Shops scored against the latest valid date seen so far."""
    _, shops_log = _logs(spark, out_dir, schema or raw_sku_line_schema())
    shops = shops_log.latest(["shop"])
    as_of = shops.select(F.max("last_date")).scalar()
    packed = shops.select(
        *[c for c in SHOP_SCHEMA.fieldNames() if c not in ("rep", "distributor", "beat")],
        F.struct("rep", "distributor", "beat").alias("_last"),
    )
    return score_shops(packed, as_of, active, risk)


def run_rfm_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet", **kw) -> None:
    run_to_end(start_rfm_stream(spark, source_dir, out_dir, file_glob, available_now=True, **kw))
