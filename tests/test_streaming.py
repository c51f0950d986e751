"""Streams over export files arriving in several batches, with a restart, equal the batch reports."""

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.types import StructType

from fieldlens.operators.visits import build_visits, export_overlap
from fieldlens.plans import reports
from fieldlens.plans.exports import Exports
from fieldlens.streaming import common
from fieldlens.streaming import idle as sidle
from fieldlens.streaming import overlap as soverlap
from fieldlens.streaming import rfm as srfm
from fieldlens.streaming import visits as svisits
from fieldlens.streaming.common import ChangeLog
from tests.oracle import data_dir


def _split_exports(spark, kind, folder):
    """Write one export as a first and a second arrival of several files each (shuffled order)."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{kind}.parquet"))
    first, second = src.randomSplit([0.6, 0.4], seed=11)
    return src.schema, first, second


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_visits_and_trend_streams_survive_restart(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    schema, first, second = _split_exports(spark, "order_lines", source)
    first.repartition(3).write.parquet(source)
    svisits.run_visits_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    # More files arrive; the restarted query resumes from its checkpoint.
    second.repartition(2).write.mode("append").parquet(source)
    svisits.run_visits_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    # A run with nothing new changes nothing.
    svisits.run_visits_stream(spark, source, out, "*.parquet", schema=schema)
    root = data_dir("sf0.001")
    assert _rows(svisits.current_visits(spark, out)) == _rows(reports.build_visits(spark, root))
    e = Exports(spark, root)
    streamed = svisits.current_trend(spark, out, e.scoped_productivity, e.periods)
    assert _rows(streamed) == _rows(reports.monthly_trend(spark, root))


def test_overlap_stream_matches_batch(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    schema, first, second = _split_exports(spark, "order_lines", source)
    second.repartition(2).write.parquet(source)
    soverlap.run_overlap_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    first.repartition(2).write.mode("append").parquet(source)
    soverlap.run_overlap_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    want = export_overlap(Exports(spark, data_dir("sf0.001")).order_lines)
    assert _rows(soverlap.current_overlap(spark, out)) == _rows(want)


def test_churn_stream_keeps_first_copy_by_file_order(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    out = os.path.join(scratch_dir, "out")
    schema, first, second = _split_exports(spark, "sku_lines", source)
    # Later rows arrive first.
    second.repartition(2).write.parquet(source)
    srfm.run_rfm_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    first.repartition(2).write.mode("append").parquet(source)
    srfm.run_rfm_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    got = srfm.current_outlet_rfm(spark, out, schema=schema)
    assert _rows(got) == _rows(reports.outlet_rfm(spark, data_dir("sf0.001")))


def test_idle_alerts_are_raised_corrected_and_withdrawn(spark, scratch_dir):
    """Made-up visits that arrive one file at a time, with a restart before each."""
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines.parquet")).schema

    def arrive(order_no, day, rep):
        known = {"src_file": "a.xlsx", "src_row": order_no, "order_no": order_no, "order_date": datetime(2026, 5, day),
                 "period": "May", "user_name": rep, "outlet_erp_id": "1"}
        spark.createDataFrame([tuple(known.get(c) for c in schema.names)], schema).coalesce(1).write.mode("append").parquet(source)
        sidle.run_idle_stream(spark, source, out, "*.parquet", schema=schema)
        return [(r.name, r.last_visit.day, r.alert_on.day, r.back_on and r.back_on.day) for r in sidle.current_alerts(spark, out).orderBy("name", "last_visit").collect()]

    assert arrive(1, 1, "Ana") == []
    assert arrive(2, 3, "Ben") == []
    # Another rep's visit moves the date on to Ana's limit.
    assert arrive(3, 4, "Ben") == [("Ana", 1, 4, None)]
    assert arrive(4, 9, "Ana") == [("Ana", 1, 4, 9), ("Ben", 4, 7, None)]
    # Late rows bring the return forward, then show that there was no absence.
    assert arrive(5, 6, "Ana") == [("Ana", 1, 4, 6), ("Ben", 4, 7, None)]
    assert arrive(6, 3, "Ana") == [("Ben", 4, 7, None)]


def test_idle_stream_equals_one_batch(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    schema, first, second = _split_exports(spark, "order_lines", source)
    second.repartition(2).write.parquet(source)
    sidle.run_idle_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    first.repartition(2).write.mode("append").parquet(source)
    sidle.run_idle_stream(spark, source, out, "*.parquet", schema=schema, max_files_per_trigger=1)
    want = sidle.idle_alerts(reports.build_visits(spark, data_dir("sf0.001")))
    assert sorted(map(str, sidle.current_alerts(spark, out).collect())) == sorted(map(str, want.collect()))


def test_streams_read_tables_of_many_files(spark, scratch_dir):
    source = data_dir("sf0.001")
    for kind in ("order_lines", "sku_lines", "productivity"):
        spark.read.parquet(f"{source}/{kind}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{kind}.parquet")
    for stream in (reports.stream_visits, reports.stream_outlet_rfm, reports.stream_export_overlap, reports.stream_monthly_trend):
        one, many = (sorted(map(str, stream(spark, root).collect())) for root in (source, scratch_dir))
        assert one == many and one


def test_compaction_changes_no_row(spark, scratch_dir):
    """Made-up versions of keyed rows, read with and without snapshots."""
    logs = [ChangeLog(spark, os.path.join(scratch_dir, name), StructType.fromDDL("k int, v string")) for name in ("plain", "compact")]
    for batch in range(6):
        rows = [(k, f"{k}-{batch}") for k in range(5) if (k + batch) % 3]
        for log in logs:
            log.write(spark.createDataFrame(rows, "k int, v string"), batch)
        if batch in (2, 4):
            logs[1].compact(["k"])
    plain, compact = logs
    for upto in (None, 0, 1, 3, 4, 5):
        assert _rows(plain.latest(["k"], upto, history=True)) == _rows(compact.latest(["k"], upto, history=True))
    # What a snapshot contains is no longer read.
    before = _rows(compact.latest(["k"]))
    compact.write(spark.createDataFrame([(9, "late")], "k int, v string"), 1)
    assert _rows(compact.latest(["k"])) == before


def test_compacting_an_empty_log_does_nothing(spark, scratch_dir):
    log = ChangeLog(spark, os.path.join(scratch_dir, "log"), StructType.fromDDL("k int, v string"))
    log.compact(["k"])
    assert log.latest(["k"]).count() == 0


def test_streams_that_compact_equal_the_batch_reports(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "COMPACT_EVERY", 2)
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines.parquet"))
    lines.repartition(5).write.parquet(source)
    svisits.run_visits_stream(spark, source, out, "*.parquet", schema=lines.schema, max_files_per_trigger=1)
    assert os.path.isdir(os.path.join(out, "visits-snapshots"))
    assert _rows(svisits.current_visits(spark, out)) == _rows(reports.build_visits(spark, data_dir("sf0.001")))


def test_a_batch_is_bounded_in_size(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "MAX_BATCH_BYTES", 1)
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_lines.parquet"))
    lines.repartition(2).write.parquet(source)
    svisits.run_visits_stream(spark, source, out, "*.parquet", schema=lines.schema)
    assert os.path.isdir(os.path.join(out, "visits", "batch_id=1"))
    assert _rows(svisits.current_visits(spark, out)) == _rows(reports.build_visits(spark, data_dir("sf0.001")))
    e = Exports(spark, data_dir("sf0.001"))
    assert _rows(svisits.current_trend(spark, out, e.scoped_productivity, e.periods)) == _rows(reports.monthly_trend(spark, e.root))


def test_lines_are_summed_up_before_shops_are_picked(spark, capsys):
    """One made-up shop; its lines must not meet in one task."""
    lines = spark.createDataFrame(
        [("a", 1, 7, date(2026, 5, 1), "Ana", "D", "B", "Shop", "P", 1.0, Decimal(2))],
        "src_file string, src_row long, visit_id long, date date, rep string, distributor string, beat string, shop string, product string, units double, net decimal(18,2)",
    )
    shops = srfm.touched_shops(lines, lines.select("shop").hint("merge"))
    shops.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("Expand")
    assert [(r.shop, r.visits, r.net) for r in shops.collect()] == [("Shop", 1, Decimal(2))]


def test_tables_by_month_are_written_without_sorting(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    common.write_by(spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int"), path, "k")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert _rows(spark.read.parquet(path).select("k", "v")) == [("a", 1), ("a", 3), ("b", 2)]


def test_tasks_of_a_batch_are_bounded_in_size(spark, scratch_dir):
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.unset(key)
    common.file_stream(spark, scratch_dir, svisits.VISIT_SCHEMA, "*.parquet", None)
    assert spark.conf.get(key) == str(common.TASK_BYTES)
    spark.conf.set(key, "1m")
    common.file_stream(spark, scratch_dir, svisits.VISIT_SCHEMA, "*.parquet", None)
    assert spark.conf.get(key) == "1m"
    spark.conf.unset(key)


def test_first_lines_taken_whole_are_the_same(spark):
    e = Exports(spark, data_dir("odd"))
    whole = build_visits(e.scoped_lines, whole=True)
    assert e.visits.exceptAll(whole).isEmpty() and whole.exceptAll(e.visits).isEmpty()
