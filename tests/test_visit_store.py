"""Stored visits that follow made-up export files: always equal to a full run, and only touched months are rebuilt."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldlens.operators.visits import build_visits
from fieldlens.plans import visit_store
from fieldlens.plans.visit_store import VisitStore, file_digests
from fieldlens.sources import ingest
from fieldlens.sources.tables import RAW_COLUMNS

LINE = "src_file string, src_row long, order_no long, period string, net_value string, product string"


def exports(spark, rows):
    """Raw order lines; columns that don't matter here are null."""
    given = spark.createDataFrame(rows, LINE)
    return given.select(*(c if c in given.columns else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS["order_lines"]))


BASE = [
    ("a.csv", 1, 10, "April", "5", "Pen"),
    ("a.csv", 2, 11, "April", "0", ""),
    ("b.csv", 1, 20, "May", "7", "Pen"),
    ("b.csv", 2, 10, "April", "1", "Ink"),
    ("c.csv", 1, 30, "June", "9", "Pen"),
    ("c.csv", 2, None, "June", "9", "Pen"),
    ("d.csv", 1, 40, "March", "9", "Pen"),
]


def months(figures):
    return {r.period.month: r.rebuilt for r in figures.collect()}


def visits(df):
    return sorted(map(str, df.drop("files").collect()))


def full_run(raw):
    return visits(build_visits(ingest.scope_periods(ingest.clean_order_lines(raw))))


def test_only_touched_months_are_rebuilt(spark, scratch_dir):
    store = VisitStore(spark, os.path.join(scratch_dir, "store"))
    raw = exports(spark, BASE)
    assert months(store.refresh(raw)) == {4: True, 5: True, 6: True, 7: False, 8: False}
    assert visits(store.visits()) == full_run(raw)
    before = set(store.folders())

    # The same rows in another order change nothing.
    assert not any(months(store.refresh(exports(spark, BASE[::-1]))).values())
    assert set(store.folders()) == before

    # A new file adds a line to an order of May; it comes first in file order and moves the visit to July.
    more = exports(spark, [*BASE, ("a0.csv", 1, 20, "July", "-9", "Cap")])
    figures = store.refresh(more)
    assert months(figures) == {4: False, 5: True, 6: False, 7: True, 8: False}
    assert visits(store.visits()) == full_run(more)
    assert {(r.period.month, r.tc, r.pc, float(r.net)) for r in figures.collect()} == {(4, 2, 1, 6), (5, 0, 0, 0), (6, 1, 1, 9), (7, 1, 0, -2), (8, 0, 0, 0)}
    assert {f for f in store.folders() if "2026-04" in f or "2026-06" in f} == {f for f in before if "2026-05" not in f}

    # A file is gone, and another lost a row out of the reporting months.
    less = exports(spark, [r for r in BASE if r[0] not in ("c.csv", "d.csv")])
    assert months(store.refresh(less)) == {4: False, 5: True, 6: True, 7: True, 8: False}
    assert visits(store.visits()) == full_run(less)


def test_a_changed_cell_changes_the_digest(spark):
    raw = exports(spark, BASE)
    digests = {r.src_file: tuple(r) for r in file_digests(raw).collect()}
    moved = raw.withColumns({"zone": F.when(F.col("src_row") == 1, "x"), "region": F.when(F.col("src_row") == 2, "x")})
    swapped = raw.withColumns({"region": F.when(F.col("src_row") == 1, "x"), "zone": F.when(F.col("src_row") == 2, "x")})
    for one, other in ((digests, moved), ({r.src_file: tuple(r) for r in file_digests(moved).collect()}, swapped)):
        assert all(one[r.src_file] != tuple(r) for r in file_digests(other).collect())


def test_a_failed_refresh_leaves_the_old_state(spark, scratch_dir, monkeypatch):
    store = VisitStore(spark, os.path.join(scratch_dir, "store"))
    store.refresh(exports(spark, BASE))
    before = visits(store.visits()), sorted(map(str, store.figures().collect()))

    def broken(self, df, *parts):
        if parts[-1] == "changed_visits":
            df = df.withColumn("zone", F.raise_error(F.lit("disk lost")).cast("string"))
        return plain(self, df, *parts)

    plain = VisitStore._stored
    monkeypatch.setattr(VisitStore, "_stored", broken)
    changed = exports(spark, [*BASE, ("e.csv", 1, 50, "May", "3", "Pen")])
    with pytest.raises(Exception, match="disk lost"):
        store.refresh(changed)
    assert (visits(store.visits()), sorted(map(str, store.figures().collect()))) == before
    monkeypatch.undo()
    assert months(store.refresh(changed)) == {4: False, 5: True, 6: False, 7: False, 8: False}
    assert visits(store.visits()) == full_run(changed)


def test_a_new_store_has_no_visits(spark, scratch_dir):
    store = visit_store.VisitStore(spark, os.path.join(scratch_dir, "store"), periods=[dt.date(2026, 4, 1)])
    with pytest.raises(LookupError):
        store.visits()
    assert store.refresh(exports(spark, BASE).where("false")).collect()[0].tc == 0
