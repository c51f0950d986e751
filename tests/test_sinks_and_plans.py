"""Round trips through the sinks, filtering, approximate reach and export discovery."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import reach
from fieldlens.operators.filtering import filter_report
from fieldlens.plans import reports
from fieldlens.plans.exports import Exports
from fieldlens.sinks.csv_export import BOM, export_csv, read_csv_export
from fieldlens.sinks.document import read_document, write_document
from fieldlens.sources.discover import MissingExportError, classify_exports, discover_exports
from tests.oracle import data_dir


def test_csv_round_trip_keeps_every_row_and_awkward_text(spark, scratch_dir):
    # Made-up rows with commas, quotes and line breaks inside fields.
    rows = [(1, 'Shop, "Main"', "a\nb"), (2, "Plain", ""), (3, None, "x")]
    df = spark.createDataFrame(rows, "rank long, shop string, note string")
    out = os.path.join(scratch_dir, "csv")
    export_csv(df.repartition(3), out, order=[F.col("rank")])
    back = read_csv_export(spark, out, schema=df.schema)
    assert sorted(tuple(r) for r in back.collect()) == [(1, 'Shop, "Main"', "a\nb"), (2, "Plain", None), (3, None, "x")]
    for part in (f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, part), "rb") as fh:
            assert fh.read().startswith((BOM + "rank,shop,note\n").encode("utf-8"))


def test_reports_have_one_form_at_any_size(spark, scratch_dir):
    small = spark.createDataFrame([(2, "b"), (1, "a")], "rank int, name string")
    single = spark.createDataFrame([(5,)], "n long")
    big = spark.range(20_000).withColumnRenamed("id", "k")
    few = big.limit(2)
    manifest = write_document(spark, {"blk": {"small": small, "single": single, "big": big, "few": few}}, scratch_dir,
                              one_row={"single"}, growing={"big", "few"})
    doc = json.loads(read_document(spark, scratch_dir).first()[0])
    assert doc["blk"]["small"] == [{"rank": 1, "name": "a"}, {"rank": 2, "name": "b"}]
    assert doc["blk"]["single"] == {"n": 5}
    assert doc["blk"]["big"]["rows"] == 20_000 and spark.read.json(doc["blk"]["big"]["path"]).count() == 20_000
    assert doc["blk"]["few"]["rows"] == 2
    assert {r.report: r.stored for r in manifest.collect()} == {
        "small": "array", "single": "object", "big": "separate", "few": "separate"
    }


def test_filter_report_equality_search_sort_and_cap(spark):
    df = spark.createDataFrame(
        [("North", "Pearl Mart", 5), ("North", "PEARL KIRANA", 9), ("South", "Pearl Stores", 7), ("North", "Lotus", 1)],
        "zone string, shop string, net long",
    )
    got = filter_report(df, equals={"zone": "North", "segment": ""}, search="pearl", sort=[("net", False)], limit=1)
    assert [r.shop for r in got.collect()] == ["PEARL KIRANA"]
    assert filter_report(df, equals={"zone": "North"}).count() == 3


def test_approximate_reach_stays_within_five_percent(spark):
    e = Exports(spark, data_dir("sf0.01"))
    approx = reach.approx_distributor_reach(e.sku_lines)
    s = e.sku_lines
    exact = s.groupBy("distributor").agg(
        F.count_distinct("visit_id").alias("visits"), F.count_distinct("shop").alias("outlets"),
        F.count_distinct("product").alias("skus"),
    )
    for a, x in zip(sorted(approx.collect()), sorted(exact.collect())):
        for c in ("visits", "outlets", "skus"):
            assert abs(a[c] - x[c]) <= 0.05 * x[c]
    zm = reach.approx_zone_month_reach(e.visits).join(
        e.visits.groupBy("zone", "period").agg(F.count_distinct("outlet_id").alias("exact")), ["zone", "period"]
    )
    assert zm.filter(F.abs(F.col("visited") - F.col("exact")) > F.col("exact") * 0.05).count() == 0


def test_discovery_takes_first_or_all_and_fails_on_missing(spark):
    names = spark.createDataFrame(
        [("Secondary_Order_Dump_May.xlsx",), ("Secondary_Order_Dump_Apr.xlsx",), ("Outlet_Dump_GeoHierarchy_2.xlsx",),
         ("Outlet_Dump_GeoHierarchy_1.xlsx",), ("X_Users_1.csv",), ("X_Beats_1.csv",),
         ("Employee_Productivity_Report_01-04-26_to_30-04-26.xlsx",), ("Beat_Visit_Coverage_1.xlsx",), ("notes.txt",)],
        "name string",
    )
    got = discover_exports(names)
    found = {(r.kind, r.name) for r in got.filter("found").collect()}
    assert ("outlets", "Outlet_Dump_GeoHierarchy_1.xlsx") in found
    assert ("outlets", "Outlet_Dump_GeoHierarchy_2.xlsx") not in found
    assert {n for k, n in found if k == "order_lines"} == {"Secondary_Order_Dump_May.xlsx", "Secondary_Order_Dump_Apr.xlsx"}
    with pytest.raises(MissingExportError):
        discover_exports(names.filter(~F.col("name").startswith("Beat_Visit")))


def test_classify_priority_and_first_two_rows_only(spark):
    cells = spark.createDataFrame(
        [("both.xlsx", 1, "Visit Id"), ("both.xlsx", 2, " L2Position User "), ("sku.xlsx", 1, "Visit Id"),
         ("late.xlsx", 3, "Shop Channel"), ("sum.xlsx", 1, "Shop Channel")],
        "file string, row int, cell string",
    )
    got = {r.file: r.kind for r in classify_exports(cells).collect()}
    assert got == {"both.xlsx": "upc", "sku.xlsx": "sku", "late.xlsx": None, "sum.xlsx": "summary"}


def test_full_refresh_writes_one_document_with_every_block(spark):
    manifest = reports.full_refresh_reports(spark, data_dir("sf0.001"))
    blocks = {r.block for r in manifest.collect()}
    assert {"kpis", "people", "users", "nosale", "outlets", "category", "quality", "assortment", "hierarchy",
            "distributors", "rfm"} <= blocks
    rows = {r.report: r.rows for r in manifest.collect()}
    assert rows["headline_kpis"] == 1 and rows["rfm_segments"] == 4 and rows["rep_scorecard"] > 0
