"""Reports that join several exports, on a few made-up rows with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldlens.operators import coverage, matching, range_gaps, rfm
from fieldlens.operators.visits import build_visits, repeated_orders, split_overlap

D = Decimal


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_beats_against_the_master(spark):
    visits = spark.createDataFrame(
        [("B1", True, D(10), "a"), ("B1", False, D(0), "a"), ("B1", False, D(0), None), ("", True, D(5), "b")],
        "beat string, productive boolean, net decimal(18,2), outlet_id string",
    )
    beats = spark.createDataFrame([(" B1", 3.0), ("B1", 4.0), ("B2", 0.0), (" ", 9.0), (None, 1.0)], "beat string, mapped_outlets double")
    assert rows(coverage.beat_productivity(visits, beats), "beat") == [
        ("", None, 1, 1, D("5.00"), 1, 100.0, None),
        ("B1", 4.0, 3, 1, D("10.00"), 1, 33.3, 25.0),
        ("B2", 0.0, 0, 0, D("0.00"), 0, 0.0, 0.0),
    ]


def test_gaps_are_what_most_peers_buy(spark):
    lines = [("a", "P1", 10), ("a", "P2", 4), ("b", "P1", 6), ("b", "P3", 2), ("c", "P3", 4), ("c", "P2", 5), ("c", "P2", -5), ("x", "P9", 1), (None, "P8", 1), ("d", "P7", 1)]
    lines = spark.createDataFrame([(o, p, D(n)) for o, p, n in lines], "outlet_id string, product string, net decimal(18,2)")
    outlets = spark.createDataFrame(
        [("a", "N", "Shop"), ("b", "N", "Shop"), ("c", "N", "Shop"), ("d", "S", "Shop"), ("e", "N", "Shop"), (None, "N", "Shop")],
        "outlet_id string, zone string, outlet_type string",
    )
    assert rows(range_gaps.outlet_range_gaps(lines, outlets), "outlet_id", "rank") == [
        ("a", 1, "P3", 3, 2, 66.7, 3.0),
        ("b", 1, "P2", 3, 1, 33.3, 4.0),
        ("c", 1, "P1", 3, 2, 66.7, 8.0),
        ("c", 2, "P2", 3, 1, 33.3, 4.0),
    ]
    assert [r[:3] for r in rows(range_gaps.outlet_range_gaps(lines, outlets, most=1), "outlet_id")] == [("a", 1, "P3"), ("b", 1, "P2"), ("c", 1, "P1")]


def test_shops_match_the_one_outlet_on_their_beat(spark):
    lines = spark.createDataFrame(
        [("City  Mart", "B1", D(1)), ("CITY MART ", "B1", D(2)), ("city mart", "B2", D(4)), ("Café", "", D(8)), ("", "B1", D(16)), ("Cafe", "B1", D(32))],
        "shop string, beat string, net decimal(18,2)",
    )
    outlets = spark.createDataFrame([("1", "City Mart"), ("2", "city mart"), ("3", "CAFÉ"), ("4", ""), (None, "Cafe")], "outlet_id string, outlet_name string")
    orders = spark.createDataFrame([("1", "B1"), ("1", "B1"), ("1", "B2"), ("2", "B2"), ("3", ""), ("4", "B1")], "outlet_id string, beat string")
    assert rows(matching.match_shops_to_outlets(lines, outlets, orders), "shop", "beat") == [
        ("", "B1", D("16.00"), 0, 0, None),
        ("cafe", "B1", D("32.00"), 0, 0, None),
        ("café", "", D("8.00"), 1, 0, None),
        ("city mart", "B1", D("3.00"), 2, 1, "1"),
        ("city mart", "B2", D("4.00"), 2, 2, None),
    ]


def test_names_across_exports(spark):
    def people(*names):
        return spark.createDataFrame([(n,) for n in names], "rep string")

    visits = spark.createDataFrame([("Ann", D(3)), ("Ann", D(4)), ("", D(9))], "rep string, net decimal(18,2)")
    found = matching.rep_export_coverage(people("Ann", "Bob"), visits, people("Ann", "ann", ""), people("Bob", "Bob"), people("Ann"))
    assert rows(found, "rep") == [
        ("Ann", True, True, True, False, True, 2, D("7.00")),
        ("Bob", True, False, False, True, False, 0, D("0.00")),
        ("ann", False, False, True, False, False, 0, D("0.00")),
    ]


def test_shops_move_between_segments(spark):
    lines = [("new", dt.date(2026, 5, 20), 5), ("old", dt.date(2026, 3, 1), 7), ("old", dt.date(2026, 6, 30), 1), ("gone", dt.date(2026, 4, 30), 2), ("gone", None, 50)]
    lines = spark.createDataFrame([(s, d, D(n)) for s, d, n in lines], "shop string, date date, net decimal(18,2)")
    april, may, june, july = (dt.date(2026, m, 1) for m in (4, 5, 6, 7))
    moves = rows(rfm.segment_moves(lines, (april, may, june, july)))
    assert moves == sorted([
        (may, "Not seen", "New", 1, D("5.00")), (may, "New", "New", 1, D("2.00")), (may, "At risk", "Churned", 1, D("7.00")),
        (june, "New", "At risk", 1, D("5.00")), (june, "New", "Churned", 1, D("2.00")), (june, "Churned", "Active", 1, D("8.00")),
        (july, "At risk", "At risk", 1, D("5.00")), (july, "Churned", "Churned", 1, D("2.00")), (july, "Active", "Active", 1, D("8.00")),
    ])


def test_overlapping_orders_stay_in_their_first_file(spark):
    lines = [("f1", 1, 7), ("f1", 1, 8), ("f2", 1, 9), ("f2", 2, 1), ("f2", None, 2), ("f1", None, 2)]
    marked = split_overlap(spark.createDataFrame(lines, "src_file string, order_no bigint, src_row bigint"))
    assert marked.count() == 6 and rows(marked.where("removed")) == [("f2", 1, 9, True)]


def test_visits_take_further_columns_from_their_first_line(spark):
    texts = "zone region outlet_type rep rep_level reason_category reason product outlet_id".split()
    lines = spark.createDataFrame([("f", 2, 1, "late"), ("f", 1, 1, "early")], "src_file string, src_row bigint, order_no bigint, beat string")
    lines = lines.selectExpr("*", "1.00 net", "DATE'2026-04-01' period", "DATE'2026-04-02' order_date", *(f"'x' {t}" for t in texts))
    assert [r.beat for r in build_visits(lines, more=("beat",)).collect()] == ["early"]


def _order_lines(spark, rows):
    """Made-up lines of one visit each: file, row, order number, value."""
    named = [(f, r, o, dt.date(2026, 5, 1), D(net), *[""] * 10) for f, r, o, net in rows]
    texts = ("zone", "region", "outlet_type", "rep", "rep_level", "reason_category", "reason", "outlet_id", "order_date", "product")
    return spark.createDataFrame(named, "src_file string, src_row long, order_no long, period date, net decimal(18,2), " + ", ".join(f"{c} string" for c in texts))


def test_repeated_orders_are_found_once_for_all_lines(spark, capsys):
    lines = _order_lines(spark, [("a", 1, 7, 1), ("b", 1, 7, 2), ("b", 2, 8, 3), ("b", 3, None, 4)])
    repeated = repeated_orders(lines)
    assert [tuple(r) for r in repeated.collect()] == [(7, "a")]
    known = spark.createDataFrame([(7, "a")], repeated.schema)
    marked = split_overlap(lines, known.hint("broadcast"))
    assert sorted(r.net for r in marked.where("removed").collect()) == [2]
    marked.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_visits_in_several_versions(spark):
    lines = _order_lines(spark, [("a", 1, 7, 1), ("b", 1, 7, 2), ("b", 2, 8, 3)])
    versions = lines.select("order_no", F.col("src_file").alias("upto")).distinct()
    visits = build_visits(lines.join(versions, "order_no").where("src_file <= upto"), versions=("upto",))
    assert sorted((r.order_no, r.upto, int(r.net)) for r in visits.collect()) == [(7, "a", 1), (7, "b", 3), (8, "b", 3)]
