"""Reports on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from fieldlens.operators import assortment, category, distributor_history, hierarchy, intervals, trend

APRIL, MAY, JUNE, JULY, AUGUST = MONTHS = [dt.date(2026, m, 1) for m in range(4, 9)]


@pytest.fixture(scope="module")
def upc(spark):
    """Product calls per month; August is cut short, so July is the last complete month."""
    source = [
        ("Max", "Ann", "Pen", (10, 10, 10, 10, 2)),
        ("Max", "Ann", "Ink", (0, 0, 0, 6, 0)),
        ("Max", "Bob", "Pen", (4, 4, 4, 4, 0)),
        ("Liz", "Bob", "Cap", (9, 5, 5, 1, 0)),
        ("Liz", "Bob", "Ink", (0, 0, 0, 0, 0)),
        ("Liz", "Cat", "Cap", (0, 0, 0, 0, 0)),
    ]
    rows = [
        ("f", i, month, manager, "", rep, product, float(calls))
        for i, (manager, rep, product, by_month) in enumerate(source)
        for month, calls in zip(MONTHS, by_month)
    ]
    columns = "src_file string, src_row long, period date, manager string, rep_code string, rep string, product string, upc double"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="module")
def full_months(upc):
    return assortment.assortment_full_months(assortment.assortment_monthly(upc))


def test_range_of_each_rep(upc, full_months):
    got = {r.rep: r.asDict() for r in assortment.rep_assortment(upc, full_months).collect()}
    assert got == {
        "Ann": dict(rep="Ann", manager="Max", skus=2, skus_last=2, upc=48.0, top_sku="Pen", top_share=87.5, rank=1),
        "Bob": dict(rep="Bob", manager="Max", skus=2, skus_last=2, upc=36.0, top_sku="Cap", top_share=55.6, rank=2),
    }


def test_movers_between_april_and_july(upc, full_months):
    got = sorted(map(tuple, assortment.sku_movers(upc, full_months).collect()))
    assert got == [("fading", 1, "Cap", 9.0, 1.0, -8.0), ("gaining", 1, "Ink", 0.0, 6.0, 6.0)]


def test_managers_by_most_rows(spark, upc):
    columns = "rep string, tc long, pc long, net decimal(18,2), days double, outlets long"
    rows = [("Ann", 10, 4, Decimal(100), 4.0, 5), ("Bob", 6, 0, Decimal(0), 3.0, 2), ("Dan", 1, 1, Decimal("500.5"), 0.0, 1)]
    scorecard = spark.createDataFrame(rows, columns)
    managers = hierarchy.rep_managers(scorecard, upc)
    got = hierarchy.manager_scorecard(scorecard, managers, hierarchy.manager_sku_width(upc)).orderBy("rank")
    assert list(map(tuple, got.collect())) == [
        ("Unmapped", 1, 1, 1, Decimal("500.50"), 0.0, 1, 0, 100.0, 0.0, 0.0, 500.0, 1),
        ("Max", 1, 10, 4, Decimal("100.00"), 4.0, 5, 2, 40.0, 2.5, 25.0, 25.0, 2),
        ("Liz", 1, 6, 0, Decimal("0.00"), 3.0, 2, 2, 0.0, 2.0, 0.0, 0.0, 3),
    ]


def test_thin_categories_by_upside(spark):
    cells = [("Tea", "North", 560, 70.0), ("Soap", "North", 240, 30.0), ("Tea", "South", 40, 20.0), ("Soap", "South", 160, 80.0)]
    matrix = spark.createDataFrame(
        [(c, z, Decimal(n), s, 1) for c, z, n, s in cells], "category string, zone string, net decimal(18,2), share double, outlets long"
    )
    totals = spark.createDataFrame([("Tea", 1, Decimal(600)), ("Soap", 2, Decimal(400))], "category string, rank int, net decimal(18,2)")
    got = category.white_space(matrix, totals, matrix.select("zone", "net")).orderBy("rank")
    # Both would bring 80: 10 points of 800 and 40 points of 200.
    assert list(map(tuple, got.collect())) == [
        (1, "Soap", "North", 30.0, 40.0, 10.0, Decimal("240.00"), 80.0, 1),
        (2, "Tea", "South", 20.0, 60.0, 40.0, Decimal("40.00"), 80.0, 1),
    ]


def test_change_between_the_last_complete_months(spark):
    columns = "period date, tc long, pc long, conversion double, net decimal(18,2), visits_per_day double, sales_per_day double"
    months = spark.createDataFrame(
        [(APRIL, 10, 4, 40.0, Decimal(0), 2.0, 0.0), (MAY, 15, 3, 20.0, Decimal(50), 2.5, 10.0), (JUNE, 1, 1, 100.0, Decimal(9), 1.0, 9.0)],
        columns,
    )
    complete = spark.createDataFrame([(APRIL, True), (MAY, True), (JUNE, False)], "period date, complete boolean")
    got = trend.kpi_deltas(months, complete).collect()
    assert {(r.base_period, r.period) for r in got} == {(APRIL, MAY)}
    assert {r.metric: (r.change, r.unit) for r in got} == {
        "tc": (50.0, "%"), "pc": (-25.0, "%"), "conversion": (-20.0, "pp"), "net": (0.0, "%"),
        "visits_per_day": (25.0, "%"), "sales_per_day": (0.0, "%"),
    }


def test_headline_numbers(spark):
    visits = spark.createDataFrame(
        [(True, Decimal(100), "A", 3), (False, Decimal(0), "A", 1), (True, Decimal("25.5"), None, 2), (False, Decimal(0), "X", 1)],
        "productive boolean, net decimal(18,2), outlet_id string, lines long",
    )
    staff = spark.createDataFrame([(True, True), (True, False), (False, True)], "is_active boolean, is_field boolean")
    days = spark.createDataFrame([(2.0,), (1.0,)], "present_days double")
    outlets = spark.range(4)
    beats = spark.createDataFrame([(True,), (False,)], "is_active boolean")
    assert trend.headline_kpis(visits, days, staff, outlets, beats).first().asDict() == dict(
        users_total=3, users_active=2, users_field=1, outlets=4, beats=2, beats_active=1, tc=4, pc=2, conversion=50.0,
        net=Decimal("125.50"), avg_order=63.0, present_days=3.0, visits_per_day=1.3, sales_per_day=42.0, outlets_visited=2,
        outlets_ordered=1, lines=7, lines_per_pc=2.5, coverage_pct=50.0, billed_pct=25.0,
    )


def test_each_visit_gets_the_distributor_of_its_day(spark):
    def day(d):
        return dt.date(2026, 5, d) if d else None

    visits = [(1, day(3), "North"), (2, day(5), "North"), (3, day(9), "North"), (4, None, "North"), (5, day(5), "South"), (6, day(5), ""), (7, day(5), "West")]
    lines = [
        ("a", 1, "North", day(4), "Old"), ("b", 1, "North", day(9), "New"), ("a", 9, "North", day(9), "Older"),
        ("b", 2, "North", day(8), "Unmapped"), ("b", 3, "South", None, "Lost"),
    ]
    beats = [("North ", " Zed"), ("North", "Amy"), ("South", ""), ("", "Bob"), ("West", "Wes")]
    got = distributor_history.distributor_at_visit(
        spark.createDataFrame([(*v, Decimal(1)) for v in visits], "order_no long, visit_date date, beat string, net decimal(18,2)"),
        spark.createDataFrame(lines, "src_file string, src_row long, beat string, date date, distributor string"),
        spark.createDataFrame(beats, "beat string, distributor string"),
    )
    assert {r.order_no: (r.distributor, r.source) for r in got.collect()} == {
        1: ("Amy", "master"), 2: ("Old", "lines"), 3: ("New", "lines"), 4: ("Amy", "master"),
        5: ("Unmapped", "none"), 6: ("Unmapped", "none"), 7: ("Wes", "master"),
    }


def test_longest_absence_of_each_rep_and_beat(spark):
    days = [("Ann", "N", 1), ("Ann", "N", 1), ("Ann", "S", 4), ("Ann", "N", 7), ("Bob", "", 10), ("", "N", 30), ("Cat", "N", None)]
    rows = [(rep, beat, dt.date(2026, 5, d) if d else None) for rep, beat, d in days]
    got = intervals.rep_absence_streaks(spark.createDataFrame(rows, "rep string, beat string, visit_date date"))
    assert {(r.rep, r.beat): tuple(r)[2:] for r in got.collect()} == {
        ("Ann", None): (3, 3, dt.date(2026, 5, 8), 3),
        ("Ann", "N"): (2, 5, dt.date(2026, 5, 2), 3),
        ("Ann", "S"): (1, 6, dt.date(2026, 5, 5), 6),
        ("Bob", None): (1, 0, None, 0),
    }


def test_share_of_shops_still_waiting(spark):
    # Ann's waits: 2 and 3 days, then 5 cut off; Bob's: 10 cut off; the shop of the last day has none yet.
    rows = [(shop, dt.date(2026, 5, d)) for shop, d in [("Ann", 1), ("Ann", 3), ("Ann", 3), ("Ann", 6), ("Bob", 1), ("Cat", 11), ("", 30)]]
    got = intervals.reorder_survival(spark.createDataFrame(rows, "shop string, date date"))
    assert sorted(map(tuple, got.collect())) == [(2, 4, 1, 0, 0.75), (3, 3, 1, 0, 0.5), (5, 2, 0, 1, 0.5), (10, 1, 0, 1, 0.5)]
