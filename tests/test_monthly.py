"""Monthly trends on a few rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from fieldlens.operators import monthly

APRIL, MAY = dt.date(2026, 4, 1), dt.date(2026, 5, 1)


def visits(spark):
    rows = [
        ("North", "Ann", APRIL, True, Decimal("100"), ""), ("North", "Ann", APRIL, False, Decimal("0"), "Closed"),
        ("North", "Bob", MAY, False, Decimal("0"), "Closed"), ("South", "Bob", MAY, False, Decimal("0"), "No cash"),
        ("South", "Bob", MAY, False, Decimal("0"), "No cash"),
    ]
    return spark.createDataFrame(rows, "zone string, rep string, period date, productive boolean, net decimal(18,2), reason string")


def productivity(spark):
    rows = [("North", "Ann", APRIL, 4.0), ("North", "Eve", APRIL, 0.0), ("", "Ann", MAY, 3.0)]
    return spark.createDataFrame(rows, "zone string, rep string, period date, present_days double")


def test_zone_months(spark):
    rows = {(r.zone, r.period): r for r in monthly.zone_month_trend(visits(spark), productivity(spark)).collect()}
    assert len(rows) == 15 and {z for z, _ in rows} == {"North", "South", "Unmapped"}
    assert tuple(rows["North", APRIL])[2:] == (2, 1, 50.0, Decimal("100.00"), 1, 4.0, 4.0, 0.5, 25.0)
    assert tuple(rows["Unmapped", MAY])[2:] == (0, 0, 0.0, Decimal("0.00"), 1, 3.0, 3.0, 0.0, 0.0)


def test_rep_months(spark):
    rows = {(r.rep, r.period): r for r in monthly.rep_month_scorecard(visits(spark), productivity(spark)).collect()}
    assert len(rows) == 10 and {r for r, _ in rows} == {"Ann", "Bob"}
    assert tuple(rows["Ann", APRIL])[2:] == (2, 1, 50.0, Decimal("100.00"), 4.0, 0.5, 25.0)
    assert rows["Ann", MAY].days == 3.0 and rows["Bob", MAY].tc == 3


def test_reason_months(spark):
    rows = {(r.reason, r.period): r for r in monthly.reason_trend(visits(spark).where("not productive")).collect()}
    assert len(rows) == 10
    assert tuple(rows["Closed", APRIL])[2:] == (1, 100.0, None)
    assert tuple(rows["Closed", MAY])[2:] == (1, 33.3, -66.7)
    assert tuple(rows["No cash", MAY])[2:] == (2, 66.7, 66.7)
