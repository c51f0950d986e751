"""Cell cleaning helpers on hand-written odd cells."""

from decimal import Decimal

from pyspark.sql import functions as F

from fieldlens.functions.columns import clean_text, month_start, pct, ratio, to_amount, to_flag, to_money, unarmour


def test_clean_text_strips_unicode_space_and_keeps_inner(spark):
    df = spark.createDataFrame([(" a  b ",), (" Zone　",), ("\tx\n",), (None,), ("x​",)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["a  b", "Zone", "x", "", "x​"]


def test_to_number_reads_plain_decimals_only(spark):
    cells = ["1,234.50", " 12 ", "", None, "n/a", "NaN", "1d", "-", "-5.25", "#VALUE!", "0", ".5", "+3", "10.0049999", "1e30"]
    df = spark.createDataFrame([(c,) for c in cells], "s string")
    got = [r[0] for r in df.select(to_money("s")).collect()]
    assert got == [Decimal("0.00"), Decimal("12.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("-5.25"), Decimal("0.00"),
                   Decimal("0.00"), Decimal("0.50"), Decimal("3.00"), Decimal("10.00"), Decimal("0.00")]
    assert [r[0] for r in df.select(to_amount("s")).collect()][1] == 12.0


def test_unarmour_and_flags(spark):
    df = spark.createDataFrame([('="007"',), ('=""',), ("plain",), (' ="TRUE" ',), (None,)], "s string")
    got = [r[0] for r in df.select(unarmour("s")).collect()]
    assert got == ["007", "", "plain", "TRUE", None]
    flags = [r[0] for r in df.select(to_flag(unarmour("s"))).collect()]
    assert flags == [False, False, False, True, False]


def test_month_names_map_to_2026(spark):
    df = spark.createDataFrame([("April",), ("august",), ("March",), (None,)], "s string")
    got = [r[0] for r in df.select(month_start("s")).collect()]
    assert [str(d) if d else None for d in got] == ["2026-04-01", None, "2026-03-01", None]


def test_pct_and_ratio_round_half_to_even_and_guard_zero(spark):
    df = spark.createDataFrame([(1, 8), (0, 0), (3, 2), (5, 2)], "n long, d long")
    got = df.select(pct("n", "d").alias("p"), ratio("n", "d", 0).alias("r")).collect()
    assert [r.p for r in got] == [12.5, 0.0, 150.0, 250.0]
    assert [r.r for r in got] == [0.0, 0.0, 2.0, 2.0]
    assert df.select(F.bround(F.lit(0.25), 1)).first()[0] == 0.2


def test_numbers_with_exponents_many_decimals_and_too_many_digits(spark):
    cells = ["1e3", "0.12345678", "9" * 35, "9" * 20, " -2.5E-1 ", "1d", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(to_amount("c").alias("a"), to_money("c").alias("m")).collect()
    assert [r.a for r in rows] == [1000.0, 0.12345678, float("9" * 35), 1e20, -0.25, 0.0, 0.0]
    assert [float(r.m) for r in rows] == [1000.0, 0.12, 0.0, 0.0, -0.25, 0.0, 0.0]
