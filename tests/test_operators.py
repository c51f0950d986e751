"""Operators on small hand-built tables, including odd rows and thresholds."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldlens.operators import assortment, category, distributors, rfm
from fieldlens.operators.fill import fill_down
from fieldlens.operators.ranking import global_rank
from fieldlens.operators.visits import build_visits, export_overlap
from fieldlens.sources.ingest import clean_outlets

LINE_SCHEMA = (
    "src_file string, src_row long, order_no long, order_date date, period date, zone string, region string, "
    "outlet_id string, outlet_type string, rep string, rep_level string, product string, category string, "
    "division string, net decimal(18,2), qty double, reason_category string, reason string"
)
APR = dt.date(2026, 4, 1)


def line(f, r, order, outlet, product, net, reason="", zone="North", date=None):
    return (f, r, order, date, APR, zone, "", outlet, "GT", "Rep A", "L1", product, "C", "D",
            Decimal(net), 1.0, "", reason)


def test_visit_takes_first_line_attributes_and_sums_value(spark):
    rows = [
        line("b.xlsx", 2, 1, "0001", "P", "100"),
        line("a.xlsx", 9, 1, None, "", "-100", reason="Closed", zone="South"),
        line("a.xlsx", 10, 1, "0002", "Q", "0", date=dt.date(2026, 4, 3)),
        line("a.xlsx", 11, None, "0003", "R", "50"),
    ]
    v = build_visits(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert len(v) == 1
    visit = v[0]
    assert visit.zone == "South" and visit.reason == "Closed"
    assert visit.outlet_id == "0002" and visit.visit_date == dt.date(2026, 4, 3)
    assert visit.net == Decimal("0.00") and not visit.productive and visit.lines == 2


def test_export_overlap_flags_keys_in_some_but_not_all_files(spark):
    rows = [line("a", 1, 7, "1", "P", "1"), line("b", 1, 7, "1", "P", "1"), line("c", 1, 8, "1", "P", "1")]
    got = export_overlap(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [(r.order_no, r.files, r.in_all_files, r.rows) for r in got] == [(7, 2, False, 2)]


def test_outlet_master_first_row_wins_and_null_ids_collapse(spark):
    schema = ("outlet_erp_id string, outlet_name string, zone string, region string, territory string, "
              "outlets_type string, outlets_channel string, src_file string, src_row long")
    rows = [
        ("0001", "Late", "West", "", "", "Kirana", "GT", "o.xlsx", 9),
        ("0001", "Early", " East ", "", "", "", "MT", "o.xlsx", 3),
        (None, "N1", "", "", "", "", "", "o.xlsx", 5),
        (None, "N2", "", "", "", "", "", "o.xlsx", 4),
    ]
    got = {r.outlet_id: r for r in clean_outlets(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 2
    assert got["0001"].outlet_name == "Early" and got["0001"].zone == "East" and got["0001"].outlet_type == "Untagged"
    assert got[None].outlet_name == "N2" and got[None].zone == "Unmapped"


def test_fill_down_carries_across_blocks_but_not_files(spark):
    rows = [("f1", 1, "M1"), ("f1", 2, ""), ("f1", 3, None), ("f1", 7, "M2"), ("f1", 8, ""), ("f2", 1, ""), ("f2", 2, "M3")]
    df = spark.createDataFrame(rows, "src_file string, src_row long, m string")
    got = {(r.src_file, r.src_row): r.m for r in fill_down(df, ["m"], block_rows=2).collect()}
    assert got == {("f1", 1): "M1", ("f1", 2): "M1", ("f1", 3): "M1", ("f1", 7): "M2", ("f1", 8): "M2",
                   ("f2", 1): "", ("f2", 2): "M3"}


def test_global_rank_matches_a_single_sorted_order(spark):
    df = spark.range(0, 50_000).select(
        (F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("extra")
    )
    ranked = global_rank(df.repartition(13), [F.col("v").desc(), F.col("k")])
    got = [r.k for r in ranked.orderBy("rank").collect()]
    want = [r.k for r in df.orderBy(F.col("v").desc(), F.col("k")).collect()]
    assert got == want
    assert ranked.agg(F.min("rank"), F.max("rank")).first() == (1, 50_000)


SKU_SCHEMA = ("src_file string, src_row long, visit_id long, date date, rep string, distributor string, "
              "beat string, shop string, product string, units double, net decimal(18,2)")


def sku(shop, date, rep="R", visit=1, net="10", row=1):
    return ("s.xlsx", row, visit, date, rep, "D1", "B1", shop, "P", 1.0, Decimal(net))


def test_churn_bands_at_their_edges(spark):
    as_of = dt.date(2026, 8, 13)

    def day(n):
        return as_of - dt.timedelta(days=n)

    rows = [sku("anchor", as_of, row=1)]
    for i, (name, last, first) in enumerate([
        ("r30", 30, 200), ("r31", 31, 200), ("r60", 60, 200), ("r61", 61, 200), ("new30", 5, 30), ("old31", 5, 31),
    ]):
        rows += [sku(name, day(first), row=10 + 2 * i), sku(name, day(last), row=11 + 2 * i)]
    rows.append(sku("nodate", None, row=99))
    got = {r.shop: r.segment for r in rfm.outlet_rfm(spark.createDataFrame(rows, SKU_SCHEMA)).collect()}
    assert got["r30"] == "Active" and got["r31"] == "At risk" and got["r60"] == "At risk" and got["r61"] == "Churned"
    assert got["new30"] == "New" and got["old31"] == "Active" and got["nodate"] == "Churned"


def test_last_row_in_file_order_wins_over_latest_date(spark):
    rows = [sku("s", dt.date(2026, 8, 1), rep="Late date", row=1), sku("s", dt.date(2026, 5, 1), rep="Last row", row=2)]
    got = rfm.outlet_rfm(spark.createDataFrame(rows, SKU_SCHEMA)).first()
    assert got.rep == "Last row"


def test_segments_always_four_rows(spark):
    rows = [sku("a", dt.date(2026, 8, 1))]
    got = rfm.rfm_segments(rfm.outlet_rfm(spark.createDataFrame(rows, SKU_SCHEMA))).collect()
    assert sorted(r.segment for r in got) == ["Active", "At risk", "Churned", "New"]
    assert sum(r.outlets for r in got) == 1


def test_concentration_with_four_distributors_is_whole(spark):
    rows = [("f", i, i, dt.date(2026, 5, 1), "R", f"D{i}", "B", "S", "P", 1.0, Decimal("10")) for i in range(4)]
    card = distributors.distributor_scorecard(spark.createDataFrame(rows, SKU_SCHEMA))
    got = distributors.distributor_concentration(card).first()
    assert got.top5_share == 100.0 and got.top10_share == 100.0


def test_full_months_exactly_seventy_percent_is_complete(spark):
    months = [(dt.date(2026, m, 1), u) for m, u in [(4, 10.0), (5, 100.0), (6, 70.0)]]
    df = spark.createDataFrame(months, "period date, upc double")
    got = {r.period.month: r.complete for r in assortment.assortment_full_months(df).collect()}
    assert got == {4: True, 5: True, 6: True}
    df2 = spark.createDataFrame([(dt.date(2026, 5, 1), 100.0), (dt.date(2026, 6, 1), 69.9)], "period date, upc double")
    got2 = {r.period.month: r.complete for r in assortment.assortment_full_months(df2).collect()}
    assert got2 == {5: True, 6: False}


PL_SCHEMA = ("src_file string, src_row long, order_no long, period date, zone string, outlet_id string, "
             "outlet_type string, rep string, product string, category string, division string, "
             "net decimal(18,2), qty double")


def test_tail_rollup_only_past_the_cap(spark):
    def lines(n):
        return spark.createDataFrame(
            [("f", i, i, APR, "Z", f"o{i}", "GT", "R", f"p{i}", f"cat{i:02d}", "D", Decimal(100 - i), 1.0) for i in range(n)],
            PL_SCHEMA,
        )

    zones = spark.createDataFrame([("Z", 1)], "zone string, master_outlets long")
    for n, folded in [(18, 0), (19, 1)]:
        pl = lines(n)
        totals = category.category_totals(pl)
        matrix = category.category_zone_matrix(pl, zones)
        out = category.category_tail_rollup(matrix, totals, pl, zones).collect()
        tail = [r for r in out if r.label.startswith("All other")]
        assert len(tail) == folded
        if folded:
            assert tail[0].label == "All other categories (1)" and tail[0].net == Decimal("82.00")
            assert tail[0].outlets == 1 and tail[0].cat_outlets == 1
        assert sum(r.net for r in out) == sum(Decimal(100 - i) for i in range(n))
