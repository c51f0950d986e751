"""Answers from stored summaries against exact ones, on made-up visits too many for a sketch to hold."""

import datetime as dt

from pyspark.sql import functions as F

from fieldlens.operators import summaries

MONTHS = [dt.date(2026, m, 1) for m in (4, 5, 6)]


def test_quantiles_of_many_orders(spark):
    month = F.element_at(F.array(*map(F.lit, MONTHS)), (F.col("id") % 3 + 1).cast("int"))
    value = F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100
    visits = spark.range(60_000).select(
        F.when(F.col("id") % 10 == 0, "N").otherwise("S").alias("zone"), month.alias("period"),
        (value * value).cast("decimal(18,2)").alias("net"), (F.col("id") % 7 != 0).alias("productive"),
    )
    values = {}
    for r in visits.where("productive").collect():
        for period in (r.period, None):
            values.setdefault((r.zone, period), []).append(float(r.net))
    found = summaries.order_value_spread(summaries.order_value_summaries(visits)).collect()
    assert {(r.zone, r.period): r.orders for r in found} == {k: len(v) for k, v in values.items()}
    for r in found:
        group = values[r.zone, r.period]
        for p, share in summaries.SHARES.items():
            assert r[p] in group
            assert sum(v < r[p] for v in group) <= (share + 0.02) * len(group)
            assert sum(v <= r[p] for v in group) >= (share - 0.02) * len(group)


def test_retention_of_many_outlets(spark):
    # Of 40,000 outlets a month, those of May begin 10,000 later; June has visits without orders only.
    def month(i, first):
        return spark.range(first, first + 40_000).select(
            F.when(F.col("id") % 2 == 0, "N").otherwise("S").alias("zone"), F.lit(MONTHS[i]).alias("period"),
            F.col("id").cast("string").alias("outlet_id"), F.lit(i < 2).alias("productive"),
        )

    visits = month(0, 0).union(month(1, 10_000)).union(month(2, 0))
    found = summaries.outlet_retention(summaries.billed_outlet_summaries(visits), MONTHS).collect()
    assert len(found) == 9
    for r in found:
        size = 40_000 if r.zone is None else 20_000
        begins, again = (size if r.from_period != MONTHS[2] else 0), (0.75 * size if r.to_period == MONTHS[1] else 0)
        assert abs(r.billed_from - begins) <= 0.05 * begins and abs(r.billed_both - again) <= 0.05 * 1.25 * size
