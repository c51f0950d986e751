"""Made-up baskets, one of them very large, against a count of every possible set."""

import itertools
import math
import random

import pytest

from fieldlens.operators.baskets import products_bought_together

SCHEMA = "visit_id bigint, product string"


def test_every_frequent_set_is_found(spark):
    rnd = random.Random(3)
    names = ["soap", "Soap", "té", "日本", "oil, 1l", "rice"]
    baskets = {i: set(rnd.sample(names, rnd.randint(1, 6))) for i in range(60)}
    baskets[60] = set(names) | {f"rare {i}" for i in range(5000)}
    lines = [(i, p) for i, b in baskets.items() for p in b for _ in range(rnd.randint(1, 2))]
    lines += [(None, "soap"), (61, ""), (61, "")]
    share = {p: sum(p in b for b in baskets.values()) / 61 for p in names}
    want = {}
    for size in range(2, 7):
        for products in itertools.combinations(sorted(names), size):
            n = sum(set(products) <= b for b in baskets.values())
            if n >= 10 and n * 100 >= 20 * 61:
                want[products] = (size, n, n / 61 * 100, n / 61 / math.prod(share[p] for p in products))
    found = products_bought_together(spark.createDataFrame(lines, SCHEMA), min_percent=20)
    assert {tuple(r.products): pytest.approx(tuple(r)[1:]) for r in found.collect()} == want
    assert max(map(len, want)) > 2


def test_without_frequent_products_there_are_no_sets(spark):
    for lines in ([], [(1, "soap"), (1, "oil")]):
        assert products_bought_together(spark.createDataFrame(lines, SCHEMA)).collect() == []
