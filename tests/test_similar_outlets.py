"""Outlets under nearly equal, made-up names against a comparison of every two."""

import collections
import random
import re

from fieldlens.operators.similar_outlets import similar_outlets


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_close_pair_is_found(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        name = "".join(rnd.choices("aé日 1", weights=[5, 3, 1, 1, 1], k=rnd.randint(1, 8)))
        rows.append((f"{i:04d}", rnd.choice([name, name.upper(), f" {name} "]), rnd.choice("NS"), rnd.choice(["", "t"])))
    rows += [(None, "aaa", "N", ""), ("9999", None, "N", ""), ("9998", "  ", "N", "")]
    known = [(i, re.sub(r"\s+", " ", n or "").strip().lower(), *place) for i, n, *place in rows if i]
    known = [(i, n, re.findall("[0-9]+", n), *place) for i, n, *place in known if n]
    near = collections.defaultdict(list)
    for i, a, *place in known:
        for j, b, *other in known:
            if i != j and place == other and edits(a, b) <= 2:
                near[i, a].append((edits(a, b), j))
    found = similar_outlets(spark.createDataFrame(rows, "outlet_id string, outlet_name string, zone string, territory string"))
    assert {tuple(r) for r in found.collect()} == {(i, n, len(o), min(o)[1], min(o)[0]) for (i, n), o in near.items()}
    assert near


def test_names_are_not_broadcast(spark, capsys):
    outlets = spark.createDataFrame([("1", "Star Store", "N", "t"), ("2", "Star Stores", "N", "t")], "outlet_id string, outlet_name string, zone string, territory string")
    similar_outlets(outlets).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
