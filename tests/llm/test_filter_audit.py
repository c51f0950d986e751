"""The audit of filter orders against running every order, on small made-up rows."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from fieldlens.llm.filter_audit import TEXT_FILTERS, audit_filters, judge_texts, neighbour_swaps

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = ["good", "toxic"]


def steps_by_running(masks, filters, sums):
    """(part, order, step) -> result, by applying the filters one after the other to every row."""
    out = {}
    for part in {m["part"] for m in masks}:
        rows = [m for m in masks if m["part"] == part]
        removed = collections.Counter()
        for order in itertools.permutations(filters):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [m for m in left if m[f]], [m for m in left if not m[f]]
                removed[f] += len(gone)
                out[part, order, step] = {
                    "filter": f, "kept": len(left), "removed": len(gone),
                    "redundant": sum(m[f] for m in rows) - len(gone),
                    "unique_fails": sum(m[f] and not any(m[g] for g in filters if g != f) for m in rows),
                    **{s: sum(m[s] for m in gone) for s in sums},
                }
        for (p, _, _), r in out.items():
            if p == part:
                r["shapley"] = removed[r["filter"]]
    return out


def found_steps(audited):
    return {(r.part, tuple(r.filter_order), r.step): {k: v for k, v in r.asDict().items() if k not in ("part", "filter_order", "step")} for r in audited.collect()}


@pytest.mark.parametrize("n", range(1, 6))
def test_neighbour_swaps_reach_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for i in neighbour_swaps(n):
        order[i : i + 2] = reversed(order[i : i + 2])
        seen.append(tuple(order))
    assert sorted(seen) == sorted(itertools.permutations(range(n)))


@pytest.mark.parametrize("filters", ["A", "AB", "ABCD"])
def test_every_order_matches_running_it(spark, filters):
    rnd = random.Random(len(filters))
    rows = [
        {"part": rnd.choice(["x", "y", ""]), "good": rnd.randint(0, 1), "kept": 7, **{f: rnd.random() < 0.3 for f in filters}}
        for _ in range(300)
    ]
    table = spark.createDataFrame(rows).withColumn("documents", F.lit(1))
    assert found_steps(audit_filters(table, filters, ["good"])) == steps_by_running(rows, filters, ["good"])


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1), [f"f{i}" for i in range(9)])


def plain_verdicts(rows, labels):
    marked = collections.defaultdict(lambda: dict.fromkeys(MARKS, 0))
    for doc_id, *values in labels:
        for m, v in zip(MARKS, values):
            marked[doc_id][m] |= v == 1
    out = []
    for doc_id, text, part in rows:
        text = text or ""
        words = WORD.findall(text)
        out.append({
            "part": part or "",
            "few_words": len(words) < 100,
            "repeated_words": 100 * len(set(words)) < 80 * len(words),
            "capitals": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "symbols": bool(re.search(r"[#$%&*|]", text)),
            "copied": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
            **(marked[doc_id] if doc_id is not None else dict.fromkeys(MARKS, 0)),
        })
    return out


def test_texts_are_judged_like_one_by_one(spark):
    rnd = random.Random(5)
    prose = [" ".join(f"w{rnd.randrange(n)}é" for _ in range(120)) for n in (60, 300, 3000)]
    texts = [*prose, "", None, " \t\n", "ABC def", "ÄÖÜ ÄÖÜ", "a b\x0bc d", "5 % | x", prose[2].upper(), "z" * 100_000]
    rows = [(i, rnd.choice(texts), rnd.choice(["en", "de", "", None])) for i in range(80)]
    # Rows without an id, and rows that stand twice.
    rows += [(None, prose[0], "en"), (None, None, None), rows[0], rows[1], rows[1]]
    labels = [(i, rnd.choice([0, 1, None]), rnd.randint(0, 1)) for i in range(60)] + [(3, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, lang string, digest string").repartition(3)
    table = spark.createDataFrame(labels, "doc_id bigint, good int, toxic int")
    filters = [*TEXT_FILTERS, "copied"]
    judged = judge_texts(docs, F.col("lang"), table, MARKS)
    assert found_steps(audit_filters(judged, filters, MARKS)) == steps_by_running(plain_verdicts(rows, labels), filters, MARKS)
    assert audit_filters(judge_texts(docs.where("false"), F.col("lang"), table, MARKS), filters, MARKS).count() == 0
