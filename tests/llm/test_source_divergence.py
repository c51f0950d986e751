"""Sources compared by their terms against a plain count, on small made-up rows."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from fieldlens.llm import source_divergence
from fieldlens.llm.source_divergence import source_divergence as diverging

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_divergence(rows, least, top):
    groups, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = {t for t, n in documents[lang].items() if n >= least}
        counts = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}

        def shares(c):
            return {t: 1 + 10**9 * (n + 5) // (sum(c.values()) + 5 * len(kept)) for t, n in c.items()}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        for s in counts:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in counts if o != s]
            terms = [(p[s][t] - q[t], t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(8)
    words = [a + b for a in ("na", "To", "éli", "ſu", "x") for b in ("ra", "MI", "ß", "日", "")]
    out = [
        (rnd.choice([" ", "-", "\n", "7_"]).join(rnd.choices(words[: rnd.randint(3, 25)], k=rnd.randint(0, 40))), rnd.choice("ab"), rnd.choice("rstu"))
        for _ in range(200)
    ]
    # A source without terms, a language without kept ones, nulls, repeated rows and a long text.
    return [*out, ("1 2 3", "a", "numbers"), ("rare", "c", "r"), ("", "c", "s"), (None, None, None), ("na " * 50_000, "a", "r"), *out[:3]]


# With few digests, most terms share theirs with another.
@pytest.mark.parametrize("digests", [None, 7])
def test_divergence_matches_a_plain_count(spark, rows, digests, monkeypatch):
    monkeypatch.setattr(source_divergence, "MOST_CELLS", 30)
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, digest int, term string").repartition(3)
    digest = F.xxhash64 if digests is None else lambda term: F.pmod(F.xxhash64(term), F.lit(digests))
    found = diverging(docs, least_documents=10, top_terms=4, digest=digest)
    assert sorted(tuple(r) for r in found.collect()) == plain_divergence(rows, 10, 4)


def test_no_documents_give_no_rows(spark):
    assert diverging(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_counts_are_handed_on_when_many(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "MOST_HELD", 5)
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array([r[i] or "" for r in rows], pa.string()) for i in (1, 2, 0)], ["lang", "source", "text"])
    sums = collections.Counter()
    for part in source_divergence._count_terms([batch]):
        for r in part.to_pylist():
            sums[r["lang"], r["source"], r["term"]] += r["occurrences"]
    plain = collections.Counter((lang or "", source or "", t) for text, lang, source in rows for t in TERM.findall((text or "").translate(LOWER)))
    assert +sums == plain
