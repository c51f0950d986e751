"""Which documents read like trusted text: rule counts and an n-gram likelihood ratio.

Two multinomials over hashed word n-grams (single words and word pairs) are counted:
one over every document, one over the trusted documents. A document's score is the
mean over its n-grams of ``log p_trusted - log p_raw``; text made of n-grams that the
trusted documents rarely hold scores below zero, whatever its length. Every document
is judged by the same fixed threshold, so a rerun gives the same verdicts.

Everything is built-in Spark expressions; the text itself is never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, let, small, words_of

BUCKETS = 10_000
# A mean log ratio; trusted documents lie around +0.015 and one in a hundred below zero, junk below -0.06.
MIN_SCORE = -0.05
MIN_WORDS = 50
MAX_REPEATED = 0.5
# Weight of the raw corpus in the trusted counts, in n-grams per bucket. It keeps a small list of
# trusted documents from condemning good text just because that list lacks its words.
PRIOR = 20
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = r"[#*$%&|<>]"


def _triples(words: Column) -> Column:
    """A hash of each three-word window, by start."""
    n = F.size(words)
    return F.when(
        n >= 3,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _repeated_words(triples: Column) -> Column:
    """How many words lie in three-word windows that occur more than once."""

    def covered(ordered: Column) -> Column:
        # Windows sorted by hash stand beside their equals.
        twice = F.filter(
            ordered,
            lambda x, i: (x.h == F.get(ordered, i + 1).h)
            | F.when(i > 0, x.h == F.get(ordered, i - 1).h).otherwise(F.lit(False)),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))

    # Most texts repeat no window and skip the sort.
    ordered = F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(triples) > F.size(F.array_distinct(triples)), let(ordered, covered)).otherwise(0)


def rule_counts(text: Column, words: Column) -> dict[str, Column]:
    """The counts that the rules look at; a null or empty text has 0 of each.

    ``n_words``, ``word_chars`` (code points inside words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that repeat an earlier line) and ``n_repeat_words`` (words inside three-word windows that
    the text holds more than once).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": let(_triples(words), _repeated_words),
    }
    return {name: c.cast("long") for name, c in counts.items()}


def _ngrams(words: Column, buckets: int) -> Column:
    """The bucket of every word and of every pair of neighbouring words."""
    single = F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(buckets)).cast("int"))
    pairs = F.when(
        F.size(words) >= 2,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - 2),
            lambda i: F.pmod(F.xxhash64(F.get(words, i), F.get(words, i + 1)), F.lit(buckets)).cast("int"),
        ),
    ).otherwise(F.array().cast("array<int>"))
    return F.concat(single, pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """``log p_trusted - log p_raw`` of each n-gram bucket.

    The raw counts cover all of ``docs``, the trusted ones every document whose ``doc_id`` is in
    ``trusted``. Only one row per bucket reaches the driver. The trusted counts start from the
    raw shares, so an empty list gives ratios of zero.
    """
    ids = checkpointed(trusted.select("doc_id", F.lit(1).alias("_good")).where("doc_id is not null").distinct())
    marked = docs.select("doc_id", "text").join(small(ids), "doc_id", "left")
    grams = marked.select("_good", words_of("text").alias("_words")).select(
        "_good", F.explode(_ngrams(F.col("_words"), buckets)).alias("bucket")
    )
    raw, good = [1] * buckets, [0] * buckets
    for r in grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("_good").alias("good")).collect():
        raw[r.bucket] += r.raw
        good[r.bucket] += r.good
    n_raw, n_good, prior = sum(raw), sum(good), PRIOR * buckets
    return [math.log((g / (r / n_raw) + prior) / (n_good + prior)) for g, r in zip(good, raw)]


def quality_rules(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, buckets: int = BUCKETS) -> DataFrame:
    """Judge every document: all columns of ``docs`` plus the counts, ``score``, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; ``trusted`` lists the ``doc_id`` of good documents.
    ``base_failed`` marks texts under 50 words (null and empty ones too) and texts of which over
    half the words repeat; they are never kept. The rest is kept if ``score`` reaches ``min_score``.
    Repeated rows and rows without an id are judged like any other. Columns of these names are replaced.
    """
    ratios = log_ratios(docs, trusted, buckets)
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")

    def judged(words: Column) -> Column:
        total = F.aggregate(_ngrams(words, buckets), F.lit(0.0), lambda s, b: s + F.get(table, b))
        score = F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).otherwise(0.0)
        counts = rule_counts(F.col("text"), words)
        return let(F.struct(*(c.alias(name) for name, c in counts.items()), score.alias("score")), verdict)

    def verdict(x: Column) -> Column:
        failed = (x.n_words < MIN_WORDS) | (x.n_repeat_words > MAX_REPEATED * x.n_words)
        fields = [x[name].alias(name) for name in (*COUNTS, "score")]
        return F.struct(*fields, failed.alias("base_failed"), (~failed & (x.score >= min_score)).alias("kept"))

    judgement = docs.select("*", let(words_of("text"), judged).alias("_judged"))
    added = {*COUNTS, "score", "base_failed", "kept"}
    return judgement.select(*(F.col(f"`{c}`") for c in docs.columns if c not in added), "_judged.*")
