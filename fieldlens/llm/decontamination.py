"""Benchmark items that leaked into documents, found by the SimHash of item-sized windows.

A window as long as an item can only be as similar as asked if it holds one of the item's
five-word shingles. So windows are laid where such a shingle stands in a document, in line with the
item. Equal windows are looked at once. The SimHash of each is held against those of all items of its
length, which finds every item within the radius. (Blocks of so few bits as this radius leaves would
be equal by chance and save nothing.) What is found is then compared exactly, shingle by shingle.

Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed, small

SHINGLE = 5
MIN_SIMILARITY = 0.8
# Windows that are just similar enough differ in 5 to 7 bits on average, and in 21 at most among 7,500 of 30 to 300 words.
RADIUS = 24


def terms(text: Column | str) -> Column:
    """Lower-case words of letters and digits; marks between them don't count."""
    text = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column) -> Column:
    """A hash of each run of five words, by start; none for fewer words."""
    return F.when(
        F.size(words) >= SHINGLE,
        F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE)))),
    ).otherwise(F.array().cast("array<bigint>"))


def _numbered(shingles: Column) -> Column:
    """Shingles hashed with the count of equal ones before them, so that repeats weigh in set operations."""
    return F.transform(
        shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, F.lit(1), i), lambda x: x == h)))
    )


def _simhash(df: DataFrame) -> DataFrame:
    """Add ``fp``, the SimHash of ``words``: a bit is set if over half of the words' hashes have it."""
    df = df.withColumn("_h", F.transform("words", lambda w: F.xxhash64(w)))

    def bit(i: Column) -> Column:
        ones = F.size(F.filter("_h", lambda h: F.getbit(h, i) == 1))
        return F.when(2 * ones > F.size("_h"), F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(F.lit(0).cast("bigint"))

    zero = F.lit(0).cast("bigint")
    return df.withColumn("fp", F.aggregate(F.sequence(F.lit(0), F.lit(63)), zero, lambda a, i: a.bitwiseOR(bit(i)))).drop("_h")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Which documents hold which benchmark items: one row for each such pair, with the best place.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, ``start`` and ``length`` (in words) and ``similarity``: common over all
    five-word shingles of window and item, each counted as often as it occurs. Items and documents
    under five words, null texts and rows without an id match nothing; repeated rows match as one.
    """
    if not 1 <= radius <= 63:
        raise ValueError("radius is a number of bits from 1 to 63")
    items = benchmark.where("item_id is not null").select("item_id", terms("text").alias("words")).distinct()
    items = checkpointed(_simhash(items.where(F.size("words") >= SHINGLE)).withColumns({"length": F.size("words"), "shingles": _shingles(F.col("words"))}))
    anchors = checkpointed(items.select("length", F.posexplode("shingles").alias("place", "shingle")).distinct())

    worded = docs.where("doc_id is not null").select("doc_id", terms("text").alias("words"))
    met = worded.select("doc_id", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle")).join(small(anchors), "shingle")
    # A window that would start before the document or end after it is clipped by ``slice`` below.
    places = checkpointed(met.select("doc_id", (F.col("at") - F.col("place")).alias("start"), "length").distinct())
    within = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("length") + F.least("start", F.lit(0)))
    windows = checkpointed(
        worded.join(small(places), "doc_id").select("doc_id", "start", "length", within.alias("words")).withColumn("window", F.xxhash64("words", "length"))
    )

    looked_at = _simhash(windows.groupBy("window", "length").agg(F.first("words").alias("words")))
    looked_at = checkpointed(looked_at.withColumn("shingles", _shingles(F.col("words"))).drop("words"))
    prints = items.select("item_id", "length", F.col("fp").alias("item_fp")).distinct()
    near = looked_at.join(small(prints), "length").where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= radius)
    pairs = near.select("window", "length", "item_id", "shingles").join(
        small(items.select("item_id", "length", F.col("shingles").alias("item_shingles")), 100_000), ["item_id", "length"]
    )

    a, b = _numbered(F.col("shingles")), _numbered(F.col("item_shingles"))
    compared = (
        pairs.where(F.arrays_overlap("shingles", "item_shingles"))
        .select("window", "length", "item_id", a.alias("a"), b.alias("b"))
        .select("window", "length", "item_id", (F.size(F.array_intersect("a", "b")) / F.size(F.array_union("a", "b"))).alias("similarity"))
    )
    leaks = checkpointed(compared.where(F.col("similarity") >= min_similarity))
    best = F.max_by(F.struct("start", "length", "similarity"), F.struct("similarity", -F.col("start")))
    return (
        windows.select("doc_id", "start", "length", "window")
        .join(small(leaks), ["window", "length"])
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
