"""Near-duplicate documents by SimHash, found through one-wildcard signatures.

A fingerprint of 64 bits is cut into two halves. If two fingerprints differ in at most three
bits, one of the halves differs in at most one. So each fingerprint is filed under 64
signatures: each half with one of its 32 bits left out. Fingerprints that share a signature
meet and are compared in full. Equal fingerprints (exact copies) are one entry from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import checkpointed
from fieldlens.llm.components import connected_components

HASH_SEED = 42
MAX_BITS = 3
SHINGLE_WORDS = 3
# Signatures shared by more fingerprints than this link them by a spanning forest, not pair by pair.
FEW = 8

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_PLANES = np.arange(8, dtype=np.uint64)
_LANES = np.uint64(0x0101010101010101)


def fingerprint_bits(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer.

    A-Z are lower-cased; words are what stands between white space; each run of
    ``shingle_words`` words, repeats included, votes with its hash. A bit is set if over half of
    the hashes have it. A shorter text votes once, as a whole; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    # Bit p + 8 * k is counted in byte k of plane p; a byte holds the sum of up to 255 hashes.
    planes = (hashes[:, None] >> _PLANES) & _LANES
    sums = np.add.reduceat(planes, np.arange(0, n, 255)).astype("<u8").view(np.uint8).reshape(-1, 8, 8)
    ones = sums.sum(axis=0, dtype=np.int64)
    bits = (2 * ones > n).T.reshape(64)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column (see ``fingerprint_bits``), as a bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_bits(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def signatures(prints: DataFrame) -> DataFrame:
    """File each ``fp`` under 64 signatures: position of the left-out bit, and its half without that bit."""
    filed = prints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("p"))
    half = F.expr("shiftright(fp, IF(p < 32, 0, 32)) & 4294967295")
    return filed.select(
        (F.shiftleft(F.col("p").cast("bigint"), 32).bitwiseOR(half.bitwiseAND(F.expr("~shiftleft(1L, p % 32)")))).alias("key"), "fp"
    )


def _close(a: np.ndarray, b: np.ndarray, key: np.ndarray, most: int) -> np.ndarray:
    """Whether a and b differ in at most ``most`` bits and this signature is the one to say so.

    A pair that differs in the left-out bit is told by that signature, a pair with equal halves by
    the first signature of the half; so no other signature repeats it.
    """
    differ = a ^ b
    position = (key >> 32).astype(np.uint64)
    at_bit = (differ >> position) & np.uint64(1) == 1
    return (np.bitwise_count(differ) <= most) & (at_bit | (position % np.uint64(32) == 0))


def _forest(prints: np.ndarray, key: np.int64, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is close in one signature's fingerprints, at most one per fingerprint."""
    rest = prints
    while rest.size:
        reached, rest = [rest[:1]], rest[1:]
        while reached and rest.size:
            group = reached.pop()
            for i in range(group.size):
                near = _close(group[i], rest, key, most)
                if near.any():
                    found = rest[near]
                    yield np.broadcast_to(group[i], found.shape), found
                    reached.append(found)
                    rest = rest[~near]


def _links_of(keys: np.ndarray, prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, keys.size])
    for i in np.flatnonzero(sizes > FEW):
        at = slice(starts[i], starts[i] + sizes[i])
        yield from _forest(prints[at], keys[starts[i]], most)
    few = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
    keys, prints = keys[few], prints[few]
    for step in range(1, FEW):
        met = keys[step:] == keys[:-step]
        a, b = prints[:-step][met], prints[step:][met]
        near = _close(a, b, keys[step:][met], most)
        yield a[near], b[near]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``fp``: every two that differ in at most
    ``max_bits`` (up to 3) bits are joined by a link or a path of links."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one free bit each find up to 3 differing bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the signature that the last batch ended in

        def out(keys: np.ndarray, fps: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in _links_of(keys, fps, max_bits):
                if a.size:
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in map(np.ascontiguousarray, (a, b))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, fps = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not held or keys[-1] != held[0][0][0]:
                held.append((keys, fps))
                keys, fps = (np.concatenate(x) for x in zip(*held))
                cut = np.searchsorted(keys, keys[-1])
                if cut:
                    yield from out(keys[:cut], fps[:cut])
                held = [(keys[cut:], fps[cut:])]
            else:
                held.append((keys, fps))
        if held:
            yield from out(*(np.concatenate(x) for x in zip(*held)))

    # Sorted by both, so that a task that is run again finds the same links.
    met = signatures(prints).repartition("key").sortWithinPartitions("key", "fp")
    return met.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``fp`` (the
    fingerprint as a bigint) and ``component_id``, the smallest ``doc_id`` of the group. Texts that
    are null, empty or only white space have fingerprint 0 and are linked like any other. A row
    without an id belongs to its group but never names it; a group of such rows only has a null name.
    """
    marked = checkpointed(docs.select("doc_id", fingerprint("text", shingle_words).alias("fp")))
    prints = checkpointed(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    links = near_links(prints, max_bits)
    groups = connected_components(links).withColumnRenamed("node", "_fp")
    named = checkpointed(prints.join(groups, prints.fp == groups._fp, "left").select("fp", "first", F.coalesce("component", "fp").alias("_group")))
    names = checkpointed(named.groupBy("_group").agg(F.min("first").alias("component_id")))
    by_print = checkpointed(named.join(names, "_group").select(F.col("fp").alias("_fp"), "component_id"))
    return marked.join(by_print, marked.fp == by_print._fp).select("doc_id", "fp", "component_id")
