"""What each filter of a cascade removes, for every order in which the filters could run.

A document is described by its failure mask: which filters it fails, whatever the order. Documents
are counted by part and mask, so that a part is at most 2^k counts. From these, a decision diagram is
built: each level asks whether one filter fails, each node knows how many documents lie below it. In
the order of the levels, a filter removes what hangs on the "fails" side of the path on which all
filters before it pass. Exchanging two neighbouring levels gives the next order, until all had their turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A part has 2^k masks and k! orders of k steps.
MOST_FILTERS = 8


class Node(NamedTuple):
    """A question of the diagram; ``total`` are the counts of all documents below it, as a vector."""

    total: np.ndarray
    passes: Node | None
    fails: Node | None


class Diagram:
    """Counts by failure mask, as a decision diagram; a node is made once, however many orders contain it.

    ``counts`` maps a mask, a tuple with a truth value per filter, to a vector of counts. Branches without
    documents are None.
    """

    def __init__(self, filters: Sequence[str], counts: dict[tuple[bool, ...], np.ndarray]):
        self.order = list(filters)
        self._nodes: dict[tuple[int, int], Node] = {}
        self.root = self._build(counts, 0)

    def _build(self, counts: dict[tuple[bool, ...], np.ndarray], level: int) -> Node | None:
        if not counts:
            return None
        if level == len(self.order):
            (total,) = counts.values()
            return Node(total, None, None)
        sides = ({m: c for m, c in counts.items() if m[level] == fails} for fails in (False, True))
        return self._node(*(self._build(side, level + 1) for side in sides))

    def _node(self, passes: Node | None, fails: Node | None) -> Node | None:
        if passes is None and fails is None:
            return None
        key = (id(passes), id(fails))
        if key not in self._nodes:
            self._nodes[key] = Node(sum(n.total for n in (passes, fails) if n), passes, fails)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the next; all other levels stay as they are."""
        self.order[level : level + 2] = reversed(self.order[level : level + 2])
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: Node | None, level: int) -> Node | None:
        if node is None:
            return None
        if level:
            return self._node(self._swapped(node.passes, level - 1), self._swapped(node.fails, level - 1))
        none = Node(0, None, None)
        a, b = node.passes or none, node.fails or none
        return self._node(self._node(a.passes, b.passes), self._node(a.fails, b.fails))

    def steps(self) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Each filter in order, with the counts that it removes and those that are left after it."""
        nothing, node = 0 * self.root.total, self.root
        for name in self.order:
            fails, node = (node.fails, node.passes) if node else (None, None)
            yield name, fails.total if fails else nothing, node.total if node else nothing


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions to exchange with the next one, one after the other, to see every order of ``n`` things once."""
    if n < 2:
        return
    down = True
    for inner in [*neighbour_swaps(n - 1), None]:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if inner is not None:
            # The travelling thing now stands at one end; the others are counted without it.
            yield inner + 1 if down else inner
        down = not down


def _orders(part: str, filters: Sequence[str], counts: dict[tuple[bool, ...], np.ndarray], sums: Sequence[str]) -> pd.DataFrame:
    """All orders and steps of one part; ``counts`` holds the documents first, then ``sums``."""
    diagram, rows = Diagram(filters, counts), []
    for swap in [None, *neighbour_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = list(diagram.order)
        rows += [(order, i, name, left[0], *gone) for i, (name, gone, left) in enumerate(diagram.steps(), 1)]
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", *sums])
    by_filter = out.groupby("filter")["removed"]
    # First in order, a filter removes all that fail it; last, those that fail nothing else.
    alone = out[out.step == 1].groupby("filter")["removed"].first()
    only = out[out.step == len(filters)].groupby("filter")["removed"].first()
    out["redundant"] = out["filter"].map(alone) - out["removed"]
    out["unique_fails"] = out["filter"].map(only)
    out["shapley"] = by_filter.transform("sum")
    out.insert(0, "part", part)
    return out


def audit_filters(verdicts: DataFrame, filters: Sequence[str], sums: Sequence[str] = ()) -> DataFrame:
    """What each filter removes in each order, per part.

    ``verdicts`` has a row per document, or per group of documents that fail the same filters: ``part``
    (null counts as empty), ``documents`` (how many the row stands for), a truth value for each of
    ``filters`` (true: fails; null: passes) and a number for each of ``sums``, to be added up over the
    removed documents. Other columns are ignored. Returns for each part, each ``filter_order`` (array of
    names) and each ``step`` from 1: ``filter``, the documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (fail it, but were removed before), ``unique_fails`` (fail nothing else), ``shapley``
    (removed by it, summed over all orders), and ``sums``. A table without rows gives none.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"from 1 to {MOST_FILTERS} filters can be audited, not {len(filters)}")
    filters, sums = list(filters), list(sums)
    amounts = ["documents", *sums]
    counted = verdicts.groupBy(
        F.coalesce("part", F.lit("")).alias("part"), *(F.coalesce(f, F.lit(False)).alias(f"fails_{i}") for i, f in enumerate(filters))
    ).agg(*(F.coalesce(F.sum(a), F.lit(0)).cast("bigint").alias(f"sum_{i}") for i, a in enumerate(amounts)))

    def orders(key: tuple, masks: pd.DataFrame) -> pd.DataFrame:
        flags = masks[[f"fails_{i}" for i in range(len(filters))]].to_numpy(bool)
        values = masks[[f"sum_{i}" for i in range(len(amounts))]].to_numpy(np.int64)
        return _orders(key[0], filters, {tuple(map(bool, m)): v for m, v in zip(flags, values)}, sums)

    schema = ", ".join(
        ["part string", "filter_order array<string>", "step int", "filter string", "kept bigint", "removed bigint"]
        + [f"`{s}` bigint" for s in sums]
        + ["redundant bigint", "unique_fails bigint", "shapley bigint"]
    )
    return counted.groupBy("part").applyInPandas(orders, schema)


# Filters over whole texts ----------------------------------------------------

FEWEST_WORDS = 100
LEAST_DISTINCT = 80  # % of the words
MOST_CAPITALS = 10  # % of the characters
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
TEXT_FILTERS = ("few_words", "repeated_words", "capitals", "symbols")
_VERDICTS = ", ".join(["doc_id bigint", "part string", "digest binary", *(f"{f} boolean" for f in TEXT_FILTERS)])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which filters each text fails, and a digest that equal texts share."""
    for batch in batches:
        doc_id, part, text = batch.columns
        digests, rows = [], []
        for raw, length in zip(text.cast(pa.binary()), pc.utf8_length(text).to_pylist()):
            raw = raw.as_py()
            # Splits at exactly the space and the controls 0x09 to 0x0D.
            words = raw.split()
            capitals = len(raw) - len(raw.translate(None, CAPITALS))
            digests.append(hashlib.blake2b(raw, digest_size=16).digest())
            rows.append((
                len(words) < FEWEST_WORDS,
                100 * len(set(words)) < LEAST_DISTINCT * len(words),
                100 * capitals > MOST_CAPITALS * length,
                len(raw.translate(None, SYMBOLS)) < len(raw),
            ))
        flags = [pa.array(column, pa.bool_()) for column in zip(*rows)] or [pa.array([], pa.bool_())] * len(TEXT_FILTERS)
        yield pa.RecordBatch.from_arrays([doc_id, part, pa.array(digests, pa.binary()), *flags], ["doc_id", "part", "digest", *TEXT_FILTERS])


def judge_texts(docs: DataFrame, part: Column, labels: DataFrame, marks: Sequence[str]) -> DataFrame:
    """Documents counted by the filters that they fail, for ``audit_filters``.

    The filters are those of ``TEXT_FILTERS`` and ``copied``: the text is that of a document with a smaller
    id, anywhere in the table. ``docs`` has ``doc_id`` and ``text`` (null counts as empty); ``labels`` has
    ``doc_id`` and ``marks``, columns that are 1 for marked documents, which are summed. Documents without an
    id are never copies or marked. Rows that repeat an id and its text count as equals, none as the copy of
    another. A document with several labels is marked if any of them says so.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), part.cast("string").alias("part"), text.alias("text")).mapInArrow(_judge, _VERDICTS)
    marked = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(*(F.max((F.col(m) == 1).cast("int")).alias(m) for m in marks))
    known = judged.join(marked, "doc_id", "left").fillna(0, list(marks))
    # A text's copies may be a third of all rows: they are counted by id, then by text, and only these counts meet.
    same = ["digest", "part", *TEXT_FILTERS, *marks]
    groups = (
        known.groupBy(*same, "doc_id").agg(F.count("*").alias("n"))
        .groupBy(*same).agg(
            F.sum("n").alias("n"),
            F.coalesce(F.sum(F.when(F.col("doc_id").isNotNull(), F.col("n"))), F.lit(0)).alias("named"),
            F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"),
        )
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    copies = F.col("named") - F.when(F.col("first.doc_id") == F.col("least"), F.col("first.n")).otherwise(0)
    sides = F.array(
        F.struct(F.lit(True).alias("copied"), F.col("copies").alias("documents")),
        F.struct(F.lit(False).alias("copied"), (F.col("n") - F.col("copies")).alias("documents")),
    )
    return (
        groups.withColumn("least", least).withColumn("copies", copies)
        .select("part", *TEXT_FILTERS, *marks, F.inline(sides)).where("documents > 0")
        .withColumns({m: F.col(m) * F.col("documents") for m in marks})
    )
