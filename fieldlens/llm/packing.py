"""Packing tokenized documents into training sequences of a fixed length.

Each task reads its documents once and holds a fixed number of open sequences. A document goes
where it leaves the least room; when no open sequence has room for it, the fullest is closed. What
is still open at the end of a task is merged with the leftovers of other tasks in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.common import stored
from fieldlens.llm.tokenizing import encoder

LENGTH = 2048
OPEN_SEQUENCES = 64
END_ID = 1
# A gap of at least this many tokens is filled with a cut from the next document before a sequence closes.
LEAST_CUT = 16
# Tasks whose leftovers are merged together: few enough to bound a merging task, enough to leave few gaps.
MERGED_TASKS = 4

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, closed boolean"


@dataclass
class Piece:
    """Part of a document: its ids (little-endian unsigned 32-bit) and where they start in it."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


@dataclass
class Sequence:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)


class Packer:
    """Bounded-space best fit; ``emit`` gets each sequence as it closes."""

    def __init__(self, emit: Callable[[Sequence, bool], None], length: int = LENGTH, most_open: int = OPEN_SEQUENCES, least_cut: int = LEAST_CUT):
        self.emit, self.length, self.most_open, self.least_cut = emit, length, most_open, least_cut
        self.open: list[Sequence] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.length:
            full = Sequence()
            full.add(self._head(piece, self.length))
            self.emit(full, True)
            piece = self._tail(piece, self.length)
        while len(piece.ids):
            room = [s for s in self.open if self.length - s.used >= len(piece.ids)]
            if room:
                best = max(room, key=lambda s: s.used)
                best.add(piece)
                if best.used == self.length:
                    self._close(best)
                return
            if len(self.open) < self.most_open:
                self.open.append(Sequence())
                continue
            fullest = max(self.open, key=lambda s: s.used)
            gap = self.length - fullest.used
            if gap >= self.least_cut:
                fullest.add(self._head(piece, gap))
                piece = self._tail(piece, gap)
            self._close(fullest)

    def finish(self, closed: bool) -> None:
        """Emit what is open; ``closed`` says whether it stays as it is or may be merged further."""
        for s in self.open:
            self.emit(s, closed)
        self.open = []

    def merge(self) -> None:
        """Pour the emptiest open sequences into the others until no more than one has a real gap."""
        order = sorted(self.open, key=lambda s: s.used)
        while len(order) > 1:
            target = order[-1]
            gap = self.length - target.used
            if gap < self.least_cut:
                order.pop()
                continue
            source = order[0]
            piece = source.pieces.pop()
            source.used -= len(piece.ids)
            target.add(self._head(piece, gap))
            if len(piece.ids) > gap:
                source.add(self._tail(piece, gap))
            if not source.pieces:
                order.pop(0)
                self.open.remove(source)
        # The last one is cut at powers of two, which need no padding.
        for last in order:
            self.open.remove(last)
            rest = last.pieces
            while rest:
                size = 1 << (sum(len(p.ids) for p in rest).bit_length() - 1)
                part = Sequence()
                while part.used < size:
                    piece, need = rest.pop(0), size - part.used
                    part.add(self._head(piece, need))
                    if len(piece.ids) > need:
                        rest.insert(0, self._tail(piece, need))
                self.open.append(part)

    def _close(self, sequence: Sequence) -> None:
        self.open.remove(sequence)
        self.emit(sequence, True)

    @staticmethod
    def _head(piece: Piece, n: int) -> Piece:
        return Piece(piece.doc_id, piece.start, piece.ids[:n], piece.doc_tokens)

    @staticmethod
    def _tail(piece: Piece, n: int) -> Piece:
        return Piece(piece.doc_id, piece.start + n, piece.ids[n:], piece.doc_tokens)


class _Output:
    """Rows of closed sequences, numbered within the task, handed on in batches of a few MB."""

    def __init__(self, task: int):
        self.rows: list[tuple] = []
        self.next_id = task << 32
        self.size = 0

    def __call__(self, sequence: Sequence, closed: bool) -> None:
        offset = 0
        for p in sequence.pieces:
            self.rows.append((p.doc_id, p.start, p.ids.tobytes(), p.doc_tokens, self.next_id, offset, closed))
            offset += len(p.ids)
        self.next_id += 1
        self.size += 4 * offset

    def batches(self, least: int = 8_000_000) -> Iterator[pa.RecordBatch]:
        if self.rows and self.size >= least:
            types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            names = ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "closed")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.rows), types)], names)
            self.rows, self.size = [], 0


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = LENGTH,
    most_open: int = OPEN_SEQUENCES,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``length`` tokens.

    Needs ``doc_id`` and ``text``; ``tokenizer`` is a tokenizer file that every executor can read.
    Each document ends in ``end_id``, so null and empty texts are one token. Returns a row per piece:
    ``doc_id``, ``start`` (ids of its document before it), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there). A piece is cut off only where a
    document is longer than a sequence or fills a gap. Gaps of a few tokens stay at the end of
    sequences; the ends of merged leftovers are sequences of a power of two. Repeated rows and rows
    without an id are packed as documents of their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, out, packer = encoder(tokenizer), None, None
        end = np.array([end_id], "<u4")
        for batch in batches:
            for task, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                if packer is None:
                    out = _Output(task.as_py())
                    packer = Packer(out, length, most_open)
                ids = np.concatenate([words.encode(text.as_py()), end])
                packer.add(Piece(doc_id.as_py(), 0, ids, len(ids)))
                yield from out.batches()
        if packer:
            packer.finish(closed=False)
            yield from out.batches(0)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, packer = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if packer is None:
                    # Above the numbers of all first tasks.
                    out = _Output((1 << 30) + row["task"])
                    packer = Packer(out, length, most_open)
                packer.add(Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4"), row["doc_tokens"]))
                yield from out.batches()
        if packer:
            packer.merge()
            packer.finish(closed=True)
            yield from out.batches(0)

    first = docs.select(F.spark_partition_id().alias("task"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = stored(first.mapInArrow(pack, PIECES), "packed")
    group = F.floor(F.shiftright("sequence_id", 32) / MERGED_TASKS)
    left = packed.where("not closed").withColumn("_group", group)
    merged = left.repartition("_group").sortWithinPartitions("_group", "sequence_id", "offset").select(
        F.spark_partition_id().alias("task"), "doc_id", "start", "ids", "doc_tokens"
    )
    return packed.where("closed").unionByName(merged.mapInArrow(merge, PIECES)).drop("closed")
