"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of whole pre-tokens, and a binary tree over the leaves holds the tokens and
characters of every subtree. An edit goes down the tree to the leaves that it touches; they are
encoded again together with as much of their neighbours as can change, and the sums on the way up are
renewed. Leaves are cut only where white space follows something else: there a pre-token starts
whatever stands around it, so the tokens of the leaves add up to those of the text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a byte-level BPE of this kind parts a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 512

TREE = "struct<leaves:int,tokens:array<int>,chars:array<int>>"
EDITS = "array<struct<start:int,end:int,text:string>>"


@cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding in a file of base64 tokens and their ranks; one per worker and file."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def is_boundary(text: str, at: int) -> bool:
    """Whether a pre-token starts at ``at`` whatever else the text holds."""
    return at in (0, len(text)) or (text[at].isspace() and not text[at - 1].isspace())


def leaf_ends(text: str, size: int = LEAF_CHARS) -> Iterator[int]:
    """Ends of leaves of about ``size`` characters; a run without white space stays whole."""
    at = 0
    while at < len(text):
        at = min(len(text), at + size)
        while not is_boundary(text, at):
            at += 1
        yield at


class CountTree:
    """Tokens and characters of each subtree: node i has the children 2i and 2i + 1, leaves come last."""

    def __init__(self, leaves: int, tokens: list[int], chars: list[int]):
        self.leaves, self.tokens, self.chars = leaves, tokens, chars
        self.first = len(tokens) // 2

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> CountTree:
        """The tree over (tokens, characters) of each leaf."""
        first = 1 << max(0, len(leaves) - 1).bit_length()
        sums = []
        for column in ([t for t, _ in leaves], [c for _, c in leaves]):
            nodes = [0] * first + column + [0] * (first - len(leaves))
            for i in range(first - 1, 0, -1):
                nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
            sums.append(nodes)
        return cls(len(leaves), *sums)

    @classmethod
    def of(cls, text: str, count) -> CountTree:
        """The tree of a text; ``count`` gives the tokens of a string."""
        ends = list(leaf_ends(text))
        return cls.over([(count(text[a:b]), b - a) for a, b in zip([0, *ends], ends)])

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at`` (the last one for the text's end) and where it starts."""
        node, start = 1, 0
        while node < self.first:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.first, start

    def put(self, leaf: int, tokens: int, chars: int) -> None:
        """Change a leaf and the sums above it."""
        node = leaf + self.first
        more_tokens, more_chars = tokens - self.tokens[node], chars - self.chars[node]
        while node:
            self.tokens[node] += more_tokens
            self.chars[node] += more_chars
            node //= 2

    def edit(self, text: str, start: int, end: int, new: str, count) -> tuple[CountTree, str, int]:
        """Replace ``text[start:end]`` by ``new``: the tree, the text, and how many characters were encoded.

        Positions outside the text are moved to its ends.
        """
        start = min(max(0, start), len(text))
        end = min(max(start, end), len(text))
        after = text[:start] + new + text[end:]
        if not self.leaves:
            tree = CountTree.of(after, count)
            return tree, after, len(after)
        first, low = self.find(start)
        last, high = self.find(end)
        high += self.chars[last + self.first]
        moved = len(after) - len(text)
        # A cut beside the edit may no longer be one; then the neighbour is encoded as well.
        while first > 0 and (low == start or not is_boundary(after, low)):
            first -= 1
            low -= self.chars[first + self.first]
        while last + 1 < self.leaves and not is_boundary(after, high + moved):
            last += 1
            high += self.chars[last + self.first]
        region = after[low : high + moved]
        if len(region) > 4 * LEAF_CHARS * (last - first + 1):
            # Much was put in: its leaves are cut anew, the others keep their counts.
            leaves = list(zip(self.tokens[self.first :], self.chars[self.first :]))[: self.leaves]
            ends = list(leaf_ends(region))
            fresh = [(count(region[a:b]), b - a) for a, b in zip([0, *ends], ends)]
            return CountTree.over(leaves[:first] + fresh + leaves[last + 1 :]), after, len(region)
        self.put(first, count(region), len(region))
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        return self, after, len(region)


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Add ``tree``, the count tree of each ``text``, and ``n_tokens``, its total.

    ``ranks`` is a rank file that every executor can read. Null and empty texts have 0 tokens.
    """

    @F.pandas_udf(TREE)
    def trees(texts: pd.Series) -> pd.DataFrame:
        encode = encoding(ranks).encode_ordinary
        built = (CountTree.of(t or "", lambda s: len(encode(s))) for t in texts)
        return pd.DataFrame([(t.leaves, t.tokens, t.chars) for t in built], columns=["leaves", "tokens", "chars"])

    return docs.withColumn("tree", trees("text")).withColumn("n_tokens", F.get("tree.tokens", F.lit(1)).cast("long"))


def apply_edits(docs: DataFrame, ranks: str) -> DataFrame:
    """Apply each document's ``edits`` in order and bring its ``tree`` and ``n_tokens`` up to date.

    ``edits`` is an array of (start, end, text): characters from ``start`` to before ``end`` of the text
    as it then is are replaced by ``text`` (null: deleted). ``text`` becomes the edited text, and
    ``n_encoded`` tells how many characters were encoded for it. Documents with null or no edits keep
    everything; a null text with edits is taken as empty.
    """
    changed = f"text string, tree {TREE}, n_encoded bigint"

    @F.pandas_udf(f"struct<{changed.replace('text string', 'text:string').replace('tree struct', 'tree:struct').replace('n_encoded bigint', 'n_encoded:bigint').replace(', ', ',')}>")
    def edited(texts: pd.Series, trees: pd.DataFrame, edits: pd.Series) -> pd.DataFrame:
        encode = encoding(ranks).encode_ordinary
        rows = []
        for text, leaves, tokens, chars, changes in zip(texts, trees.leaves, trees.tokens, trees.chars, edits):
            tree, encoded = CountTree(int(leaves), list(map(int, tokens)), list(map(int, chars))), 0
            for change in changes if changes is not None else ():
                tree, text, n = tree.edit(text or "", change["start"], change["end"], change["text"] or "", lambda s: len(encode(s)))
                encoded += n
            rows.append((text, {"leaves": tree.leaves, "tokens": tree.tokens, "chars": tree.chars}, encoded))
        return pd.DataFrame(rows, columns=["text", "tree", "n_encoded"])

    docs = docs.withColumn("_edited", edited("text", "tree", "edits"))
    return docs.withColumns(
        {
            "text": F.col("_edited.text"),
            "tree": F.col("_edited.tree"),
            "n_encoded": F.col("_edited.n_encoded"),
            "n_tokens": F.get("_edited.tree.tokens", F.lit(1)).cast("long"),
        }
    ).drop("_edited")
