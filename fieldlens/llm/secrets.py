"""Secrets in texts: keyed assignments and key formats, and strings that only chance could have made.

Known formats are found by pattern. Any other run of key-like characters is put to a battery of
randomness tests against the alphabet that it seems to use: are its characters equally frequent
(chi-squared), do upper and lower halves of the alphabet alternate as often as by chance (runs),
and is a character independent of the one before (serial correlation)? Words, names and numbers
that mean something fail at least one. A secret is a string that a random source may well have
made and that language could not have: its evidence against language must pass a false-discovery
control over all strings of its text, with a bar that shorter strings find harder to pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keyword, assignment sign, value; then an access key id; then a run of hexadecimal digits.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Alphabets by the characters seen, narrowest first: name, members.
ALPHABETS = (
    ("hex", "0123456789abcdef"),
    ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("BASE36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base62", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
)
_PLACES = [(name, {c: i for i, c in enumerate(members)}, len(members)) for name, members in ALPHABETS]
# A random string fails this joint test once in a thousand times.
RANDOM_P = 0.001
FALSE_DISCOVERIES = 0.01

# How likely language goes on from one letter to the next, as -2 ln p in base 36: a row for each letter before (the last
# for none), a place for each next one. Means over English, German, French, Spanish, Italian, Polish and names in programs.
_FOLLOWS = (
    "c766da7a7a8464c7c454789b98 499b4ccb46d4ab5bf5795gce6c 4f8c5de35877cc4cf7a57efha7 "
    "4aa82ccc4cc8b84ah87b6cbe98 8966987b799574b8a34699a7b8 5eba56bf2eg7cb4bg6875gefae "
    "5abb3d774gc7955ai5784dbfdd 3ebb2deb4gd7994di7a66ebiae 6857477ecc866359b755a8bbe9 "
    "3bba2fec5c9dba49fb7b5dcfbf 3a9a3a874gb8b948e7665d8gbc 4ab83aae3eb5b95afd766bdc8d "
    "36cb3dde4gca6a45ic8a6edfag 5c65485c5daab85bdd6479dg8a b776c88c9c965396e456696cd9 "
    "4c8b4ab96kb5db47e4966edg9b 89bcaeee8efadbaca9b90d7eee 4a873a7c4faa785ae7667aag87 "
    "6c5b3ba74c88bb66cb536cag89 4dab3bd54ga9ba4ah5776eaf7a 6778588c79a66497g455eabbc8 "
    "3ccd2ccf4gfcbb4bh9bdacdece 3ca94cb63eb9b75bh77b8eab7c 695948ba4gaa7d94fb939db879 "
    "497a69ad69985664f8546b7ebb 3a9b2bb94dba986cbaa96d8d77 576567896a866675a756787cc8"
)
# A name changes between digits, capitals and small letters about once in eight characters, and has a mark once in ten.
CHANGE, MARK = 1 / 8, 1 / 10


def _letter_costs() -> list[list[float]]:
    rows = [[math.exp(-int(c, 36) / 2) for c in row] for row in _FOLLOWS.split()]
    return [[-math.log(p / sum(row)) for p in row] for row in rows]


_LETTER_COSTS = _letter_costs()


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_above(x: float, freedom: int) -> float:
    """P(chi-squared >= x) by the cube-root normal approximation."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((x / freedom) ** (1 / 3) - (1 - spread)) / math.sqrt(2 * spread))


def randomness(value: str) -> tuple[str, float, float] | None:
    """Judge one string: alphabet, p-value of "a random source made it", p-value of "language made it".

    None if no alphabet has all of its characters, or if it lacks digits or letters.
    """
    body = value.rstrip("=")
    seen = set(body)
    if not (seen & set("0123456789")) or not any(c.isalpha() for c in seen):
        return None
    fit = next(((n, p, k) for n, p, k in _PLACES if seen <= p.keys()), None)
    if fit is None:
        return None
    name, places, size = fit
    x = np.fromiter((places[c] for c in body), np.int64, len(body))
    n = len(x)
    # Uniformity, over as many equal bins as give about five characters each.
    bins = max(2, min(size, n // 5))
    counts = np.bincount(x * bins // size, minlength=bins)
    share = np.bincount(np.arange(size) * bins // size, minlength=bins) / size
    uniform = _chi_squared_above(float(((counts - n * share) ** 2 / (n * share)).sum()), bins - 1)
    high = x >= size // 2
    up = int(high.sum())
    if up in (0, n):
        return name, 0.0, 1.0
    mean = 1 + 2 * up * (n - up) / n
    deviation = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    runs = _two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / deviation)
    centred = x - x.mean()
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum() / max(1e-9, (centred**2).sum())) * math.sqrt(n))
    random_p = min(1.0, 3 * min(uniform, runs, serial))
    # Of the strings that language makes, at most one in t is t times likelier to come from chance.
    language_p = math.exp(min(0.0, -_language_cost(body) - _random_log(body, seen)))
    return name, random_p, language_p


def _random_log(body: str, seen: set[str]) -> float:
    """ln p of the string if it is drawn evenly from one of the alphabets, each as likely."""
    logs = [-len(body) * math.log(size) for _, places, size in _PLACES if seen <= places.keys()]
    # Relative to the likeliest alphabet, as the chances of long strings are too small for a number.
    return max(logs) + math.log(sum(math.exp(p - max(logs)) for p in logs) / len(_PLACES))


def _language_cost(body: str) -> float:
    """-ln p of the string if it is made like language: by its letter pairs, and how often the kind of character changes."""
    cost, kind, before = 0.0, None, 26
    for c in body:
        now = 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3
        if now == 3:
            # One of the marks + / _ -, after which any kind may follow.
            cost, kind, before = cost - math.log(MARK / 4), None, 26
            continue
        cost -= math.log((1 - MARK) * (1 / 3 if kind is None else 1 - CHANGE if now == kind else CHANGE / 2))
        if now:
            letter = ord(c.lower()) - 97
            cost += _LETTER_COSTS[before][letter]
            before = letter
        else:
            cost, before = cost + math.log(10), 26
        kind = now
    return cost


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans of strings that pass as random and that language is ruled out for.

    Benjamini and Hochberg's step-up rule holds the expected share of false finds among a text's
    strings below ``FALSE_DISCOVERIES``; as the evidence grows with length, short strings need more.
    """
    tested = []
    for m in CANDIDATE.finditer(text):
        judged = randomness(m[0])
        if judged:
            tested.append((judged[2] if judged[1] >= RANDOM_P else 1.0, m.start(), m.end()))
    tested.sort()
    passed = max((i for i, t in enumerate(tested, 1) if t[0] <= FALSE_DISCOVERIES * i / len(tested)), default=0)
    return [(start, end) for _, start, end in tested[:passed]]


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of one text as (kind, start, end), by start and then kind; code points, end exclusive.

    A random string that lies inside a span found by pattern is not told again.
    """
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    found += [("random", a, b) for a, b in random_strings(text) if not any(s <= a and b <= e for _, s, e in known)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def secret_spans(text: Column | str) -> Column:
    """The secrets of a text column: array of (kind, start, end); none for null and empty texts."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), f)) for f in find_secrets(t)] for t in texts], dtype=object)

    return spans(text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to documents with a ``text``: every span found, in order. Rows are judged alone,
    so repeated rows and rows without an id are no special case."""
    return docs.withColumn("secrets", secret_spans("text"))


def _masked(text: str | None, mask: str) -> str | None:
    found = find_secrets(text)
    if not found:
        return text
    out, at = [], 0
    for start, end in _merged((s, e) for _, s, e in found):
        out += [text[at:start], mask]
        at = end
    return "".join([*out, text[at:]])


def _merged(spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Overlapping spans, given by start, as one."""
    last: tuple[int, int] | None = None
    for start, end in spans:
        if last and start < last[1]:
            last = (last[0], max(last[1], end))
        else:
            if last:
                yield last
            last = (start, end)
    if last:
        yield last


def mask_secrets(text: Column | str, mask: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mask``; texts without any, and nulls, stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, mask) for t in texts], dtype=object)

    return masked(text)
