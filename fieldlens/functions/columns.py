"""Column expressions for cleaning raw export cells and for report arithmetic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs on the executors.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped around text cells: the ASCII controls, the separators
# 0x1C-0x1F, NEL and every Unicode space separator (no-break space included).
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]"
# The same characters as a literal set, for the regex-free ``btrim``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# English month names, January first; reporting months carry no year.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

NUMBER_TYPE = "decimal(38,6)"
MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (Unicode included); null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Null becomes ``""``; surrounding white space (Unicode included) is removed."""
    return F.coalesce(strip_space(c), F.lit(""))


def label_blank(c: Column | str, label: str) -> Column:
    """Replace an empty string with a sentinel label."""
    c = _col(c)
    return F.when(c == "", F.lit(label)).otherwise(c)


def unarmour(c: Column | str) -> Column:
    """Return the inside of a cell written as ``="value"`` (outer spaces allowed).

    Spreadsheet-safe CSV exports wrap cells this way; other cells pass through.
    """
    c = _col(c)
    trimmed = strip_space(c)
    return F.when(trimmed.rlike(r'^="(?s:.*)"$'), F.regexp_extract(trimmed, r'^="((?s:.*))"$', 1)).otherwise(c)


def to_number(c: Column | str, kind: str = NUMBER_TYPE) -> Column:
    """The trimmed cell as an exact decimal of type ``kind``, rounded once; 0 when it is no number or too large.

    Thousands separators, ``NaN``, ``n/a``, blanks and nulls all give 0, like a
    coercing numeric parse of the export.
    """
    t = strip_space(c)
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast(kind)), F.lit(0).cast(kind))


def to_money(c: Column | str) -> Column:
    """A money cell as ``decimal(18,2)`` (sums stay exact whatever the partitioning); 0 if too large."""
    return to_number(c, MONEY_TYPE)


def to_amount(c: Column | str) -> Column:
    """A count or quantity cell as double, read straight from the text; 0 when it is no number."""
    t = strip_space(c)
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")), F.lit(0.0))


def to_flag(c: Column | str) -> Column:
    """True only for ``true`` in any case, with no trimming; null is false."""
    return F.coalesce(F.lower(_col(c)) == "true", F.lit(False))


def month_start(name: Column | str, year: int = 2026) -> Column:
    """First day of the month named exactly (English) in ``year``; null otherwise."""
    # A lookup mentions the cell once; a chain of conditions would trim it for every month.
    dates = F.map_from_arrays(
        F.array(*map(F.lit, MONTH_NAMES)), F.array(*(F.lit(date(year, m, 1)) for m in range(1, 13)))
    )
    return F.try_element_at(dates, _col(name))


def ratio(n: Column | str, d: Column | str, digits: int) -> Column:
    """``n / d`` rounded half to even, 0 when ``d`` is 0 or null."""
    n, d = _col(n).cast("double"), _col(d).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.bround(n / d, digits))


def pct(n: Column | str, d: Column | str, digits: int = 1) -> Column:
    """``n / d * 100`` rounded half to even, 0 when ``d`` is 0 or null."""
    n, d = _col(n).cast("double"), _col(d).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.bround(n / d * 100, digits))
