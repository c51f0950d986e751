"""Dashboard-style filtering of any report: equality filters, free-text search, sort and row cap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_report(
    report: DataFrame,
    equals: Mapping[str, object] | None = None,
    search: str | None = None,
    search_columns: Sequence[str] | None = None,
    sort: Sequence[tuple[str, bool]] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Filter, search, sort and cap a report.

    * ``equals``: column -> value; an empty or ``None`` value means no filter.
    * ``search``: case-insensitive substring over ``search_columns`` (default:
      every string column); a row matches when any column contains it.
    * ``sort``: (column, ascending) pairs, applied in order.
    * ``limit``: row cap (``None`` keeps every row).
    """
    df = report
    for col, value in (equals or {}).items():
        if value is None or value == "":
            continue
        df = df.filter(F.col(col) == F.lit(value))
    if search:
        cols = list(search_columns) if search_columns else [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        needle = search.lower()
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.coalesce(F.lower(F.col(c).cast("string")).contains(needle), F.lit(False))
        df = df.filter(cond)
    if sort:
        df = df.orderBy(*[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in sort])
    if limit is not None:
        df = df.limit(limit)
    return df
