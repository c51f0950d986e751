"""Compare a Spark report with check SQL run by DuckDB over the same Parquet exports."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

KINDS = (
    "order_lines", "outlets", "staff", "beats", "productivity", "beat_coverage", "upc_report", "sku_lines",
    "channel_summary",
)


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``odd``...) under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(sql: str, root: str):
    con = duckdb.connect()
    for k in KINDS:
        con.execute(f"CREATE VIEW {k} AS SELECT * FROM read_parquet('{os.path.join(root, k + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(df, sql: str, root: str) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    cols, expected = run_sql(sql, root)
    got_rows = [tuple(r) for r in df.collect()]
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark {df.columns} sql {cols}")
        return problems
    if len(got_rows) != len(expected):
        problems.append(f"row count: spark {len(got_rows)} sql {len(expected)}")
    g = sorted((tuple(_norm(x) for x in r) for r in got_rows), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    from collections import Counter

    gc, ec = Counter(g), Counter(e)
    missing = list((ec - gc).elements())
    extra = list((gc - ec).elements())
    if missing or extra:
        problems.append(f"{len(missing)} rows only in sql, e.g. {missing[:3]}; {len(extra)} only in spark, e.g. {extra[:3]}")
    return problems
