"""One compact nested JSON document holding every report block.

A one-row report is an object in it and a capped list an array of objects in rank order. A report
with a row per person, distributor or shop is written beside the document as JSON lines, and the
document records its path and row count. Which form a report has does not depend on its size.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_ROW = "object"
ARRAY = "array"
SEPARATE = "separate"


def _ordered_array(df: DataFrame) -> DataFrame:
    """All rows as one JSON array of objects, in rank order when the report has a rank."""
    cols = df.columns
    key = (["rank"] + [c for c in cols if c != "rank"]) if "rank" in cols else cols
    arr = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in key])))
    if key != cols:
        arr = F.transform(arr, lambda s: F.struct(*[s[c].alias(c) for c in cols]))
    return df.select(F.to_json(arr, {"ignoreNullFields": "false"}).alias("j"))


def _one_object(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_document(
    spark: SparkSession,
    blocks: dict[str, dict[str, DataFrame]],
    out_dir: str,
    one_row: set[str] = frozenset(),
    growing: set[str] = frozenset(),
) -> DataFrame:
    """Write ``document.json`` (one line, compact) under ``out_dir``; returns the manifest.

    Each report has one form at any size. Those in ``one_row`` are objects. Those in ``growing``
    are written as JSON lines under ``out_dir/<block>/<report>``; the document holds their path and
    row count. The others, capped or as long as a fixed list, are arrays. Every report runs once.
    The manifest has one row per report: block, report, how it is stored and rows.
    """
    flat = [(b, n, df) for b, reports in blocks.items() for n, df in reports.items()]
    values: dict[tuple[str, str], str] = {}
    rows: dict[tuple[str, str], int] = {}
    how = {(b, n): ONE_ROW if n in one_row else SEPARATE if n in growing else ARRAY for b, n, _ in flat}
    inside = []
    for i, (b, n, df) in enumerate(flat):
        if how[b, n] == SEPARATE:
            path = posixpath.join(out_dir, b, n)
            df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
            rows[b, n] = spark.read.text(path).count()
            values[b, n] = json.dumps({"path": path, "rows": rows[b, n]}, separators=(",", ":"))
        else:
            whole = _one_object(df) if how[b, n] == ONE_ROW else _ordered_array(df)
            inside.append(whole.select(F.lit(i).alias("i"), "j"))
    for r in _union_all(inside).collect() if inside else []:
        b, n, _ = flat[r["i"]]
        values[b, n] = r["j"]
    parts = []
    for b, reports in blocks.items():
        fields = []
        for n in reports:
            v = values.get((b, n), "null" if how[b, n] == ONE_ROW else "[]")
            if (b, n) not in rows:
                held = json.loads(v)
                rows[b, n] = len(held) if how[b, n] == ARRAY else int(held is not None)
            fields.append(f"{json.dumps(n)}:{v}")
        parts.append(f"{json.dumps(b)}:{{{','.join(fields)}}}")
    document = "{" + ",".join(parts) + "}"
    spark.createDataFrame([(document,)], "value string").coalesce(1).write.mode("errorifexists").text(
        posixpath.join(out_dir, "document.json")
    )
    manifest = [(b, n, how[b, n], rows[b, n]) for b, n, _ in flat]
    return spark.createDataFrame(manifest, "block string, report string, stored string, rows bigint")


def read_document(spark: SparkSession, out_dir: str) -> DataFrame:
    """The document back as one row with one string column ``value``."""
    return spark.read.text(posixpath.join(out_dir, "document.json"))
