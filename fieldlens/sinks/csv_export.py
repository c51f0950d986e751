"""CSV export of a whole (filtered, sorted) report.

Rows are written in parallel, sorted over all files. Each file is a CSV document of its own: it
opens with a UTF-8 byte-order mark, so that spreadsheet programs detect the encoding, and the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"
OPTIONS = {"header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": ""}


def export_csv(report: DataFrame, out_dir: str, order: list[Column] | None = None, bom: bool = True) -> None:
    """Write every row of ``report`` as CSV files into the new folder ``out_dir``.

    Values are written raw (no display formatting); fields with commas, quotes
    or line breaks are quoted, quotes doubled.
    """
    ordered = report.orderBy(*order) if order else report
    first, *rest = report.columns
    named = ordered.select(F.col(first).alias((BOM if bom else "") + first), *rest)
    named.write.mode("errorifexists").options(**OPTIONS).csv(out_dir)


def read_csv_export(spark, out_dir: str, schema) -> DataFrame:
    """Read an export back with the columns of ``schema``."""
    return spark.read.schema(schema).options(**OPTIONS, multiLine="true", enforceSchema="true").csv(out_dir)
