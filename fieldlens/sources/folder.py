"""Loading a folder of export files as they were downloaded: CSV with a header, any split and column order.

Required exports are told by file name, the optional product exports by their header. Files of one
kind are merged by column name and written as one table, so the folder of tables can be read like
any other (``fieldlens.plans.exports.Exports``).
"""

from __future__ import annotations

import csv
import re
import warnings
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.columns import to_amount, unarmour
from fieldlens.sources.discover import DEFAULT_KINDS, classify_exports, discover_exports
from fieldlens.sources.tables import RAW_COLUMNS, export_path

# Cells may hold line breaks, so a file is read by one task.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}
# What the classifier calls the optional exports, and their tables.
OPTIONAL_TABLES = {"upc": "upc_report", "sku": "sku_lines", "summary": "channel_summary"}
# The columns whose sum shows that a kind was loaded whole.
MEASURES = {
    "order_lines": ["net_value"],
    "outlets": [],
    "staff": [],
    "beats": ["mapped_outlets"],
    "productivity": ["total_present"],
    "beat_coverage": ["net_sale_value"],
    "upc_report": ["april_upc", "may_upc", "june_upc", "july_upc", "august_upc"],
    "sku_lines": ["net_value_order"],
    "channel_summary": ["net_value"],
}


def _file(part: str) -> Column:
    """The ``path`` or ``name`` of a row's file, without the escapes (such as %20) that Spark puts in."""
    return F.url_decode(F.replace(f"_metadata.file_{part}", F.lit("+"), F.lit("%2B")))


def header_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``path``, ``name`` and first line (``header``) of every file; files without a line are left out."""
    lines = spark.read.option("pathGlobFilter", glob).text(folder).where("_metadata.file_block_start = 0")
    numbered = lines.select(
        _file("path").alias("path"), _file("name").alias("name"), "value", F.monotonically_increasing_id().alias("line")
    )
    first = F.regexp_replace(F.min_by("value", "line"), r"^\x{FEFF}", "")
    return numbered.groupBy("path", "name").agg(first.alias("header"))


def header_cells(headers: DataFrame) -> DataFrame:
    """The cells of each header line, in the form that ``classify_exports`` takes."""
    cell = F.explode(F.split("header", ","))
    return headers.select(F.col("path").alias("file"), F.lit(1).alias("row"), cell.alias("cell")).withColumn(
        "cell", F.btrim("cell", F.lit('" '))
    )


def kinds_of_files(headers: DataFrame) -> DataFrame:
    """Add ``kind``, the table that a file belongs to; files of no known kind are left out.

    Raises ``MissingExportError`` when a required kind has no file.
    """
    required = [replace(k, take="all") for k in DEFAULT_KINDS if k.required]
    named = discover_exports(headers, required).select("path", F.col("kind").alias("_named"))
    table = reduce(lambda c, t: F.when(F.col("kind") == t[0], t[1]).otherwise(c), OPTIONAL_TABLES.items(), F.lit(None))
    told = classify_exports(header_cells(headers)).select(F.col("file").alias("path"), table.alias("_told"))
    both = headers.join(named, "path", "left").join(told, "path", "left")
    return both.withColumn("kind", F.coalesce("_named", "_told")).where("kind is not null").drop("_named", "_told")


def column_names(header: str) -> list[str]:
    """Header labels as column names: ``Net Value (Order)`` becomes ``net_value_order``."""
    labels = next(csv.reader([header]))
    return [re.sub(r"[^a-z0-9]+", "_", label.lower()).strip("_") for label in labels]


def _merged(spark: SparkSession, kind: str, layouts: list[tuple[str, list[str]]]) -> DataFrame:
    """All files of a kind as one table of text cells; a column that a file lacks is null there."""
    wanted, parts, seen = RAW_COLUMNS[kind], [], {"src_file"}
    for header, paths in layouts:
        names = column_names(header)
        seen.update(names)
        # A label that stands twice counts where it stands first.
        places = {name: i for i, name in reversed(list(enumerate(names)))}
        read = spark.read.options(**CSV_OPTIONS).schema(", ".join(f"_c{i} string" for i in range(len(names)))).csv(paths)

        def cell(name: str) -> Column:
            if name in places:
                return F.col(f"_c{places[name]}").cast("bigint" if name == "src_row" else "string")
            return _file("name") if name == "src_file" else F.lit(None).cast("bigint" if name == "src_row" else "string")

        parts.append(read.select(*(cell(name).alias(name) for name in wanted)))
    absent = sorted(set(wanted) - seen)
    if absent:
        warnings.warn(f"no {kind} file has the columns {absent}", stacklevel=3)
    return reduce(DataFrame.unionByName, parts)


def load_export_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Load the CSV exports in ``folder`` and write a table for each kind below the new folder ``out_dir``.

    Returns a row per kind: ``kind``, ``files``, ``rows`` and ``total``, the sum of the kind's measure
    (null where it has none). Optional exports may be absent: no table is written, and the row has zeros.
    """
    files = kinds_of_files(header_lines(spark, folder))
    layouts: dict[str, list[tuple[str, list[str]]]] = {}
    for r in files.groupBy("kind", "header").agg(F.collect_list("path").alias("paths")).collect():
        layouts.setdefault(r.kind, []).append((r.header, r.paths))
    loaded = []
    for kind, measures in MEASURES.items():
        amount = sum((to_amount(unarmour(c)) for c in measures), F.lit(0.0))
        total = F.coalesce(F.sum(amount), F.lit(0.0)) if measures else F.lit(None).cast("double")
        if kind in layouts:
            _merged(spark, kind, layouts[kind]).write.parquet(export_path(out_dir, kind))
            table = spark.read.parquet(export_path(out_dir, kind))
            found = sum(len(paths) for _, paths in layouts[kind])
        else:
            table, found = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS[kind])), 0
        counts = table.agg(F.count(F.lit(1)).alias("rows"), total.alias("total"))
        loaded.append(counts.select(F.lit(kind).alias("kind"), F.lit(found).cast("bigint").alias("files"), "rows", "total"))
    return reduce(DataFrame.unionByName, loaded)
