"""Finding and classifying export files.

``list_files`` lists a folder with Spark (only paths are read, never file
contents). ``discover_exports`` picks, per export kind, the files whose names
match the kind's pattern in sorted order: all of them, or only the first.
``classify_exports`` tells the optional product-performance exports apart by
the header cells of their first two rows.
"""

from __future__ import annotations

import fnmatch
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExportKind:
    kind: str
    pattern: str  # shell-style file-name pattern
    take: str  # "all" or "first"
    required: bool


# File-name patterns of the sales-force exports, as the exporting system names them.
DEFAULT_KINDS: tuple[ExportKind, ...] = (
    ExportKind("order_lines", "Secondary_Order_Dump*", "all", True),
    ExportKind("outlets", "Outlet_Dump_GeoHierarchy*", "first", True),
    ExportKind("staff", "*_Users*", "first", True),
    ExportKind("beats", "*_Beats*", "first", True),
    ExportKind("productivity", "Employee_Productivity_Report*", "all", True),
    ExportKind("beat_coverage", "Beat_Visit_Coverage*", "first", True),
    ExportKind("product_performance", "*ProductPerformance*", "all", False),
)

# Header cells that identify the optional product-performance exports, in priority order.
CLASSIFY_MARKERS: tuple[tuple[str, str], ...] = (
    ("L2Position User", "upc"),
    ("Visit Id", "sku"),
    ("Shop Channel", "summary"),
)


class MissingExportError(FileNotFoundError):
    pass


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """File names (``name``) and full paths (``path``) under ``folder``; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("name"))


def discover_exports(files: DataFrame, kinds=DEFAULT_KINDS, strict: bool = True) -> DataFrame:
    """Files per export kind in sorted name order, with their position.

    ``files`` needs a ``name`` column (and optionally ``path``). A kind taking
    ``first`` keeps only its alphabetically first file. With ``strict``, a
    required kind without any file raises ``MissingExportError``; otherwise it
    appears as one row with a null name and ``found`` false.
    """
    spark = files.sparkSession
    if "path" not in files.columns:
        files = files.withColumn("path", F.col("name"))
    names = files.select("name", "path").distinct()
    spec = spark.createDataFrame(
        [(k.kind, fnmatch.translate(k.pattern), k.take, k.required) for k in kinds],
        "kind string, regex string, take string, required boolean",
    )
    # Few kinds (a fixed list): each kind's pattern is tested on every name.
    matched = names.join(F.broadcast(spec), F.expr("regexp_like(name, regex)"))
    ranked = matched.withColumn("position", F.row_number().over(Window.partitionBy("kind").orderBy("name")))
    kept = ranked.filter((F.col("take") == "all") | (F.col("position") == 1))
    found = kept.select("kind", "name", "path", "position", "required", F.lit(True).alias("found"))
    missing = spec.join(kept.select("kind").distinct(), "kind", "left_anti").select(
        "kind", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("int").alias("position"), "required", F.lit(False).alias("found"),
    )
    result = found.unionByName(missing)
    if strict:
        absent = [r["kind"] for r in missing.filter("required").select("kind").collect()]
        if absent:
            raise MissingExportError(f"no export file for required kinds: {absent}")
    return result


def classify_exports(header_cells: DataFrame, markers=CLASSIFY_MARKERS) -> DataFrame:
    """Kind of each file from the cells of its first two rows.

    ``header_cells`` has ``file``, ``row`` (1-based sheet row) and ``cell``.
    Cells are compared after trimming; the first marker found in priority
    order decides, and files with none get a null kind (skipped by readers).
    """
    # Only cells of the first two rows are gathered, so each set stays small.
    top_cell = F.when(F.col("row") <= 2, F.trim(F.col("cell").cast("string")))
    per_file = header_cells.groupBy("file").agg(F.collect_set(top_cell).alias("_cells"))
    kind = F.lit(None).cast("string")
    for cell, label in reversed(markers):
        kind = F.when(F.array_contains("_cells", cell), F.lit(label)).otherwise(kind)
    return per_file.select("file", kind.alias("kind"))
