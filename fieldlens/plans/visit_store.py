"""Stored visits and monthly figures that follow the export files.

A refresh compares the export files with those read before, by a digest of their rows, and works
only on the visits that changed files have lines of. Each month's visits lie in a folder of their own.
A refresh writes new folders for the months of those visits and leaves all others as they are; what
counts is the newest entry of a small table, which is added last and as one file. So readers see the
state before a refresh or the one after it, and a refresh that fails changes nothing.

Replaced folders stay until their owner removes them: ``folders()`` tells which are in use.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldlens.operators.visits import build_visits
from fieldlens.sources import ingest

FIGURES = "period date, rebuilt boolean, tc bigint, pc bigint, net decimal(18,2)"
_ENTRIES = f"version bigint, run string, {FIGURES}, folder string"
_FILES = "src_file string, rows bigint, digest decimal(38,0), second_digest decimal(38,0)"
_NUMBER = "decimal(20,0)"


def file_digests(raw: DataFrame) -> DataFrame:
    """Rows and two digests of each ``src_file``, over all columns; the order of rows doesn't count.

    Each task sums up its rows, so only a row per file and task is shuffled.
    """
    # Hashes skip nulls, so each cell also tells whether it is one.
    cells: list[Column] = [c for name in sorted(raw.columns) for c in (F.isnull(name), F.col(name))]
    return raw.groupBy("src_file").agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64(*cells).cast(_NUMBER)).cast("decimal(38,0)").alias("digest"),
        F.sum(F.xxhash64(F.lit(1), *cells).cast(_NUMBER)).cast("decimal(38,0)").alias("second_digest"),
    )


class VisitStore:
    """Visits by month under ``path``, a folder that only this class writes to."""

    def __init__(self, spark: SparkSession, path: str, periods: Sequence[date] = ingest.DEFAULT_PERIODS):
        self.spark, self.path, self.periods = spark, path, list(periods)

    def _at(self, *parts: str) -> str:
        return posixpath.join(self.path, *parts)

    def _entries(self) -> list:
        """The newest entry of each month; none before the first refresh."""
        # An empty table makes the entries readable before there are any.
        self.spark.createDataFrame([], _ENTRIES).write.mode("ignore").parquet(self._at("entries"))
        entries = self.spark.read.schema(_ENTRIES).parquet(self._at("entries"))
        newest = entries.orderBy(F.desc("version"), F.desc("run")).select("run").first()
        return entries.where(F.col("run") == newest.run).collect() if newest else []

    def _stored(self, df: DataFrame, *parts: str) -> DataFrame:
        df.write.parquet(self._at(*parts))
        return self.spark.read.schema(df.schema).parquet(self._at(*parts))

    def _visits(self, entries: list, schema: StructType) -> DataFrame:
        folders = [self._at(e.folder) for e in entries if e.folder]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def folders(self) -> list[str]:
        """The folders that hold the current visits."""
        return [self._at(e.folder) for e in self._entries() if e.folder]

    def visits(self) -> DataFrame:
        """The visits as of the last refresh, and the export files (``files``) with lines of each."""
        folders = self.folders()
        if not folders:
            raise LookupError(f"no visits are stored in {self.path}")
        return self.spark.read.parquet(*folders)

    def figures(self) -> DataFrame:
        """Visits, productive visits and value per month, and whether the last refresh rebuilt the month."""
        return self.spark.createDataFrame([tuple(e[c] for c in StructType.fromDDL(FIGURES).names) for e in self._entries()], FIGURES)

    def refresh(self, raw: DataFrame) -> DataFrame:
        """Bring the store up to date with the raw order lines; returns ``figures()``.

        A month is rebuilt if one of its visits, before or after, has a line in a file that is new, gone or
        differs in any row. Without such files nothing is written but an entry that says so.
        """
        entries, run = self._entries(), uuid.uuid4().hex
        version = 1 + max((e.version for e in entries), default=0)
        work = posixpath.join("runs", run)
        files = self._stored(file_digests(raw), work, "files")
        known = self.spark.read.schema(_FILES).parquet(self._at("runs", entries[0].run, "files")) if entries else files.where("false")
        # Small tables are stored, so that the optimizer knows their size and broadcasts none that is large.
        same = files.join(known, files.columns, "left_semi").select("src_file")
        changed = files.select("src_file").union(known.select("src_file")).distinct().join(same, "src_file", "left_anti")
        changed = self._stored(changed, work, "changed_files")

        lines = ingest.scope_periods(ingest.clean_order_lines(raw), self.periods).where("order_no is not null")
        totals = {"files": F.sort_array(F.collect_set("src_file"))}
        schema = build_visits(lines, totals=totals).schema
        old = self._visits(entries, schema)
        had = old.select("order_no", F.explode("files").alias("src_file"))
        orders = had.union(lines.select("order_no", "src_file")).join(changed, "src_file", "left_semi").select("order_no").distinct()
        orders = self._stored(orders, work, "changed_orders")

        new = self._stored(build_visits(lines.join(orders, "order_no", "left_semi"), totals=totals), work, "changed_visits")
        before = old.join(orders, "order_no", "left_semi")
        months = {r.period for r in new.select("period").union(before.select("period")).distinct().collect()}
        figures = {e.period: e.asDict() | {"rebuilt": False} for e in entries}
        if months:
            # Other visits of these months are taken over as they are stored.
            rest = self._visits([e for e in entries if e.period in months], schema).join(orders, "order_no", "left_anti")
            current = rest.unionByName(new).withColumn("month", F.col("period"))
            current.repartition("month", F.pmod(F.xxhash64("order_no"), F.lit(64))).write.partitionBy("month").parquet(self._at(work, "visits"))
            sums = self.spark.read.parquet(self._at(work, "visits")).groupBy("period").agg(
                F.count("*").alias("tc"), F.count_if("productive").alias("pc"), F.sum("net").cast("decimal(18,2)").alias("net")
            )
            figures |= {m: {"rebuilt": True} for m in months}
            figures |= {
                r.period: r.asDict() | {"rebuilt": True, "folder": posixpath.join(work, "visits", f"month={r.period}")} for r in sums.collect()
            }
        rows = [
            (version, run, m, f.get("rebuilt", False), f.get("tc", 0), f.get("pc", 0), f.get("net", Decimal(0)), f.get("folder"))
            for m in self.periods for f in [figures.get(m, {})]
        ]
        # One file: it is there as a whole or not at all.
        self.spark.createDataFrame(rows, _ENTRIES).coalesce(1).write.mode("append").parquet(self._at("entries"))
        return self.figures()
