"""Cleaned tables of one export folder, built lazily and shared between reports.

``Exports(spark, root)`` reads each raw export at most once per plan and
exposes the cleaned tables, the in-scope order lines, the visit grain and the
product-line grain. Reports take these DataFrames; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import people
from fieldlens.operators.visits import build_product_lines, build_visits
from fieldlens.sources import ingest
from fieldlens.sources.tables import RAW_COLUMNS, read_export


class Exports:
    """The cleaned tables of the raw exports under ``root``."""

    def __init__(self, spark: SparkSession, root: str, periods=ingest.DEFAULT_PERIODS):
        self.spark = spark
        self.root = root
        self.periods = tuple(periods)

    def has(self, kind: str) -> bool:
        """Whether the export exists under ``root`` and holds at least one row."""
        try:
            return not read_export(self.spark, self.root, kind).isEmpty()
        except AnalysisException:
            return False

    def raw(self, kind: str, columns: list[str] | None = None) -> DataFrame:
        return read_export(self.spark, self.root, kind, columns)

    @cached_property
    def order_lines(self) -> DataFrame:
        return ingest.clean_order_lines(self.raw("order_lines"))

    @cached_property
    def scoped_lines(self) -> DataFrame:
        """Order lines of the reporting months (filter pushed into the scan's projection)."""
        return ingest.scope_periods(self.order_lines, self.periods)

    @cached_property
    def visits(self) -> DataFrame:
        return build_visits(self.scoped_lines)

    @cached_property
    def rep_figures(self) -> DataFrame:
        return people.rep_figures(self.visits, self.scoped_productivity)

    @cached_property
    def product_lines(self) -> DataFrame:
        return build_product_lines(self.scoped_lines)

    @cached_property
    def outlets(self) -> DataFrame:
        return ingest.clean_outlets(self.raw("outlets"))

    @cached_property
    def staff(self) -> DataFrame:
        return ingest.clean_staff(self.raw("staff"))

    @cached_property
    def beats(self) -> DataFrame:
        return ingest.clean_beats(self.raw("beats"))

    @cached_property
    def productivity(self) -> DataFrame:
        return ingest.clean_productivity(self.raw("productivity"))

    @cached_property
    def scoped_productivity(self) -> DataFrame:
        return ingest.scope_periods(self.productivity, self.periods)

    @cached_property
    def beat_coverage(self) -> DataFrame:
        return ingest.clean_beat_coverage(self.raw("beat_coverage"))

    @cached_property
    def upc(self) -> DataFrame:
        return ingest.clean_upc_report(self.raw("upc_report"))

    @cached_property
    def sku_lines(self) -> DataFrame:
        return ingest.clean_sku_lines(self.raw("sku_lines"))

    @cached_property
    def raw_channel_summary(self) -> DataFrame:
        """Raw shop channel totals; without rows when the export was not supplied."""
        if self.has("channel_summary"):
            return self.raw("channel_summary")
        return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS["channel_summary"]))

    @cached_property
    def channel_summary(self) -> DataFrame:
        return ingest.clean_channel_summary(self.raw_channel_summary)

    def national_net(self):
        """Summed visit value, as a scalar-subquery column."""
        return self.visits.select(F.coalesce(F.sum("net"), F.lit(0))).scalar()
