"""Reading raw exports and turning them into typed, cleaned tables."""

from fieldlens.sources.tables import RAW_COLUMNS, read_export
from fieldlens.sources.ingest import (
    clean_beat_coverage,
    clean_beats,
    clean_channel_summary,
    clean_order_lines,
    clean_outlets,
    clean_productivity,
    clean_sku_lines,
    clean_staff,
    clean_upc_report,
    scope_periods,
)

__all__ = [
    "RAW_COLUMNS",
    "read_export",
    "clean_beat_coverage",
    "clean_beats",
    "clean_channel_summary",
    "clean_order_lines",
    "clean_outlets",
    "clean_productivity",
    "clean_sku_lines",
    "clean_staff",
    "clean_upc_report",
    "scope_periods",
]
