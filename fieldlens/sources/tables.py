"""Raw export tables as they land in a folder of Parquet files.

Each export kind is one Parquet dataset named after the kind, holding the
sheet cells as text plus the lineage columns ``src_file`` and ``src_row``
(the export file and sheet row, which give file order). Only the columns a
report needs are selected, so Parquet column pruning and filter pushdown reach
the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Columns each raw export must carry.
RAW_COLUMNS: dict[str, list[str]] = {
    "order_lines": [
        "src_file", "src_row", "order_no", "order_date", "period", "zone", "region",
        "outlet_erp_id", "outlet_type", "user_name", "user_position_level", "product",
        "primary_category", "secondary_category", "product_division", "beat", "order_type",
        "net_value", "qty_std_unit", "no_sales_reason_category", "no_sales_reason",
    ],
    "outlets": [
        "outlet_erp_id", "outlet_name", "zone", "region", "territory", "outlets_type",
        "outlets_channel", "src_file", "src_row",
    ],
    "staff": [
        "user_name", "is_active", "is_field", "doj", "designation", "position_level",
        "region", "position",
    ],
    "beats": ["beat_name", "zone", "distributor", "is_active", "mapped_outlets"],
    "productivity": [
        "src_file", "src_row", "user", "zone", "region", "position_of_employee", "user_status",
        "tc", "pc", "total_present", "absent", "count_retailing_days", "count_total_days",
    ],
    "beat_coverage": ["src_file", "src_row", "beats", "zone", "net_sale_value", "visits"],
    "upc_report": [
        "src_file", "src_row", "l2position_user", "rep_code", "l1position_user", "product",
        "april_upc", "may_upc", "june_upc", "july_upc", "august_upc",
    ],
    "sku_lines": [
        "src_file", "src_row", "visit_id", "date", "l1position_user", "distributor", "beats",
        "shop", "product_name", "order_in_unit", "net_value_order",
    ],
    "channel_summary": ["shop_channel", "primary_category", "net_value", "outlets"],
}

# Columns a report may do without: user status is absent from some
# productivity exports.
OPTIONAL_COLUMNS: dict[str, set[str]] = {"productivity": {"user_status"}}


def export_path(root: str, kind: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{kind}.parquet")


def read_export(spark: SparkSession, root: str, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw export, failing early when a required column is missing.

    ``columns`` limits the projection (default: every known column of the kind).
    A missing optional column is added as null text.
    """
    if kind not in RAW_COLUMNS:
        raise ValueError(f"unknown export kind {kind!r}")
    # Files of one kind may differ in their columns; they are merged by name.
    df = spark.read.option("mergeSchema", "true").parquet(export_path(root, kind))
    wanted = columns or RAW_COLUMNS[kind]
    present = set(df.columns)
    optional = OPTIONAL_COLUMNS.get(kind, set())
    missing = [c for c in wanted if c not in present and c not in optional]
    if missing:
        raise ValueError(f"export {kind!r} at {root} lacks required columns: {missing}")
    from pyspark.sql import functions as F

    return df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in wanted])
