"""Number and date cells that cleaning turns into 0 or null because it can't read them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.columns import MONEY_TYPE, NUMBER_PATTERN, NUMBER_TYPE, strip_space, unarmour
from fieldlens.sources.ingest import UPC_MONTH_COLUMNS

# What each audited column holds: a type of number, or the pattern of its dates.
AUDITED_CELLS: dict[str, dict[str, str]] = {
    "order_lines": {"net_value": MONEY_TYPE, "qty_std_unit": "double"},
    "staff": {"doj": "yyyy-MM-dd"},
    "beats": {"mapped_outlets": "double"},
    "productivity": dict.fromkeys(
        ("tc", "pc", "total_present", "absent", "count_retailing_days", "count_total_days"), "double"
    ),
    "beat_coverage": {"net_sale_value": MONEY_TYPE, "visits": "double"},
    "upc_report": dict.fromkeys((c for c, _ in UPC_MONTH_COLUMNS), "double"),
    "sku_lines": {"date": "d/M/yyyy", "order_in_unit": "double", "net_value_order": MONEY_TYPE},
    "channel_summary": {"net_value": MONEY_TYPE, "outlets": "double"},
}
# Exports whose cells are written as ="value".
ARMOURED = ("staff", "beats")


def _is_number(text: Column, kind: str) -> Column:
    return text.rlike(NUMBER_PATTERN) & text.try_cast(kind).isNotNull()


def _judge(table: str, column: str, kind: str) -> tuple[Column, Column, Column, Column]:
    """Whether a cell is blank, unreadable, and readable without its commas; and the number it then holds."""
    cell = unarmour(column) if table in ARMOURED else F.col(column)
    text = F.coalesce(strip_space(cell), F.lit(""))
    blank = text == ""
    if "yy" in kind:
        return blank, ~blank & F.try_to_date(cell, kind).isNull(), F.lit(False), F.lit(None).cast(NUMBER_TYPE)
    unreadable = ~blank & ~_is_number(text, kind)
    plain = F.replace(text, F.lit(","), F.lit(""))
    return blank, unreadable, unreadable & _is_number(plain, kind), plain.try_cast(NUMBER_TYPE)


def audit_cells(exports: dict[str, DataFrame]) -> DataFrame:
    """Per audited column of the raw ``exports`` (by kind): cells, blank and unreadable ones, and the value lost.

    ``recoverable`` cells are numbers once their commas are removed; ``lost_value`` is their sum. Each export gives
    one row of counts for all its columns, so nothing but counts is shuffled; an empty export counts 0.
    """

    def counts(table: str) -> DataFrame:
        columns = []
        for column, kind in AUDITED_CELLS[table].items():
            blank, unreadable, recoverable, number = _judge(table, column, kind)
            columns.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.count("*").alias("cells"),
                F.count_if(blank).alias("blank"), F.count_if(unreadable).alias("unreadable"),
                F.count_if(recoverable).alias("recoverable"),
                F.coalesce(F.sum(F.when(recoverable, number)).cast("double"), F.lit(0.0)).alias("lost_value"),
            ))
        return exports[table].agg(F.array(*columns).alias("columns")).select(F.inline("columns"))

    return reduce(DataFrame.unionByName, map(counts, AUDITED_CELLS))


def unreadable_cells(exports: dict[str, DataFrame]) -> DataFrame:
    """Every unreadable cell: its table, column and raw text, and the whole row it stands in as JSON."""

    def cells(table: str) -> DataFrame:
        found = [
            F.when(_judge(table, column, kind)[1], F.struct(F.lit(column).alias("column_name"), F.col(column).alias("text")))
            for column, kind in AUDITED_CELLS[table].items()
        ]
        rows = exports[table].select(F.array_compact(F.array(*found)).alias("found"), F.struct("*").alias("row")).where("size(found) > 0")
        return rows.select(F.lit(table).alias("table_name"), F.inline("found"), F.to_json("row", {"ignoreNullFields": "false"}).alias("row"))

    return reduce(DataFrame.unionByName, map(cells, AUDITED_CELLS))
