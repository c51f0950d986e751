"""Fill-down of blank cells in file order, split so that no file lands in one task.

A merged or repeated key cell in a sheet export is left blank below its first
row. Filling it from the nearest non-blank cell above is a running "last
non-null" over file order. A plain window partitioned by file would send a
whole (possibly huge) file to one task, so the rows are cut into blocks of
``block_rows`` sheet rows:

1. per (file, block, column) the last non-blank value of the block, by
   partial aggregation (``max_by``);
2. the carry-in of each block: the last such value of any earlier block in the
   file, by a window over the small per-block table;
3. within each (file, block) a running last non-null, falling back to the
   carry-in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_down(
    df: DataFrame,
    cols: list[str],
    file_col: str = "src_file",
    row_col: str = "src_row",
    block_rows: int = 65536,
) -> DataFrame:
    """Replace null or empty cells of ``cols`` by the nearest non-empty cell above in the same file.

    Each column is filled on its own; with nothing above, the cell stays as it was.
    """
    blocked = df.withColumn("_block", F.floor(F.col(row_col) / F.lit(block_rows)))
    marks = {c: F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c)) for c in cols}

    # 1. last non-blank value per block (at most one row per block: tiny).
    block_last = blocked.groupBy(file_col, "_block").agg(
        *[F.max_by(marks[c], F.when(marks[c].isNotNull(), F.col(row_col))).alias(f"_last_{c}") for c in cols]
    )
    # 2. carry-in from earlier blocks of the same file.
    earlier = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(
        file_col,
        "_block",
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in cols],
    )
    # 3. running last non-blank within the block, else the carry-in.
    running = Window.partitionBy(file_col, "_block").orderBy(row_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = blocked.join(carry, [file_col, "_block"], "left")
    out = filled.select(
        *[
            F.when(marks[c].isNotNull(), F.col(c))
            .otherwise(F.coalesce(F.last(marks[c], ignorenulls=True).over(running), F.col(f"_carry_{c}"), F.col(c)))
            .alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )
    return out
