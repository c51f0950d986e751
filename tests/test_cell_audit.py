"""Made-up export cells that cleaning can or can't read."""

import json

from fieldlens.operators.cell_audit import AUDITED_CELLS, audit_cells, unreadable_cells
from fieldlens.sources.tables import RAW_COLUMNS


def test_unreadable_cells_are_counted_and_listed(spark):
    exports = {kind: spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS[kind])) for kind in AUDITED_CELLS}
    amounts = [" 12 ", "1,234.50", "-1,000", "n/a", "1, 2", ",", "", " ", None, "1e3", "=\"5\""]
    exports["channel_summary"] = spark.createDataFrame(
        [("GT", "Soap", a, "1") for a in amounts], exports["channel_summary"].schema
    )
    joined = ['="2026-02-03"', '="2026-02-30"', '=""', "3/2/2026"]
    exports["staff"] = spark.createDataFrame(
        [("Ana", None, None, d, None, None, None, None) for d in joined], exports["staff"].schema
    )
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in audit_cells(exports).collect()}
    assert len(found) == 22
    assert found.pop(("channel_summary", "net_value")) == (11, 3, 6, 2, 234.5)
    assert found.pop(("channel_summary", "outlets")) == (11, 0, 0, 0, 0.0)
    assert found.pop(("staff", "doj")) == (4, 1, 2, 0, 0.0)
    assert set(found.values()) == {(0, 0, 0, 0, 0.0)}
    cells = unreadable_cells(exports).collect()
    assert sorted(c.text for c in cells) == sorted([*amounts[1:6], amounts[10], joined[1], joined[3]])
    row = next(json.loads(c.row) for c in cells if c.text == "n/a")
    assert row == {"shop_channel": "GT", "primary_category": "Soap", "net_value": "n/a", "outlets": "1"}
