"""Loading a folder of CSV exports: made-up files that differ in names, columns and layout."""

import os

import pytest

from fieldlens.plans import reports
from fieldlens.sources.discover import MissingExportError
from fieldlens.sources.folder import column_names, load_export_folder
from fieldlens.sources.tables import read_export

PRODUCTIVITY = "Employee_Productivity_Report_01-0{0}-26_to_30-0{0}-26.csv"
# Made up for the test; cells of the rosters are wrapped as the exporting system wraps them.
FILES = {
    "Secondary_Order_Dump Apr.csv": 'Order No,Net Value,Zone,Src Row\n1,"1,234.50",North,2\n1,10.5,"a\nb",3\n',
    "Secondary_Order_Dump_May.csv": "﻿Src Row,Zone,Net Value,Order No\n2,South,4,2\n",
    "Outlet_Dump_GeoHierarchy_1.csv": "Outlet Erp Id,Src Row\n0001,2\n",
    "Co_Users_1.csv": 'User Name,Is Active\n="Asha Rao",="true"\n',
    "Co_Beats_1.csv": 'Beat Name,Mapped Outlets\n="B1",="18"\n="B1",="18"\nB2,\n',
    PRODUCTIVITY.format(4): "User,User Status,Total Present,Src Row\nAsha Rao,Active,20,2\nNoor,Inactive,3,3\n",
    PRODUCTIVITY.format(5): "Src Row,Total Present,User\n2,11,Asha Rao\n",
    "Beat_Visit_Coverage_1.csv": "Beats,Net Sale Value,Src Row\nB1,-5,2\n",
    "any name.csv": "L2Position User,Product,April UPC,May UPC,Src Row\nM,P,3,4,2\n",
    "notes.csv": "Something,Else\n1,2\n",
}


def _folder(scratch: str, files: dict[str, str]) -> tuple[str, str]:
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder, os.path.join(scratch, "tables")


@pytest.mark.filterwarnings("ignore:no .* file has the columns")
def test_files_merge_by_column_name(spark, scratch_dir):
    folder, out = _folder(scratch_dir, FILES)
    loaded = {r.kind: tuple(r)[1:] for r in load_export_folder(spark, folder, out).collect()}
    assert loaded == {
        "order_lines": (2, 3, 14.5),
        "outlets": (1, 1, None),
        "staff": (1, 1, None),
        "beats": (1, 3, 36.0),
        "productivity": (2, 3, 34.0),
        "beat_coverage": (1, 1, -5.0),
        "upc_report": (1, 1, 7.0),
        "sku_lines": (0, 0, 0.0),
        "channel_summary": (0, 0, 0.0),
    }
    lines = read_export(spark, out, "order_lines", ["src_file", "src_row", "order_no", "zone"]).collect()
    assert sorted(map(tuple, lines)) == [
        ("Secondary_Order_Dump Apr.csv", 2, "1", "North"),
        ("Secondary_Order_Dump Apr.csv", 3, "1", "a\nb"),
        ("Secondary_Order_Dump_May.csv", 2, "2", "South"),
    ]
    # The written tables serve the reports; the month without a status column has no active staff.
    arc = {r.period.month: r for r in reports.headcount_arc(spark, out).collect()}
    assert arc[4].active == 1 and arc[5].active == 0


def test_missing_required_kind_fails(spark, scratch_dir):
    folder, out = _folder(scratch_dir, {n: t for n, t in FILES.items() if "_Beats_" not in n})
    with pytest.raises(MissingExportError, match="beats"):
        load_export_folder(spark, folder, out)


def test_column_absent_everywhere_is_told(spark, scratch_dir):
    folder, out = _folder(scratch_dir, FILES)
    with pytest.warns(UserWarning, match="beats file has the columns .*distributor"):
        load_export_folder(spark, folder, out)


def test_labels_become_column_names():
    assert column_names('"L2Position User",Net Value (Order), April_UPC') == ["l2position_user", "net_value_order", "april_upc"]
