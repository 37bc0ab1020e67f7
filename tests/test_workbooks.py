"""Workbook cells decode into typed lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.workbooks import decode_workbooks

CELLS = "workbook string, sheet string, row_num long, col_num int, cell_type string, num_format string, value string"
STRINGS = "workbook string, string_idx long, text string"


def test_decode_cells(spark):
    # A made-up two-sheet workbook: header row, shared and inline strings,
    # numbers with binary noise, a date serial and a row with missing cells.
    header = [("w.xlsx", s, 1, c, "s", None, str(c - 1)) for s in ("A", "B") for c in range(1, 9)]
    cells = header + [
        ("w.xlsx", "A", 2, 1, "n", None, "536"),
        ("w.xlsx", "A", 2, 2, "s", None, "8"),
        ("w.xlsx", "A", 2, 3, "s", None, "9"),
        ("w.xlsx", "A", 2, 4, "n", None, "6"),
        ("w.xlsx", "A", 2, 5, "n", "m/d/yyyy h:mm", "44556.552083333336"),
        ("w.xlsx", "A", 2, 6, "n", None, "2.5500000000000003"),
        ("w.xlsx", "A", 2, 7, "n", None, "12680.0"),
        ("w.xlsx", "A", 2, 8, "s", None, "10"),
        ("w.xlsx", "B", 2, 1, "inlineStr", None, "C537"),
        ("w.xlsx", "B", 2, 2, "n", None, "85123"),
        ("w.xlsx", "B", 2, 4, "n", None, "-1"),
        ("w.xlsx", "B", 2, 5, "n", "m/d/yyyy h:mm", "44557"),
        ("w.xlsx", "B", 2, 6, "n", None, "0"),
        ("w.xlsx", "B", 2, 8, "inlineStr", None, " United Kingdom"),
    ]
    names = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
    strings = [("w.xlsx", i, t) for i, t in enumerate(names + ["85123A", " WHITE MUG ", "United Kingdom"])]
    got = decode_workbooks(spark.createDataFrame(cells, CELLS), spark.createDataFrame(strings, STRINGS))
    rows = {(r.sheet, r.row_num): r for r in got.collect()}
    assert len(rows) == 2
    a = rows[("A", 2)]
    assert (a.invoice, a.stock_code, a.description, a.quantity) == ("536", "85123A", " WHITE MUG ", 6)
    assert a.invoice_ts == dt.datetime(2021, 12, 26, 13, 15)
    assert a.price == Decimal("2.550") and a.customer_id == 12680 and a.country == "United Kingdom"
    b = rows[("B", 2)]
    assert (b.invoice, b.stock_code, b.description, b.quantity) == ("C537", "85123", None, -1)
    assert b.invoice_ts == dt.datetime(2021, 12, 27) and b.customer_id is None and b.country == " United Kingdom"
