"""Lines breaking the ingest schema are set aside with the first rule they break."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.cleaning import quarantine_invalid_lines, valid_lines
from tillroll.sources.tables import RAW_LINE_SCHEMA

T0 = dt.datetime(2022, 1, 3, 9, 30)

# Made-up raw lines, each breaking one rule (or none).
LINES = [
    ("100", "A1", "MUG", 1, T0, 2.5, 1.0, "United Kingdom", "S", None),
    ("C100", "A1", "MUG", -1, T0, 2.5, 1.0, "United Kingdom", "S", None),
    ("A7", "B", "ADJUST", 1, T0, -9.0, None, "United Kingdom", "S", None),
    (None, "A1", "MUG", 1, T0, 2.5, 1.0, "United Kingdom", "S", "null_field"),
    ("100", "A1", "MUG", 1, T0, 2.5, 1.0, None, "S", "null_field"),
    ("X100", "A1", "MUG", 1, T0, 2.5, 1.0, "United Kingdom", "S", "bad_invoice"),
    ("c100", "A1", "MUG", 1, T0, 2.5, 1.0, "United Kingdom", "S", "bad_invoice"),
    ("100", "A1", "MUG", 1, T0, 2.5, 1.5, "United Kingdom", "S", "bad_customer"),
    ("100", "A1", "MUG", 1, T0, 2.5004, 1.0, "United Kingdom", "S", "bad_price"),
    ("100", "A1", "MUG", 1, T0, 0.1 + 0.2, 1.0, "United Kingdom", "S", None),
    ("100", "  　", "MUG", 1, T0, 2.5, 1.0, "United Kingdom", "S", "empty_code"),
    ("X1", " ", "MUG", 1, T0, 2.5004, 1.5, "United Kingdom", "S", "bad_invoice"),
]


def test_first_broken_rule_is_reported(spark):
    raw = spark.createDataFrame([row[:9] for row in LINES], RAW_LINE_SCHEMA)
    got = sorted((r.invoice or "", r.stock_code, r.price, r.customer_id, r.reason)
                 for r in quarantine_invalid_lines(raw).collect())
    want = sorted((row[0] or "", row[1], row[5], row[6], row[9]) for row in LINES if row[9])
    assert got == want
    assert valid_lines(raw).count() == sum(1 for row in LINES if row[9] is None)
