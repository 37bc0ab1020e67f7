"""Small hand-made inputs shared by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import LINE_SCHEMA

SNAPSHOT = dt.date(2020, 4, 1)
COUNTRY = "HOME"
PATTERNS = ["POST", "GIFT_*"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# Made-up invoice lines: each row exercises one cleaning or scoring rule
# (duplicate only after normalising, a returns-only customer, a purchase
# after the snapshot, a null product, codes matched literally or by prefix).
HAND_LINES = [
    ("101", "a1", " mug ", 2, ts("2020-03-31 12:00"), Decimal("5"), 1, "HOME"),
    ("101", "A1", "MUG", 2, ts("2020-03-31 12:00"), Decimal("5"), 1, "HOME"),
    ("101", "B2", "TEA", 1, ts("2020-03-31 12:00"), Decimal("3"), 1, "HOME"),
    ("102", "A1", "MUG", 1, ts("2020-01-15 09:00"), Decimal("5"), 1, "HOME"),
    ("102", "B2", "TEA", 4, ts("2020-01-15 09:00"), Decimal("3"), 1, "HOME"),
    ("103", "C3", "JAM", 1, ts("2020-01-01 00:00"), Decimal("2"), 2, "HOME"),
    ("C104", "C3", "JAM", -3, ts("2020-03-20 10:00"), Decimal("2"), 2, "HOME"),
    ("C105", "A1", "MUG", -1, ts("2020-03-21 10:00"), Decimal("5"), 3, "HOME"),
    ("106", "D4", None, 1, ts("2020-04-01 01:00"), Decimal("7"), 4, "HOME"),
    ("107", "GIFTS", "BOX", 1, ts("2020-01-01 00:00"), Decimal("2"), 5, "HOME"),
    ("108", "A1", "MUG", 1, ts("2020-03-01 00:00"), Decimal("5"), None, "HOME"),
    ("109", "A1", "MUG", 1, ts("2020-03-01 00:00"), Decimal("0"), 6, "HOME"),
    ("110", "post", "POSTAGE", 1, ts("2020-03-01 00:00"), Decimal("9"), 6, "HOME"),
    ("111", "gift_01", "VOUCHER", 1, ts("2020-03-01 00:00"), Decimal("9"), 6, "HOME"),
    ("112", "A1", "MUG", 1, ts("2020-03-01 00:00"), Decimal("5"), 7, "AWAY"),
]


def hand_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(HAND_LINES, LINE_SCHEMA)
