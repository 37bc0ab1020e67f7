"""Products bought together, counted by product numbers."""

from __future__ import annotations

import re

from tillroll.operators import baskets


def test_pairs_are_counted_by_number_and_keep_their_names_in_order(spark):
    rows = [("1", "cup", 1), ("1", "bag", 1), ("1", "cup", 1), ("2", "bag", 1), ("2", "cup", 2), ("3", "bag", 2), ("3", "cup", 2), ("C4", "bag", 2)]
    lines = spark.createDataFrame(rows, "invoice string, description string, customer_id long")
    owners = spark.createDataFrame([(1, "Loyal"), (2, "Lost")], "customer_id long, segment string")
    found = baskets.product_pairs(lines, owners)
    assert {tuple(r) for r in found.collect()} == {
        ("Loyal", "bag", "cup", 1, 0.5, 0.5, 1.0, 1.0), ("Lost", "bag", "cup", 1, 0.5, 1.0, 0.5, 1.0)}
    plan = found._jdf.queryExecution().toString()
    assert re.search(r"HashAggregate\(keys=\[a#\d+L, b#\d+L\]", plan)
