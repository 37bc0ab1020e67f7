"""Histograms against NumPy, and mined itemsets and rules against brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from tillroll.operators import baskets
from tillroll.operators.distributions import equal_width_histogram, log_histogram


def test_equal_width_histogram_matches_numpy(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate([rng.integers(0, 300, 2000), [0, 300, 300]]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = equal_width_histogram(df, "v", 50, count_col="c").orderBy("bin").toPandas()
    counts, edges = np.histogram(values, bins=50)
    assert list(got["c"]) == list(counts)
    assert np.allclose(got["lo"], edges[:-1]) and np.allclose(got["hi"], edges[1:])


def test_histogram_single_value_and_groups(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 1.0), ("b", 3.0)], "g string, v double")
    got = equal_width_histogram(df, "v", 4, ["g"], count_col="c").orderBy("g", "bin").collect()
    a = [r for r in got if r.g == "a"]
    assert [r.c for r in a] == [2, 0, 0, 0] and a[0].lo == 4.5 and a[-1].hi == 5.5
    b = [r for r in got if r.g == "b"]
    assert [r.c for r in b] == [1, 0, 0, 1]


def test_log_histogram_matches_numpy(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([10 ** rng.uniform(-1, 6.5, 3000), [1.0, 1e6, 0.2, -5.0]])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = log_histogram(df, "v", 49, 6.0, count_col="c").orderBy("bin").toPandas()
    edges = np.logspace(0, 6, 50)
    counts, _ = np.histogram(np.maximum(values, 1.0), bins=edges)
    assert list(got["c"]) == list(counts)


def _brute_force(rows, min_count):
    counts = {}
    for basket in rows:
        items = sorted(set(basket))
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(items, size):
                counts[combo] = counts.get(combo, 0) + 1
    return {k: v for k, v in counts.items() if v >= min_count}


def test_itemsets_and_rules_match_brute_force(spark):
    rng = np.random.default_rng(9)
    items = [f"ITEM {i:02d}" for i in range(12)]
    rows = []
    for _ in range(300):
        size = int(rng.integers(1, 6))
        rows.append(list(rng.choice(items, size=size, replace=False, p=np.linspace(2, 0.5, 12) / np.linspace(2, 0.5, 12).sum())))
    table = spark.createDataFrame([(str(i), sorted(set(r)), len(set(r))) for i, r in enumerate(rows)],
                                  "invoice string, items array<string>, n_items int")
    support, confidence, lift = 0.03, 0.2, 1.0
    sets, rules = baskets.mine_rules(table, support, confidence, lift)
    expected = _brute_force(rows, math.ceil(support * len(rows)))
    got = {tuple(r.items): r.freq for r in sets.collect()}
    assert got == expected
    n = len(rows)
    want = set()
    for z, fz in expected.items():
        if len(z) < 2:
            continue
        for y in z:
            x = tuple(i for i in z if i != y)
            if fz >= confidence * expected[x] and fz * n >= lift * expected[x] * expected[(y,)]:
                want.add((x, y))
    have = {(tuple(r.antecedent), r.consequent[0]) for r in rules.collect()}
    assert have == want


def test_thresholds_compared_exactly(spark):
    # Made-up baskets where one rule sits exactly on the confidence threshold
    # and another exactly on lift 1.
    rows = [["A", "B"]] * 3 + [["A"]] * 7 + [["C", "D"]] * 5 + [["C"]] * 5 + [["D"]] * 5 + [["E"]] * 5
    table = spark.createDataFrame([(str(i), sorted(r), len(r)) for i, r in enumerate(rows)],
                                  "invoice string, items array<string>, n_items int")
    _, rules = baskets.mine_rules(table, 0.01, 0.3, 1.0)
    got = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift) for r in rules.collect()}
    assert got[(("A",), "B")][0] == pytest.approx(0.3)
    assert (("C",), "D") in got and got[(("C",), "D")][1] == pytest.approx(1.5)
    _, strict = baskets.mine_rules(table, 0.01, 0.31, 1.0)
    assert (("A",), "B") not in {(tuple(r.antecedent), r.consequent[0]) for r in strict.collect()}


@pytest.mark.parametrize("floor", [2, 3, 5])
def test_basket_floor_matches_brute_force(spark, floor):
    rng = np.random.default_rng(floor)
    items = [f"ITEM {i:02d}" for i in range(8)]
    rows = [list(rng.choice(items, size=int(rng.integers(1, 5)), replace=False)) for _ in range(147)]
    table = spark.createDataFrame([(str(i), sorted(set(r)), len(set(r))) for i, r in enumerate(rows)],
                                  "invoice string, items array<string>, n_items int")
    sets = baskets.frequent_itemsets(table, 0.001, min_count=floor, n_baskets=len(rows))
    got = {tuple(r.items): r.freq for r in sets.collect()}
    assert got == _brute_force(rows, floor)


def test_fewer_baskets_than_the_floor_gives_nothing(spark):
    table = spark.createDataFrame([("1", ["A", "B"], 2)], "invoice string, items array<string>, n_items int")
    sets, rules = baskets.mine_rules(table, 0.02, 0.3, 1.0, min_count=2)
    assert sets.count() == 0 and rules.count() == 0
