"""Distributed ranks, running sums, quantiles and quintile bins against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.functions.columns import quintile_bin
from tillroll.operators.ranking import exact_quantiles, rank_rows


@pytest.mark.parametrize("n,sizes", [(2, [1, 0, 0, 0, 1]), (3, [1, 0, 1, 0, 1]), (7, [2, 1, 1, 1, 2]),
                                     (8, [2, 1, 2, 1, 2]), (9, [2, 2, 1, 2, 2])])
def test_quintile_sizes(spark, n, sizes):
    bins = spark.range(1, n + 1).select(quintile_bin(F.col("id"), F.lit(n)).alias("b")).toPandas()["b"]
    assert [int((bins == b).sum()) for b in range(1, 6)] == sizes


def test_quintile_formula_equals_qcut(spark):
    ns = list(range(2, 60)) + [101, 997]
    df = spark.createDataFrame([(n,) for n in ns], "n long").select(
        "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("r"))
    got = df.select("n", "r", quintile_bin("r", "n").alias("b")).toPandas()
    for n, part in got.groupby("n"):
        expected = pd.qcut(np.arange(1, n + 1), 5, labels=False, duplicates="drop")
        cut = pd.qcut(np.arange(1, n + 1), 5, labels=[1, 2, 3, 4, 5]) if len(set(expected)) == 5 else None
        ranks = part.sort_values("r")["b"].to_numpy()
        if cut is not None:
            assert list(ranks) == list(cut.astype(int)), n


def test_rank_rows_matches_pandas_with_groups_and_ties(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 3000), "v": rng.integers(0, 20, 3000), "id": np.arange(3000)})
    df = spark.createDataFrame(pdf).repartition(13)
    got = rank_rows(df, ["v", "id"], ["g"], rank_col="r", count_col="n", running_sum=("v", "cum")).toPandas()
    pdf = pdf.sort_values(["g", "v", "id"])
    pdf["r"] = pdf.groupby("g").cumcount() + 1
    pdf["cum"] = pdf.groupby("g")["v"].cumsum()
    merged = got.merge(pdf, on=["g", "v", "id"], suffixes=("", "_e"))
    assert len(merged) == 3000
    assert (merged["r"] == merged["r_e"]).all()
    assert (merged["cum"] == merged["cum_e"]).all()
    assert (merged["n"] == merged.groupby("g")["id"].transform("count")).all()


def test_rank_rows_descending_global(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(500)], "id long, v double")
    got = rank_rows(df, [F.col("v").desc(), F.col("id").asc()], rank_col="r").toPandas().sort_values("r")
    expected = sorted(range(500), key=lambda i: (-(i % 7), i))
    assert list(got["id"]) == expected


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=1001)
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(values)], "g int, v double")
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75, 0.0, 1.0], ["g"]).toPandas()
    for g in range(3):
        vals = values[np.arange(1001) % 3 == g]
        for p in [0.25, 0.5, 0.75, 0.0, 1.0]:
            row = got[(got.g == g) & (got.p == p)]
            assert abs(row.value.iloc[0] - np.percentile(vals, p * 100)) < 1e-12
