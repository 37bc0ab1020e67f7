"""Jobs without a SQL restatement: estimates, fitted segments and written reports."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import ranking
from tillroll.plans import inputs, reports, segmentation, stages
from tillroll.sources import layers


def test_approximate_overview_is_close_to_the_exact_one(spark, data_root):
    exact = reports.dataset_overview(spark, f"{data_root}/sf0.01").first()
    close = reports.approx_dataset_overview(spark, f"{data_root}/sf0.01").first()
    assert exact[:3] == close[:3]
    for name in ("invoices", "stock_codes", "customers", "countries"):
        assert close[name] == pytest.approx(exact[name], rel=0.05)


def test_approximate_quantiles_have_the_right_ranks(spark, data_root):
    table = reports.compute_rfm(spark, f"{data_root}/sf0.01").toPandas()
    rows = reports.approx_rfm_quantiles(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == 21
    for row in rows:
        values = np.sort(table[row.metric].astype(float).to_numpy())
        low, high = np.searchsorted(values, row.value, "left") + 1, np.searchsorted(values, row.value, "right")
        slack = 0.01 * len(values) + 1
        assert low - slack <= row.p * len(values) <= high + slack


def test_robust_segments_are_a_local_optimum(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = segmentation.kmeans_robust_segments(spark, folder).toPandas()
    both = segmentation.rfm_features_robust(spark, folder).toPandas().merge(got, on="customer_id")
    assert len(both) == len(got) and set(got.cluster) == {0, 1, 2, 3}
    x, labels = both[["f_recency", "f_frequency", "f_monetary"]].to_numpy(), both.cluster.to_numpy()
    means = np.array([x[labels == c].mean(axis=0) for c in range(4)])
    distances = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    assert (distances[np.arange(len(x)), labels] <= distances.min(axis=1) + 1e-9).all()


def test_best_k_takes_the_default_sweep_whatever_was_tried_later(spark, data_root):
    folder = f"{data_root}/sf0.001"
    sweep = {r.k: r.silhouette for r in segmentation.k_sweep(spark, folder).collect()}
    assert set(sweep) == set(range(2, 11))
    segmentation.k_sweep(spark, folder, k_range=(5, 6), n_init=1).collect()
    best = segmentation.best_k(spark, folder).first()
    assert best.silhouette == max(sweep.values()) and best.k == min(k for k, s in sweep.items() if s == best.silhouette)


def test_reports_are_read_back_whole(spark, data_root):
    folder = f"{data_root}/odd"
    counts = {r.report: r.rows for r in stages.write_eda_reports(spark, folder).collect()}
    root = inputs.layer_root(spark, folder)
    jobs = {"data_quality": reports.null_profile, "country_distribution": reports.country_distribution,
            "top20_revenue": reports.top_products_by_revenue, "top20_quantity": reports.top_products_by_quantity}
    assert set(counts) == set(jobs)
    for name, job in jobs.items():
        want = job(spark, folder)
        stored = layers.read_report(spark, root, name)
        assert stored.columns == want.columns and stored.count() == want.count() == counts[name]


def test_invalid_lines_go_to_their_own_table(spark, data_root):
    folder = f"{data_root}/odd"
    set_aside = reports.quarantine_invalid_lines(spark, folder).count()
    root = inputs.layer_root(spark, folder)
    assert layers.read_table(spark, root, "quarantined_lines").count() == set_aside
    valid = layers.read_table(spark, root, "transactions_clean_valid")
    assert valid.exceptAll(inputs.clean_lines(spark, folder)).isEmpty()


def test_a_common_value_is_one_row_when_quantiles_are_ranked(spark, monkeypatch):
    values = [7.0 if i % 10 else float(i) for i in range(10_000)]
    rows = spark.range(10_000).select(F.when(F.col("id") % 10 > 0, 7.0).otherwise(F.col("id").cast("double")).alias("v"))
    ranked, rank_rows = [], ranking.rank_rows
    monkeypatch.setattr(ranking, "rank_rows", lambda df, *a, **k: ranked.append(df.count()) or rank_rows(df, *a, **k))
    got = {r.p: r.value for r in ranking.exact_quantiles(rows, "v", [0.0, 0.25, 0.5, 0.95]).collect()}
    assert got == pytest.approx({p: float(np.quantile(values, p)) for p in got})
    assert ranked == [len(set(values))]
