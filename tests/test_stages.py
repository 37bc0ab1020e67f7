"""The batch pipeline writes every layer, reports what it wrote and replaces tables on rerun."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tillroll.plans import inputs, stages
from tillroll.sources import layers


def test_run_all_then_restart_from_a_stage(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stages-")
    report = {r.table_name: (r.layer, r.rows) for r in stages.run_stages(spark, folder, root).collect()}
    assert set(report) == {"transactions_concat", "transactions_clean", "rfm_table", "customer_segments",
                           "basket_rules", "segment_summary"}
    raw_rows = spark.read.parquet(f"{folder}/invoice_lines.parquet").count()
    assert report["transactions_concat"] == ("bronze", raw_rows)
    assert report["transactions_clean"][1] == inputs.clean_lines(spark, folder).count()
    assert report["rfm_table"][1] == report["customer_segments"][1]
    assert report["segment_summary"][1] == layers.read_table(spark, root, "customer_segments").select(
        "cluster_label").distinct().count()
    summary = layers.read_table(spark, root, "segment_summary").agg(
        F.sum("customers").alias("c"), F.sum("customer_pct").alias("p")).first()
    assert summary.c == report["rfm_table"][1] and summary.p == pytest.approx(100.0)

    again = {r.table_name: r.rows for r in stages.run_stages(spark, folder, root, start_from="rfm").collect()}
    assert set(again) == {"rfm_table", "customer_segments", "basket_rules", "segment_summary"}
    assert all(again[t] == report[t][1] for t in again)
    only = stages.run_stages(spark, folder, root, stage="basket").collect()
    assert [(r.table_name, r.rows) for r in only] == [("basket_rules", report["basket_rules"][1])]
    with pytest.raises(ValueError):
        stages.run_stages(spark, folder, root, stage="nope")


def test_segment_stage_is_a_local_optimum(spark, data_root):
    import numpy as np

    from tillroll.operators import features, rfm
    folder = f"{data_root}/sf0.001"
    segs = stages.segment_stage(spark, folder).toPandas()
    table = rfm.compute_rfm(inputs.clean_lines(spark, folder))
    feats = features.prepare_features(table)[0].toPandas().merge(segs[["customer_id", "cluster", "cluster_label"]])
    x = feats[["f_recency", "f_frequency", "f_monetary"]].to_numpy()
    labels = feats["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    means = np.array([x[labels == c].mean(axis=0) for c in range(4)])
    d = ((x[:, None] - means[None]) ** 2).sum(axis=2)
    assert (d[np.arange(len(x)), labels] <= d.min(axis=1) + 1e-9).all()
    assert set(segs["cluster_label"]) == {"Champions", "Loyal", "Potential", "At Risk"}
