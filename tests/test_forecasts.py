"""Models fitted at one date and applied at another, and moves between segments."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import rfm
from tillroll.plans import forecasts, inputs, reports
from tillroll.sources import layers


def test_saved_segments_are_a_local_optimum_of_the_earlier_customers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = forecasts.score_saved_segments(spark, folder).toPandas()
    lines = inputs.clean_lines(spark, folder)
    assert sorted(scored.customer_id) == sorted(r.customer_id for r in rfm.compute_rfm(lines).collect())
    model = layers.read_table(spark, inputs.layer_root(spark, folder), "segment_model")
    centres = model.orderBy("cluster").select(*forecasts.CENTRES).toPandas().to_numpy()
    assert len(centres) == 4

    day = dt.date(2022, 12, 10)
    early = rfm.compute_rfm(lines.where(F.col("invoice_ts") < dt.datetime(2022, 12, 10)), day)
    fitted = forecasts.apply_segment_model(early, model).toPandas()
    x = fitted[["f_recency", "f_frequency", "f_monetary"]].to_numpy()
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9) and np.allclose(x.std(axis=0), 1, atol=1e-9)
    nearest = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for c in range(4):
        assert np.allclose(x[nearest == c].mean(axis=0), centres[c], atol=1e-6)
    before = dict(zip(fitted.customer_id, fitted.cluster_label))
    assert all((row.label_before or None) == before.get(row.customer_id) or
               (row.label_before != row.label_before and row.customer_id not in before) for row in scored.itertuples())


def _auc(score, outcome):
    order = np.argsort(score, kind="stable")
    ranks = np.empty(len(score))
    ranks[order] = np.arange(1, len(score) + 1)
    for value in np.unique(score):
        ranks[score == value] = ranks[score == value].mean()
    n1 = outcome.sum()
    return (ranks[outcome].sum() - n1 * (n1 + 1) / 2) / (n1 * (len(score) - n1))


def test_repurchase_probability_ranks_like_recency_or_better(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = forecasts.predict_repurchase(spark, folder).toPandas()
    assert got.probability.between(0, 1).all()
    past = got[got.as_of == dt.date(2023, 9, 11)]
    outcome = past.returned.astype(bool).to_numpy()
    assert min(outcome.sum(), (~outcome).sum()) >= 30
    assert _auc(past.probability.to_numpy(), outcome) >= _auc(-past.recency.to_numpy(), outcome) - 0.1
    today = got[got.as_of == dt.date(2023, 12, 10)]
    assert today.returned.isna().all() and len(today) > 0

    lines = inputs.clean_lines(spark, folder)
    direct = rfm.compute_rfm(lines.where(F.col("invoice_ts") < dt.datetime(2023, 9, 11)), dt.date(2023, 9, 11))
    want = {tuple(r) for r in direct.select("customer_id", "recency", "frequency", "monetary").collect()}
    assert {tuple(r) for r in past[["customer_id", "recency", "frequency", "monetary"]].itertuples(index=False)} == want
    buyers = {r.customer_id for r in lines.where(
        ~F.col("invoice").startswith("C") & (F.col("invoice_ts") >= dt.datetime(2023, 9, 11))
        & (F.col("invoice_ts") < dt.datetime(2023, 12, 10))).select("customer_id").distinct().collect()}
    assert set(past.customer_id[outcome]) == buyers & set(past.customer_id)


def test_transitions_equal_segments_scored_one_date_at_a_time(spark, data_root):
    lines = inputs.clean_lines(spark, f"{data_root}/sf0.001").cache()
    got = {(r.snapshot, r.segment_from, r.segment_to): (r.customers, r.row_pct)
           for r in reports.rfm_transition_matrix(spark, f"{data_root}/sf0.001").collect()}
    assert reports.QUARTERS[0] == dt.date(2022, 3, 10) and reports.QUARTERS[-1] == dt.date(2023, 12, 10)
    assert len(reports.QUARTERS) == 8
    previous, want = None, {}
    for day in reports.QUARTERS:
        known = lines if day == reports.QUARTERS[-1] else lines.where(
            F.col("invoice_ts") < dt.datetime(day.year, day.month, day.day))
        now = {r.customer_id: r.segment for r in rfm.rule_segments(known, day).collect()}
        for customer, segment in now.items() if previous is not None else ():
            key = (day, previous.get(customer, "New"), segment)
            want[key] = want.get(key, 0) + 1
        previous = now
    assert {k: n for k, (n, _) in got.items()} == want
    for (day, origin, _), (n, share) in got.items():
        assert share == pytest.approx(100 * n / sum(m for (d, o, _), m in want.items() if (d, o) == (day, origin)))
