"""Defined results for empty tables, single customers and tables of very many files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import clustering, repeat_buying, segments
from tillroll.operators.features import FEATURES
from tillroll.plans import forecasts, inputs

POINT = "customer_id long, " + ", ".join(f"{c} double" for c in FEATURES)
LINE = ("invoice string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, "
        "price decimal(18,3), customer_id long, country string, revenue decimal(28,3)")


def test_components_of_no_one_and_of_one_customer(spark):
    assert clustering.pca_projection(spark.createDataFrame([], POINT)).count() == 0
    row = clustering.pca_projection(spark.createDataFrame([(7, 0.5, 0.5, 0.5)], POINT)).first()
    assert tuple(row) == (7, 0.0, 0.0, 0.0, 0.0)


def test_no_customers_give_no_forecast(spark, monkeypatch):
    monkeypatch.setattr(forecasts, "clean_lines", lambda *_: spark.createDataFrame([], LINE))
    got = forecasts.predict_repurchase(spark, "nowhere")
    assert got.count() == 0 and got.columns[-1] == "probability"


def test_missing_rules_count_as_none(spark):
    customers = spark.createDataFrame([(1, 2.0, "Lost")], "customer_id long, monetary double, cluster_label string")
    assert segments.overview_kpis(customers, None, "cluster_label").first().rules == 0


def test_signature_follows_files_listed_by_spark(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "MOST_LISTED", 2)
    path = f"{tmp_path}/invoice_lines.parquet"
    spark.range(40).repartition(8).write.parquet(path)
    before = inputs.source_signature(spark, str(tmp_path))
    assert inputs.source_signature(spark, str(tmp_path)) == before
    spark.range(3).write.mode("append").parquet(path)
    assert inputs.source_signature(spark, str(tmp_path)) != before


def test_waits_and_following_orders_by_hand(spark):
    """Customer 1 buys on days 1, 3 and 6, customer 2 once."""
    rows = [("A1", "TEA", 1, 1), ("A2", "TEA", 3, 1), ("A2", "CUP", 3, 1), ("A3", "CUP", 6, 1), ("A4", "TEA", 8, 2), ("C9", "TEA", 2, 1)]
    lines = spark.createDataFrame(
        [(i, None, d, 1, dt.datetime(2023, 12, day), None, who, None, None) for i, d, day, who in rows], LINE)
    curve = {(r.purchase, r.day): (r.at_risk, r.returned, r.waiting_share) for r in repeat_buying.repurchase_curves(lines).collect()}
    assert curve == {("first", 2): (2, 1, 0.5), ("later", 3): (2, 1, 0.5)}
    pairs = {(r.product, r.next_product): (r.steps, r.support, r.confidence, r.lift)
             for r in repeat_buying.next_order_products(lines).collect()}
    assert pairs == {("TEA", "TEA"): (1, 0.5, 0.5, 1.0), ("TEA", "CUP"): (2, 1.0, 1.0, 1.0), ("CUP", "CUP"): (1, 0.5, 1.0, 1.0)}
    nothing = lines.where(F.lit(False))
    assert repeat_buying.repurchase_curves(nothing).count() == repeat_buying.next_order_products(nothing).count() == 0
