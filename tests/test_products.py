"""The product list by hand, and forecasts that know nothing of the days they are for."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tillroll.operators.demand import forecast_demand
from tillroll.plans.inputs import clean_lines

LINE = ("invoice string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, "
        "price decimal(18,3), customer_id long, country string, revenue decimal(28,3)")


def lines_of(spark, sold):
    return spark.createDataFrame([(f"A{i}", code, name, n, when, None, 1, None, None) for i, (code, name, n, when) in enumerate(sold)], LINE)


def test_forecasts_use_earlier_days_only_and_beat_the_last_period(spark, data_root):
    lines = clean_lines(spark, f"{data_root}/sf0.01")
    got = {(r.as_of, r["product"]): r for r in forecast_demand(lines).collect()}
    checked = {name: r for (day, name), r in got.items() if day == dt.date(2023, 11, 12)}
    assert all(r.forecast >= 0 for r in got.values())
    assert all((r.units_actual is None) == (day == dt.date(2023, 12, 10)) for (day, _), r in got.items())

    def error(guess):
        return sum((math.log1p(guess(r)) - math.log1p(r.units_actual)) ** 2 for r in checked.values()) / len(checked)

    assert error(lambda r: r.forecast) < error(lambda r: r.units_before)
    earlier = forecast_demand(lines.where("invoice_ts < '2023-11-12'")).where("as_of = '2023-11-12'").collect()
    assert {r["product"]: r.forecast for r in earlier} == pytest.approx({name: r.forecast for name, r in checked.items()})


def test_short_histories_are_carried_on(spark):
    lines = lines_of(spark, [("a", "TEA", 5, dt.datetime(2023, 12, 9)), ("a", "TEA", 2, dt.datetime(2023, 11, 12))])
    assert [tuple(r) for r in forecast_demand(lines).collect()] == [(dt.date(2023, 12, 10), "TEA", 7, None, 7.0)]
    assert forecast_demand(lines.where(F.lit(False))).count() == 0
