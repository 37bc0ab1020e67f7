"""The purchase model against simulated customers, whose parameters and future are known."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.fixtures import SNAPSHOT, hand_lines
from tillroll.functions.columns import revenue
from tillroll.operators import lifetime

TRUE = {"r": 0.8, "alpha": 40.0, "a": 0.9, "b": 3.0}


def simulate(n, days):
    """Made-up customers: repeats, last day and age after up to ``days``, and purchases in the 365 days after."""
    rng = np.random.default_rng(5)
    age = rng.integers(100, days, n)
    rate, chance = rng.gamma(TRUE["r"], 1 / TRUE["alpha"], n), rng.beta(TRUE["a"], TRUE["b"], n)
    now, active = np.zeros(n), np.ones(n, dtype=bool)
    x, last, later = np.zeros(n, dtype=np.int64), np.zeros(n), np.zeros(n, dtype=np.int64)
    while active.any():
        now = now + rng.exponential(1 / rate)
        active &= now < age + 365
        seen = active & (now <= age)
        x, last, later = x + seen, np.where(seen, now, last), later + (active & ~seen)
        active &= rng.random(n) >= chance
    return x, last, age, later


def test_recovers_the_model_and_the_future_of_simulated_customers(spark):
    x, last, age, later = simulate(40_000, 700)
    rows = pd.DataFrame({"repeats": x, "last_day": np.round(last).astype(int), "age": age})
    model = lifetime.fit_purchase_model(spark.createDataFrame(rows))
    history = (x, rows.last_day.to_numpy(), age)
    assert lifetime.log_likelihood(*history, **model).mean() >= lifetime.log_likelihood(*history, **TRUE).mean() - 1e-9
    assert all(abs(np.log(model[k] / TRUE[k])) < 0.25 for k in TRUE)
    alive = 1 / (1 + np.exp(lifetime.dropped_odds(*history, **model)))
    expected = alive * lifetime.expected_purchases(x, age, 365, **model)
    for group in (x == 0, (x > 0) & (x < 4), x >= 4):
        assert abs(expected[group].mean() / later[group].mean() - 1) < 0.08


def test_the_average_over_chances_equals_fine_sums():
    p = (np.arange(2_000_000) + 0.5) / 2_000_000
    for a, b, x, age in ((1.5, 2.0, 0, 3), (1.0, 1.0, 0, 200), (2.2, 3.0, 30, 400)):
        weight = p ** (a - 1) * (1 - p) ** (b + x - 1)
        mean = (weight * (1 - (1 + p * 365 / (20 + age)) ** -(0.7 + x)) / p).sum() / weight.sum()
        got = lifetime.expected_purchases(np.array([x]), np.array([age]), 365, 0.7, 20.0, a, b)
        assert np.isclose(got[0], mean, rtol=1e-5)


def test_histories_and_tiny_tables(spark):
    lines = hand_lines(spark).where("customer_id is not null").withColumn("revenue", revenue())
    got = {r.customer_id: tuple(r)[1:] for r in lifetime.purchase_histories(lines, SNAPSHOT).collect()}
    assert got[1] == (1, 76, 77, (10 + 10 + 3 + 5 + 12) / 2)
    assert got[2] == (0, 0, 91, -4.0)
    assert 3 not in got and 4 not in got
    one = lifetime.customer_lifetime_value(lines.where("customer_id = 2"), SNAPSHOT).collect()
    assert len(one) == 1 and one[0].p_alive == 1 and np.isfinite(one[0].lifetime_value)
    assert lifetime.customer_lifetime_value(lines.limit(0), SNAPSHOT).count() == 0
