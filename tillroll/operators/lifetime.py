"""How often customers will still buy, by the BG/NBD model of purchases and dropping out.

While active, a customer buys at a rate of their own and may drop out after
any purchase; rates and drop-out chances vary between customers by a gamma
and a beta distribution with the parameters ``r``, ``alpha``, ``a`` and ``b``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.constants import SNAPSHOT
from tillroll.functions.columns import snapshot_start
from tillroll.operators.sales import purchases
from tillroll.session import cut_lineage

HISTORY = ["repeats", "last_day", "age"]
PARAMETERS = ["r", "alpha", "a", "b"]
# Points of the quadrature over drop-out chances.
NODES = 96


def purchase_histories(lines: DataFrame, until: _dt.date = SNAPSHOT) -> DataFrame:
    """Per customer with a purchase before ``until``: repeat purchase dates, last one and age in days, revenue per date."""
    known = lines.where(F.col("invoice_ts") < snapshot_start(until))
    dates = purchases(known).select("customer_id", F.to_date("invoice_ts").alias("date"))
    dates = dates.groupBy("customer_id").agg(
        F.count_distinct("date").alias("dates"), F.min("date").alias("first"), F.max("date").alias("last"))
    revenue = known.groupBy("customer_id").agg(F.sum("revenue").cast("double").alias("total"))
    return dates.join(revenue, "customer_id").select(
        "customer_id", (F.col("dates") - 1).alias("repeats"), F.datediff("last", "first").alias("last_day"),
        F.datediff(F.lit(until), "first").alias("age"), (F.col("total") / F.col("dates")).alias("value_per_date"))


def dropped_odds(x: np.ndarray, last: np.ndarray, age: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Log odds that a customer has dropped out; without repeats that cannot be."""
    odds = np.log(a) - np.log(b + np.maximum(x, 1) - 1) + (r + x) * (np.log(alpha + age) - np.log(alpha + last))
    return np.where(x > 0, odds, -np.inf)


def log_likelihood(x: np.ndarray, last: np.ndarray, age: np.ndarray, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Log-likelihood of each history; the ratios of gamma functions are sums over the repeats."""
    k = np.arange(x.max(initial=0))
    ratios = np.concatenate(([0.0], np.cumsum(np.log(r + k) + np.log(b + k) - np.log(a + b + k))))
    active = r * np.log(alpha) - (r + x) * np.log(alpha + age)
    return ratios[x] + active + np.logaddexp(0, dropped_odds(x, last, age, r, alpha, a, b))


def _mean_likelihoods(counted: DataFrame, total: int, points: np.ndarray) -> np.ndarray:
    """Mean log-likelihood per customer for each row of logged parameters, in one pass over the counted histories."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(points))
        for batch in batches:
            x, last, age, n = (batch[c].to_numpy() for c in [*HISTORY, "n"])
            sums += [n @ log_likelihood(x, last, age, *np.exp(p)) for p in points]
        yield pd.DataFrame({"sums": [sums]})

    parts = counted.mapInPandas(add, "sums array<double>")
    found = parts.agg(*(F.sum(F.col("sums")[k]) for k in range(len(points)))).first()
    return np.array(found) / total


def fit_purchase_model(histories: DataFrame) -> dict[str, float] | None:
    """Parameters of greatest likelihood, every customer weighing the same; None without customers.

    Damped Newton steps on the logged parameters.  Derivatives come from
    differences between nearby points, all measured in one pass, as are the
    steps of different damping.
    """
    counted = cut_lineage(histories.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("n")))
    total, age = counted.agg(F.sum("n"), F.sum(F.col("n") * F.col("age"))).first()
    if not total:
        return None
    width, size = 1e-3, len(PARAMETERS)
    unit = np.eye(size) * width
    pairs = [(i, j) for i in range(size) for j in range(i)]
    around = np.array([np.zeros(size), *unit, *-unit, *(unit[i] + unit[j] for i, j in pairs), *(-unit[i] - unit[j] for i, j in pairs)])
    damping = 10.0 ** np.arange(-6, 3)
    at = np.log([0.5, max(age / total / 4, 1.0), 0.5, 2.0])
    for _ in range(60):
        found = _mean_likelihoods(counted, total, at + around)
        here, up, down = found[0], found[1 : size + 1], found[size + 1 : 2 * size + 1]
        slope = (up - down) / (2 * width)
        bend = np.diag((up + down - 2 * here) / width**2)
        both = found[2 * size + 1 :].reshape(2, -1).sum(axis=0)
        for (i, j), value in zip(pairs, both, strict=True):
            bend[i, j] = bend[j, i] = (value + 2 * here - up[i] - down[i] - up[j] - down[j]) / (2 * width**2)
        curve, axes = np.linalg.eigh(-bend)
        steps = np.array([axes @ ((axes.T @ slope) / (np.abs(curve) + d)) for d in damping])
        steps /= np.maximum(np.abs(steps).max(axis=1, keepdims=True) / 2, 1)
        tried = np.clip(at + steps, -14, 14)
        values = _mean_likelihoods(counted, total, tried)
        best = int(values.argmax())
        if values[best] <= here + 1e-9:
            break
        at = tried[best]
    return dict(zip(PARAMETERS, map(float, np.exp(at)), strict=True))


def _chances(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that average smooth functions over a beta distribution (Gauss-Jacobi quadrature)."""
    k, p, q = np.arange(1, NODES), b - 1, a - 1
    s = 2 * k + p + q
    middle = np.concatenate(([(q - p) / (p + q + 2)], (q - p) * (q + p) / (s * (s + 2))))
    beside = 4 * k * (k + p) * (k + q) / (s**2 * (s + 1))
    # For k = 1 the factor (k + p + q) / (s - 1) is one, also where both are zero.
    beside[1:] *= (k[1:] + p + q) / (s[1:] - 1)
    values, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(beside), 1) + np.diag(np.sqrt(beside), -1))
    return np.clip((1 + values) / 2, 1e-300, 1), vectors[0] ** 2


def expected_purchases(x: np.ndarray, age: np.ndarray, days: int, r: float, alpha: float, a: float, b: float) -> np.ndarray:
    """Purchase dates that a customer who is still active will have in the next ``days``.

    For a known chance p of dropping out the mean has a closed form, which is
    averaged over p.
    """
    kinds, kind = np.unique(x, return_inverse=True)
    result = np.empty(len(x))
    for number, repeats in enumerate(kinds):
        rows = np.flatnonzero(kind == number)
        p, weight = _chances(a, b + repeats)
        still = np.log1p(p * days / (alpha + age[rows, None]))
        result[rows] = (-np.expm1(-(r + repeats) * still) / p) @ weight
    return result


def customer_lifetime_value(lines: DataFrame, until: _dt.date = SNAPSHOT, days: int = 365) -> DataFrame:
    """Whether each customer is still active, how often they will buy in the next ``days``, and what that is worth.

    One row per customer with a purchase before ``until``, with the fitted
    parameters on every row; no rows without such customers.
    """
    histories = cut_lineage(purchase_histories(lines, until))
    model = fit_purchase_model(histories) or dict.fromkeys(PARAMETERS, 1.0)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, last, age = (batch[c].to_numpy() for c in HISTORY)
            alive = np.exp(-np.logaddexp(0, dropped_odds(x, last, age, **model)))
            expected = alive * expected_purchases(x, age, days, **model)
            yield batch.assign(**model, p_alive=alive, expected_purchases=expected, lifetime_value=expected * batch["value_per_date"])

    added = ", ".join(f"{c} double" for c in [*PARAMETERS, "p_alive", "expected_purchases", "lifetime_value"])
    return histories.mapInPandas(score, f"customer_id bigint, repeats bigint, last_day int, age int, value_per_date double, {added}")
