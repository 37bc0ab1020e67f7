"""How many units of each product will be sold next, learned from earlier periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.constants import SNAPSHOT
from tillroll.operators.sales import purchases
from tillroll.session import cut_lineage

PERIOD_DAYS = 28
# Periods in a year: the season of a period is seen in the one this many before it.
YEAR = 13


def _histories(lines: DataFrame, until: _dt.date) -> DataFrame:
    """Each product's units by period, counted back from ``until`` (0: the last one), and the period of its first sale."""
    sold = purchases(lines).where(F.col("description").isNotNull() & (F.to_date("invoice_ts") < F.lit(until)))
    period = F.floor((F.datediff(F.lit(until), F.to_date("invoice_ts")) - 1) / PERIOD_DAYS).cast("int")
    units = sold.groupBy(F.col("description").alias("product"), period.alias("period")).agg(F.sum("quantity").alias("units"))
    # At most one entry per period of the whole history.
    return units.groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("units"),
                                        F.max("period").alias("oldest"))


def forecast_demand(lines: DataFrame, until: _dt.date = SNAPSHOT) -> DataFrame:
    """Units expected in the 28 days from ``until``, and from 28 days before it, where they can be checked.

    A linear model of the logarithm of units learns from the periods of the
    year before each forecast, all of which had ended by then: recent sales,
    their mean over half a year and those of the same season a year ago.
    One row per date and product bought before it.  Without earlier periods
    to learn from, a product is expected to sell as before.
    """
    def units(back: int) -> Column:
        return F.coalesce(F.element_at("units", F.col("period") + back), F.lit(0))

    def log_units(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)).cast("double"))

    features = {f"last_{k}": log_units(units(k)) for k in (1, 2, 3)}
    features["half_year"] = log_units(sum((units(k) for k in range(2, 7)), units(1)) / 6)
    features["season"] = log_units(units(YEAR))
    features["season_after"] = log_units(units(YEAR - 1))
    features["new"] = (F.col("oldest") < F.col("period") + YEAR).cast("double")
    # Period -1 begins at ``until``; a product takes part once it has been sold.
    periods = F.explode(F.sequence(F.lit(-1), F.least(F.col("oldest") - 1, F.lit(YEAR)))).alias("period")
    rows = _histories(lines, until).select("product", "units", "oldest", periods).select(
        "product", "period", units(1).alias("units_before"), units(0).alias("sold"), log_units(units(0)).alias("label"),
        *(value.alias(name) for name, value in features.items()))
    rows = cut_lineage(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows).drop(*features))

    def forecast(period: int) -> DataFrame:
        wanted, known = rows.where(F.col("period") == period), rows.where(F.col("period").between(period + 1, period + YEAR))
        expected = F.greatest(F.col("units_before"), F.lit(0)).cast("double")
        if known.head(1):
            wanted = LinearRegression(regParam=1e-4).fit(known).transform(wanted)
            expected = F.expm1(F.greatest("prediction", F.lit(0.0)))
        actual = F.when(F.lit(period >= 0), F.col("sold"))
        return wanted.select(F.lit(until - _dt.timedelta(PERIOD_DAYS * (period + 1))).alias("as_of"), "product", "units_before",
                             actual.alias("units_actual"), expected.alias("forecast"))

    return forecast(0).union(forecast(-1))
