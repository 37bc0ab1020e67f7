"""Cleaning raw invoice lines into the silver layer.

Steps, in order: normalise stock code and description (edge white space off,
upper case), drop lines without a customer, keep positive prices, drop
excluded stock codes, keep the home country, then keep one row per distinct
line.  Normalisation comes before de-duplication, so lines that differ only in
spacing or case collapse into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import DEFAULT_EXCLUDED_CODES, HOME_COUNTRY, LINE_COLUMNS
from tillroll.functions.columns import (
    col_, is_purchase, is_return, normalize_text, revenue, strip_spaces,
)


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Strip and upper-case stock code and description."""
    return (lines.withColumn("stock_code", normalize_text("stock_code"))
                 .withColumn("description", normalize_text("description")))


def excluded_code(code: str | Column, patterns: Sequence[str]) -> Column:
    """True when a (normalised) stock code matches an exclusion pattern.

    A pattern ending in ``*`` matches any code starting with the part before
    it; every other character, ``_`` included, is literal.  A null code is
    never excluded.
    """
    c = col_(code)
    upper = [p.upper() for p in patterns]
    exact = sorted({p for p in upper if not p.endswith("*")})
    prefixes = sorted({p[:-1] for p in upper if p.endswith("*")})
    cond = F.lit(False)
    if exact:
        cond = cond | c.isin(*exact)
    for prefix in prefixes:
        cond = cond | c.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def step_flags(patterns: Sequence[str], country: str = HOME_COUNTRY,
               drop_missing_customer: bool = True) -> list[tuple[str, Column]]:
    """The filter of each row-level cleaning step, on normalised lines."""
    # Price and country tests are left bare (a WHERE drops their nulls) so the
    # country equality reaches the Parquet scan as a pushed filter.
    customer_known = F.col("customer_id").isNotNull() if drop_missing_customer else F.lit(True)
    return [
        ("customer known", customer_known),
        ("price > 0", F.col("price") > 0),
        ("stock code not excluded", ~excluded_code("stock_code", patterns)),
        ("country matches", F.col("country") == F.lit(country)),
    ]


def filter_lines(lines: DataFrame, patterns: Sequence[str] = DEFAULT_EXCLUDED_CODES,
                 country: str | None = HOME_COUNTRY,
                 drop_missing_customer: bool = True) -> DataFrame:
    """Row-level cleaning steps (normalise, customer, price, code, country), no de-duplication."""
    flags = step_flags(patterns, country or "", drop_missing_customer)
    if country is None:
        flags = flags[:3]
    keep = F.lit(True)
    for _, flag in flags:
        keep = keep & flag
    return normalize_lines(lines).where(keep)


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add signed revenue = quantity x price."""
    return lines.withColumn("revenue", revenue())


add_revenue = with_revenue


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop lines without a customer."""
    return lines.where(F.col("customer_id").isNotNull())


def keep_priced(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive price; quantity is not filtered."""
    return lines.where(F.col("price") > 0)


def exclude_stock_codes(lines: DataFrame, patterns: Sequence[str] = DEFAULT_EXCLUDED_CODES) -> DataFrame:
    """Drop lines whose stock code matches an exclusion pattern; null codes stay."""
    return lines.where(~excluded_code("stock_code", patterns))


def filter_country(lines: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Keep lines of one country, compared exactly (case and spaces matter)."""
    return lines.where(F.col("country") == F.lit(country))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line over the eight line columns, nulls equal."""
    return lines.dropDuplicates(list(LINE_COLUMNS))


def clean_transactions(lines: DataFrame, patterns: Sequence[str] = DEFAULT_EXCLUDED_CODES,
                       country: str | None = HOME_COUNTRY,
                       drop_missing_customer: bool = True) -> DataFrame:
    """Distinct clean lines with revenue (the silver table).

    ``lines`` are conformed raw lines (eight columns).  ``country=None`` keeps
    every country.  De-duplication is one hash aggregate with map-side
    combining, keyed on all eight columns, so no single key is hot.
    """
    kept = filter_lines(lines.select(*LINE_COLUMNS), patterns, country, drop_missing_customer)
    return with_revenue(kept.dropDuplicates(list(LINE_COLUMNS)))


def split_purchases_returns(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases (invoice not starting with C) and returns."""
    return lines.where(is_purchase()), lines.where(is_return())


def cleaning_funnel(lines: DataFrame, patterns: Sequence[str] = DEFAULT_EXCLUDED_CODES,
                    country: str = HOME_COUNTRY) -> DataFrame:
    """Rows left after each cleaning step and their share of the raw rows, in one scan.

    The last step counts distinct kept lines with the same expressions as
    ``clean_transactions``, so it always equals the silver row count.
    """
    flags = step_flags(patterns, country)
    norm = normalize_lines(lines.select(*LINE_COLUMNS))
    aggs = [F.count(F.lit(1)).alias("s1")]
    cumulative = F.lit(True)
    for i, (_, flag) in enumerate(flags, start=2):
        cumulative = cumulative & flag
        aggs.append(F.count_if(cumulative).alias(f"s{i}"))
    aggs.append(F.count_distinct(F.when(cumulative, F.struct(*LINE_COLUMNS))).alias("s6"))
    counts = norm.agg(*aggs)
    names = ["raw"] + [name for name, _ in flags] + ["deduplicated"]
    stack = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(names, start=1))
    long = counts.selectExpr(f"s1 AS raw_rows", f"stack({len(names)}, {stack}) AS (step, step_name, rows)")
    return long.select(
        F.col("step").cast(T.IntegerType()).alias("step"),
        F.col("step_name"),
        F.col("rows").cast(T.LongType()).alias("rows"),
        F.bround(F.try_divide(F.col("rows") * 100.0, F.col("raw_rows").cast(T.DoubleType())), 1).alias("pct_of_raw"),
    )


_INVOICE_PATTERN = r"^[CA]?[0-9]+\z"


def quarantine_reason(raw: DataFrame) -> Column:
    """First schema rule a raw line breaks, or null when it is valid."""
    required = ["invoice", "stock_code", "quantity", "invoice_ts", "price", "country"]
    null_field = F.lit(False)
    for name in required:
        null_field = null_field | F.col(name).isNull()
    cust = F.col("customer_id")
    bad_customer = cust.isNotNull() & (F.isnan(cust) | (cust != F.floor(cust)))
    price = F.col("price")
    bad_price = F.isnan(price) | (F.abs(price - F.round(price, 3)) > 1e-9)
    empty_code = F.length(strip_spaces("stock_code")) == 0
    return (F.when(null_field, "null_field")
             .when(~F.col("invoice").rlike(_INVOICE_PATTERN), "bad_invoice")
             .when(bad_customer, "bad_customer")
             .when(bad_price, "bad_price")
             .when(empty_code, "empty_code"))


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines (all columns, repeats kept) that break a schema rule, with the first reason."""
    return raw.withColumn("reason", quarantine_reason(raw)).where(F.col("reason").isNotNull())


def valid_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that pass every schema rule, unchanged."""
    return raw.where(quarantine_reason(raw).isNull())
