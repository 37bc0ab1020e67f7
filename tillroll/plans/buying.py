"""Jobs on repeat purchases, on what customers will still bring, and on the margin of what was sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import lifetime, margins, repeat_buying
from tillroll.plans.inputs import SOURCE_TABLES, clean_lines, layer_root, source_signature
from tillroll.sources import layers
from tillroll.sources.tables import table_path


def repurchase_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How long customers take to buy again after a first and after a later purchase."""
    return repeat_buying.repurchase_curves(clean_lines(spark, folder))


def next_order_products(spark: SparkSession, folder: str) -> DataFrame:
    """What customers buy in the order after one that holds a given product."""
    return repeat_buying.next_order_products(clean_lines(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each customer is still active, how often they will buy in the next year and what that is worth."""
    return lifetime.customer_lifetime_value(clean_lines(spark, folder))


def category_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly margins by category, department and overall, from lines costed and stored as ``costed_lines``."""
    ranges, costs = (spark.read.parquet(table_path(folder, name)) for name in ("product_ranges", "unit_costs"))
    root = layer_root(spark, folder, source_signature(spark, folder, (*SOURCE_TABLES, "product_ranges", "unit_costs")))
    layers.write_table(margins.cost_lines(clean_lines(spark, folder), ranges, costs), root, "costed_lines")
    return margins.category_margins(layers.read_table(spark, root, "costed_lines"))
