"""Market-basket jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import MIN_SUPPORT
from tillroll.operators import baskets, rfm
from tillroll.plans.inputs import clean_lines, layer_root
from tillroll.plans.stages import basket_stage
from tillroll.sources import layers


def build_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """One basket of sorted distinct products per purchase invoice."""
    return baskets.build_baskets(clean_lines(spark, folder))


def basket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Basket count, single-item baskets and basket-size statistics."""
    return baskets.basket_stats(build_baskets(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets, most frequent first (ties by their text form)."""
    sets = baskets.frequent_itemsets(build_baskets(spark, folder), min_support)
    return sets.orderBy(F.col("freq").desc(), F.col("itemset").asc())


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The stored association rules at the default thresholds; mined first if there are none."""
    stored = layers.read_table(spark, layer_root(spark, folder), "basket_rules", optional=True)
    return basket_stage(spark, folder) if stored is None else stored


def top_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty strongest association rules, with readable labels."""
    return baskets.top_rules(basket_rules(spark, folder), 20)


def filter_rules(spark: SparkSession, folder: str, min_lift: float = 1.5) -> DataFrame:
    """Rules at or above a stricter lift, strongest first."""
    return baskets.filter_rules(basket_rules(spark, folder), min_lift)


def rule_kpis(spark: SparkSession, folder: str, min_lift: float = 1.5) -> DataFrame:
    """Number of rules and the highest lift and confidence after the lift filter."""
    return baskets.rule_kpis(filter_rules(spark, folder, min_lift))


def top_rules_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty strongest association rules by support, by confidence and by lift."""
    rules = basket_rules(spark, folder)
    by_support, by_confidence, by_lift = (
        baskets.top_rules(rules, 20, metric).select(F.lit(metric).alias("metric"), "*")
        for metric in ("support", "confidence", "lift"))
    return by_support.unionByName(by_confidence).unionByName(by_lift)


def segment_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products that each rule segment's customers buy together, in at least 2% of the segment's baskets."""
    lines = clean_lines(spark, folder)
    return baskets.product_pairs(lines, rfm.rule_segments(lines))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products each customer may want next, by the stored association rules."""
    return baskets.recommend_products(clean_lines(spark, folder), basket_rules(spark, folder))
