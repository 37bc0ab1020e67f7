"""Market-basket analysis: baskets, frequent itemsets and association rules.

Frequent itemsets come from MLlib's parallel FP-Growth.  Rules are derived
from the itemsets with joins on their counts, so the confidence and lift
thresholds are compared exactly (in decimals) rather than on rounded ratios.
A basket is the sorted set of distinct products of one purchase invoice;
single-item baskets count towards the number of baskets N.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import MIN_CONFIDENCE, MIN_LIFT, MIN_SUPPORT
from tillroll.operators.ranking import quantile_columns, rank_rows
from tillroll.operators.sales import purchases
from tillroll.session import cut_lineage

ITEMS = T.ArrayType(T.StringType())
_COUNT = T.DecimalType(38, 0)
# Lines whose baskets one task puts together.
LINES_PER_PART = 1_000_000


def build_baskets(lines: DataFrame, invoice: str = "invoice", item: str = "description") -> DataFrame:
    """One row per purchase invoice: sorted distinct non-null items and their number."""
    return (purchases(lines).where(F.col(item).isNotNull())
            .groupBy(invoice).agg(F.array_sort(F.collect_set(item)).alias("items"))
            .select(F.col(invoice).alias("invoice"), "items", F.size("items").cast(T.IntegerType()).alias("n_items")))


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Basket count, single-item baskets and summary statistics of basket size."""
    base = baskets.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("baskets"),
        F.count_if(F.col("n_items") == 1).cast(T.LongType()).alias("single_item"),
        F.avg(F.col("n_items").cast(T.DoubleType())).alias("mean"),
        F.stddev_samp(F.col("n_items").cast(T.DoubleType())).alias("std"),
        F.min("n_items").cast(T.IntegerType()).alias("min"),
        F.max("n_items").cast(T.IntegerType()).alias("max"),
    )
    quarts = quantile_columns(baskets, "n_items", [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    return base.crossJoin(quarts).select("baskets", "single_item", "mean", "std", "min", "q25", "median", "q75", "max")


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT, min_count: int = 1,
                      n_baskets: int | None = None) -> DataFrame:
    """Itemsets in at least max(ceil(min_support N), min_count) baskets, the threshold taken exactly.

    Returns sorted items, freq, text form and length.  ``min_count`` guards
    small basket sets: with a threshold of one basket every subset of every
    basket is frequent, which is exponential in the basket size.
    """
    n = n_baskets if n_baskets is not None else baskets.count()
    # The count threshold in exact decimals, then half a basket below it, so
    # the miner's own ceil(support x N) lands on it whatever the rounding.
    threshold = max(math.ceil(Decimal(repr(float(min_support))) * n), min_count, 1)
    if threshold > n:
        # Fewer baskets than the threshold: nothing can be frequent.
        return _empty_itemsets(baskets)
    support = (threshold - 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets.select("items"))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast(T.LongType()).alias("freq"))
    return sets.select("items", "freq", F.array_join("items", ", ").alias("itemset"),
                       F.size("items").cast(T.IntegerType()).alias("length"))


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = MIN_CONFIDENCE,
                      min_lift: float = MIN_LIFT) -> DataFrame:
    """Rules X -> {y} from frequent itemsets, with support, confidence and lift.

    For every frequent set Z with at least two items and every y in Z, X is
    Z without y.  Kept when count(Z) >= min_confidence count(X) and
    count(Z) N >= min_lift count(X) count(y), compared as exact decimals.
    """
    sets = itemsets.select("items", "freq")
    cand = (sets.where(F.size("items") >= 2)
                .select(F.col("items").alias("_z"), F.col("freq").alias("_fz"), F.explode("items").alias("_y"))
                .withColumn("_x", F.array_except("_z", F.array("_y"))))
    with_x = cand.join(sets.select(F.col("items").alias("_x"), F.col("freq").alias("_fx")), "_x")
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("_y"), F.col("freq").alias("_fy"))
    rules = with_x.join(singles, "_y")
    n = F.lit(int(n_baskets)).cast(_COUNT)
    fz, fx, fy = (F.col(c).cast(_COUNT) for c in ("_fz", "_fx", "_fy"))
    # Thresholds as exact fractions p / q, compared in whole numbers.
    cp, cq = Decimal(repr(float(min_confidence))).as_integer_ratio()
    lp, lq = Decimal(repr(float(min_lift))).as_integer_ratio()
    conf_ok = fz * F.lit(cq).cast(_COUNT) >= F.lit(cp).cast(_COUNT) * fx
    lift_ok = fz * n * F.lit(lq).cast(_COUNT) >= F.lit(lp).cast(_COUNT) * fx * fy
    return rules.where(conf_ok & lift_ok).select(
        F.col("_x").alias("antecedent"),
        F.array("_y").alias("consequent"),
        (F.col("_fz").cast(T.DoubleType()) / F.lit(float(n_baskets))).alias("support"),
        (F.col("_fz").cast(T.DoubleType()) / F.col("_fx").cast(T.DoubleType())).alias("confidence"),
        ((F.col("_fz").cast(T.DoubleType()) * F.lit(float(n_baskets)))
         / (F.col("_fx").cast(T.DoubleType()) * F.col("_fy").cast(T.DoubleType()))).alias("lift"),
    )


def mine_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               min_lift: float = MIN_LIFT, min_count: int = 1) -> tuple[DataFrame, DataFrame]:
    """Frequent itemsets and association rules of a basket table."""
    n = baskets.count()
    sets = frequent_itemsets(baskets, min_support, min_count, n) if n else _empty_itemsets(baskets)
    return sets, association_rules(sets, max(n, 1), min_confidence, min_lift)


def _empty_itemsets(baskets: DataFrame) -> DataFrame:
    schema = "items array<string>, freq bigint, itemset string, length int"
    return baskets.sparkSession.createDataFrame([], schema)


def rule_order(metric: str = "lift") -> list[Column]:
    """Strongest first: the metric, lift, then confidence (all to 6 decimals), then the item texts."""
    measures = dict.fromkeys([metric, "lift", "confidence"])
    return [*[F.round(m, 6).desc() for m in measures],
            F.array_join("antecedent", ", ").asc(), F.array_join("consequent", ", ").asc()]


def rule_label() -> Column:
    return F.concat(F.array_join("antecedent", ", "), F.lit(" => "), F.array_join("consequent", ", "))


def top_rules(rules: DataFrame, n: int = 20, metric: str = "lift") -> DataFrame:
    """The n strongest rules by ``metric`` (support, confidence or lift) with a readable label."""
    order = rule_order(metric)
    best = rules.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
    return ranked.select("rank", rule_label().alias("label"), "antecedent", "consequent", "support", "confidence", "lift")


def filter_rules(rules: DataFrame, min_lift: float = 1.5) -> DataFrame:
    """Rules with lift >= min_lift, unchanged, ranked strongest first (no cut)."""
    kept = rules.where(F.col("lift") >= F.lit(float(min_lift)))
    ranked = rank_rows(kept, rule_order(), rank_col="rank")
    return ranked.select(F.col("rank").cast(T.IntegerType()).alias("rank"),
                         "antecedent", "consequent", "support", "confidence", "lift")


def rule_kpis(rules: DataFrame) -> DataFrame:
    """Number of rules and the highest lift and confidence (null when there are none)."""
    return rules.agg(F.count(F.lit(1)).cast(T.LongType()).alias("rules"),
                     F.max("lift").alias("max_lift"), F.max("confidence").alias("max_confidence"))


def product_pairs(lines: DataFrame, owners: DataFrame, label: str = "segment",
                  min_support: float = MIN_SUPPORT) -> DataFrame:
    """Products bought together within each group of customers, with support, confidence and lift.

    ``owners`` gives each customer's ``label``.  A basket is what the group's
    customers bought on one invoice.  Products too rare to be in a frequent
    pair are dropped before pairs are formed.
    """
    sold = (purchases(lines).where(F.col("description").isNotNull())
            .join(owners.select("customer_id", label), "customer_id")
            .select(label, "invoice", F.col("description").alias("item")))
    # Invoices hold few repeats: dealing them out first spares each task a table of all lines it reads.
    parts = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(lines.count() / LINES_PER_PART))
    bought = cut_lineage(sold.repartition(parts, label, "invoice").distinct())
    p, q = Decimal(repr(float(min_support))).as_integer_ratio()
    often = F.col("baskets").cast(_COUNT) * q >= F.col("n").cast(_COUNT) * p
    total = bought.select(label, "invoice").distinct().groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per label, then at most (mean basket size / min_support) products per label.
    items = bought.groupBy(label, "item").agg(F.count(F.lit(1)).alias("baskets")).join(F.broadcast(total), label).where(often)
    # Pairs are counted by the numbers of their products, which take less memory than the names.
    items = cut_lineage(items.withColumn("id", F.monotonically_increasing_id()))

    baskets = (bought.join(F.broadcast(items.select(label, "item", "id")), [label, "item"])
               .groupBy(label, "invoice").agg(F.array_sort(F.collect_set(F.struct("item", "id")))["id"].alias("ids")))
    firsts = baskets.select("ids", F.posexplode("ids").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))

    a = items.select(label, F.col("id").alias("a"), F.col("item").alias("item_a"), F.col("baskets").alias("with_a"), "n")
    b = items.select(F.col("id").alias("b"), F.col("item").alias("item_b"), F.col("baskets").alias("with_b"))
    found = counts.join(F.broadcast(a), "a").where(often).join(F.broadcast(b), "b")
    return found.select(
        label, "item_a", "item_b", "baskets", (F.col("baskets") / F.col("n")).alias("support"),
        (F.col("baskets") / F.col("with_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("with_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * F.col("n") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))


def recommend_products(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Products that rules suggest to each customer and that the customer never bought.

    A rule applies to customers who own all of its antecedent.  Each product
    is justified by the strongest rule that leads to it, and a customer's
    products are ranked by those rules.
    """
    ranked = cut_lineage(filter_rules(rules, 0.0).select(
        F.col("rank").alias("rule"), "antecedent", F.col("consequent")[0].alias("product"), "confidence", "lift"))
    owned = cut_lineage(purchases(lines).where(F.col("description").isNotNull())
                        .select("customer_id", F.col("description").alias("item")).distinct())
    wanted = ranked.select("rule", "product", F.size("antecedent").alias("needs"), F.explode("antecedent").alias("item"))
    applicable = (owned.join(wanted, "item").groupBy("customer_id", "rule", "product", "needs")
                  .agg(F.count(F.lit(1)).alias("has")).where("has = needs"))
    best = applicable.groupBy("customer_id", "product").agg(F.min("rule").alias("rule"))
    new = best.join(owned.withColumnRenamed("item", "product"), ["customer_id", "product"], "left_anti")
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("rule")).cast(T.IntegerType())
    return new.join(ranked.drop("product"), "rule").select(
        "customer_id", place.alias("rank"), "product", "antecedent", "confidence", "lift")
