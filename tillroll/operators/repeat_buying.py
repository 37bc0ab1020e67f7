"""When customers come back, and what they buy when they do."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.constants import SNAPSHOT
from tillroll.functions.columns import snapshot_start
from tillroll.operators.ranking import rank_rows
from tillroll.operators.sales import purchases
from tillroll.session import cut_lineage


def repurchase_curves(lines: DataFrame, until: _dt.date = SNAPSHOT) -> DataFrame:
    """Kaplan-Meier curves of the days from a purchase date to the customer's next one.

    A customer's last wait has no end yet: it counts as at risk until
    ``until``, which keeps new customers from making returns look faster or
    rarer than they are.  One row per day on which a wait ended, for waits
    after a first purchase and after later ones.
    """
    days = purchases(lines).where(F.col("invoice_ts") < snapshot_start(until)).select(
        "customer_id", F.to_date("invoice_ts").alias("date")).distinct()
    own = Window.partitionBy("customer_id").orderBy("date")
    following = F.lead("date").over(own)
    waits = days.select(F.when(F.row_number().over(own) == 1, "first").otherwise("later").alias("purchase"),
                        F.datediff(F.coalesce(following, F.lit(until)), "date").alias("day"), following.isNotNull().alias("ended"))
    # From here on there is at most one row per kind of purchase and day.
    counted = waits.groupBy("purchase", "day").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("returned"))
    longer = Window.partitionBy("purchase").orderBy(F.col("day").desc())
    ended = counted.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
    until_now = Window.partitionBy("purchase").orderBy("day")
    return ended.select("purchase", "day", "at_risk", "returned",
                        F.product(1 - F.col("returned") / F.col("at_risk")).over(until_now).alias("waiting_share"))


def next_order_products(lines: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Products that follow a product in the customer's next order, the same product included.

    A step is an order with the next one of the same customer; ``support`` is
    a pair's share of all steps.  A pair is never more frequent than either
    of its products, so rare ones are left out before pairs are formed.
    """
    bought = purchases(lines)
    orders = bought.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("time"))
    placed = cut_lineage(rank_rows(orders, ["time", "invoice"], ["customer_id"], rank_col="number").drop("time"))
    after = placed.select("customer_id", F.col("invoice").alias("next_invoice"), (F.col("number") - 1).alias("number"))
    steps = cut_lineage(placed.join(after, ["customer_id", "number"]).select("customer_id", "invoice", "next_invoice"))
    total = steps.count()
    held = bought.where(F.col("description").isNotNull()).select("customer_id", "invoice", "description").distinct()

    def side(order: str, product: str) -> tuple[DataFrame, DataFrame]:
        """The frequent products of one end of the steps, and how many steps each is in."""
        named = held.select("customer_id", F.col("invoice").alias(order), F.col("description").alias(product))
        rows = steps.join(named, ["customer_id", order])
        counts = cut_lineage(rows.groupBy(product).agg(F.count(F.lit(1)).alias(f"{product}_steps")).where(F.col(f"{product}_steps") >= min_support * total))
        # At most the mean number of products in an order, divided by the support.
        return rows.join(F.broadcast(counts.select(product)), product), counts

    (first, first_counts), (second, second_counts) = side("invoice", "product"), side("next_invoice", "next_product")
    pairs = first.join(second, ["customer_id", "invoice", "next_invoice"]).groupBy("product", "next_product").agg(F.count(F.lit(1)).alias("steps"))
    confidence = F.col("steps") / F.col("product_steps")
    return (pairs.where(F.col("steps") >= min_support * total)
            .join(F.broadcast(first_counts), "product").join(F.broadcast(second_counts), "next_product")
            .select("product", "next_product", "steps", (F.col("steps") / total).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("next_product_steps") / total)).alias("lift")))
