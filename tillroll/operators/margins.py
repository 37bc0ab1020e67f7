"""What sold goods cost, and what is left of their revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import month_end
from tillroll.operators.sales import MONEY
from tillroll.sources.tables import conform_price


def cost_lines(lines: DataFrame, ranges: DataFrame, costs: DataFrame) -> DataFrame:
    """Clean lines with their product's department and category and the unit cost in force at their time.

    A cost holds from the start of ``valid_from`` until the product's next
    one.  Lines without a product range or a cost yet keep nulls there.
    """
    dated = costs.groupBy("stock_code", "valid_from").agg(F.max(conform_price(F.col("unit_cost"))).alias("unit_cost"))
    until = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    dated = dated.select(F.col("stock_code").alias("code"), "unit_cost", F.col("valid_from").cast("timestamp_ntz").alias("since"),
                         until.cast("timestamp_ntz").alias("until"))
    time = F.col("invoice_ts")
    in_force = (F.col("stock_code") == F.col("code")) & (time >= F.col("since")) & (F.col("until").isNull() | (time < F.col("until")))
    filed = lines.join(ranges.select("stock_code", "department", "category"), "stock_code", "left")
    return filed.join(dated, in_force, "left").drop("code", "since", "until")


def category_margins(costed: DataFrame) -> DataFrame:
    """Monthly revenue, cost and margin per category, per department and overall.

    Only lines with a known cost count towards the three; the revenue of the
    others stands in ``uncosted_revenue``.  Lines that are filed nowhere form
    groups of their own.
    """
    known = F.col("unit_cost").isNotNull()

    def total(amount: Column, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, amount)), F.lit(0)).cast(MONEY)

    rows = costed.select(month_end().alias("month_end"), "department", "category", "revenue", "quantity", "unit_cost")
    month, department, category = F.col("month_end"), F.col("department"), F.col("category")
    grouped = rows.groupingSets([[month, department, category], [month, department], [month]], month, department, category).agg(
        F.grouping_id().alias("left_out"), total(F.col("revenue"), known).alias("revenue"),
        total(F.col("quantity") * F.col("unit_cost"), known).alias("cost"), total(F.col("revenue"), ~known).alias("uncosted_revenue"))
    margin = F.col("revenue") - F.col("cost")
    level = F.when(F.col("left_out") == 0, "category").when(F.col("left_out") == 1, "department").otherwise("all")
    return grouped.select(level.alias("level"), "month_end", "department", "category", "revenue", "cost", margin.cast(MONEY).alias("margin"),
                          F.try_divide(100 * margin.cast("double"), F.col("revenue").cast("double")).alias("margin_pct"), "uncosted_revenue")
