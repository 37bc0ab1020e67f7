"""Physical plans: built-in expressions only, and no single-task step over rows that grow with the data.

A single-partition exchange is allowed only over a top-k or over an
aggregate that is not keyed by customer, invoice or product (a global total,
per-partition counts, per-segment or per-month rows).
"""

from __future__ import annotations

import pytest

CORE = ["clean_transactions", "cleaning_funnel", "dataset_overview", "country_distribution", "monthly_trends",
        "top_products_by_revenue", "compute_rfm", "score_quintiles", "rule_segments", "rule_segment_summary",
        "revenue_concentration", "describe_invoice_sizes", "customer_view", "segment_summary_fixed",
        "segment_box_stats", "top_products_per_segment", "segment_drilldown", "country_rule_segments",
        "segment_monthly_trends", "build_baskets", "cohort_retention", "filter_rules"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_steps_are_small(plan: str) -> bool:
    """True when every single-partition exchange sits over a top-k or a small-keyed aggregate."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        reduced = False
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "TakeOrderedAndProject" in below:
                reduced = True
                break
            if "HashAggregate" in below or "SortAggregate" in below:
                keys = below.split("keys=[", 1)[1].split("]", 1)[0] if "keys=[" in below else ""
                # Per-customer, per-invoice or per-product rows grow with the data.
                reduced = not any(k in keys for k in ("customer_id", "invoice", "description"))
                break
            if "Scan " in below or "LogicalRDD" in below or "ExistingRDD" in below:
                break
        if not reduced:
            return False
    return True


def test_check_rejects_a_global_window_over_customers(spark, data_root):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tillroll.operators import rfm
    from tillroll.plans.inputs import clean_lines

    table = rfm.compute_rfm(clean_lines(spark, f"{data_root}/sf0.001"))
    bad = table.withColumn("r", F.row_number().over(Window.orderBy("monetary")))
    assert not single_task_steps_are_small(_plan(bad))
