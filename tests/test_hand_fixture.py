"""The hand-made lines give the values worked out by hand for every rule."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import COUNTRY, PATTERNS, SNAPSHOT, hand_lines
from tillroll.operators import baskets, cleaning, rfm, sales


def _clean(spark):
    return cleaning.clean_transactions(hand_lines(spark), PATTERNS, COUNTRY)


def test_cleaning_funnel_counts(spark):
    funnel = cleaning.cleaning_funnel(hand_lines(spark), PATTERNS, COUNTRY).orderBy("step").collect()
    assert [r.rows for r in funnel] == [15, 14, 13, 11, 10, 9]
    assert _clean(spark).count() == 9


def test_rfm_scores_and_segments(spark):
    scored = rfm.rule_segments(_clean(spark), SNAPSHOT).orderBy("customer_id").collect()
    got = [(r.customer_id, r.recency, r.frequency, float(r.monetary), r.rfm_score, r.segment) for r in scored]
    assert got == [
        (1, 0, 2, 30.0, "455", "Champions"),
        (2, 91, 1, -4.0, "211", "Hibernating"),
        (4, -1, 1, 7.0, "524", "Hibernating"),
        (5, 91, 1, 2.0, "142", "At Risk"),
    ]


def test_monthly_series_and_return_rate(spark):
    lines = _clean(spark)
    trends = sales.monthly_trends(lines).orderBy("month_end").collect()
    assert [r.month_end for r in trends] == [dt.date(2020, 1, 31), dt.date(2020, 2, 29),
                                             dt.date(2020, 3, 31), dt.date(2020, 4, 30)]
    assert [float(r.revenue) for r in trends] == [21.0, 0.0, 13.0, 7.0]
    assert [r.orders for r in trends] == [3, 0, 1, 1]
    rates = [r.rate_pct for r in sales.monthly_return_rate(lines).orderBy("month_end").collect()]
    assert rates[0] is None and rates[1] is None and rates[3] is None
    assert abs(rates[2] - 100 * 11 / 13) < 1e-12


def test_returns_and_concentration(spark):
    lines = _clean(spark)
    summary = sales.returns_summary(lines).first()
    assert (summary.purchase_lines, summary.return_lines) == (7, 2)
    assert abs(summary.return_line_pct - 100 * 2 / 9) < 1e-12
    assert abs(summary.return_value_pct - 100 * 11 / 41) < 1e-12
    curve = sales.revenue_concentration(sales.customer_purchase_stats(lines)).orderBy("rank").collect()
    assert curve[0].customer_id == 1
    assert abs(curve[0].top_share - 30 / 41) < 1e-12
    assert abs(curve[-1].cum_share - 1.0) < 1e-12


def test_basket_rules(spark):
    basket_table = baskets.build_baskets(_clean(spark))
    assert basket_table.count() == 4
    _, rules = baskets.mine_rules(basket_table, min_support=0.5, min_confidence=0.3, min_lift=1.0)
    got = sorted((r.antecedent, r.consequent, r.support, r.confidence, r.lift) for r in rules.collect())
    assert got == [(["MUG"], ["TEA"], 0.5, 1.0, 2.0), (["TEA"], ["MUG"], 0.5, 1.0, 2.0)]


def test_named_steps_compose_to_the_silver_table(spark):
    from tillroll.constants import LINE_COLUMNS
    from tillroll.sources.tables import union_sheets

    raw = hand_lines(spark)
    first, rest = raw.where("invoice < '105'"), raw.where("invoice >= '105'")
    doubled = union_sheets(first, rest)
    assert doubled.count() == raw.count()
    steps = cleaning.normalize_lines(raw.select(*LINE_COLUMNS))
    steps = cleaning.drop_anonymous(steps)
    steps = cleaning.keep_priced(steps)
    steps = cleaning.exclude_stock_codes(steps, PATTERNS)
    steps = cleaning.filter_country(steps, COUNTRY)
    steps = cleaning.add_revenue(cleaning.dedupe_lines(steps))
    assert sorted(steps.collect()) == sorted(_clean(spark).collect())


def test_missing_exclusion_table_uses_the_standard_list(spark, data_root):
    import tempfile

    from tillroll.constants import DEFAULT_EXCLUDED_CODES
    from tillroll.sources.tables import load_exclusions

    assert load_exclusions(spark, tempfile.mkdtemp(prefix="no-exclusions-")) == sorted(DEFAULT_EXCLUDED_CODES)
    assert load_exclusions(spark, f"{data_root}/sf0.001") == sorted(DEFAULT_EXCLUDED_CODES)
