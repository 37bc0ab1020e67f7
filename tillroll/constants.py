"""Fixed vocabularies and default parameters shared by the operators."""

from __future__ import annotations

import datetime as _dt

# Value tiers for segment labels, best first.  Clusters beyond the sixth are
# called "Segment 7", "Segment 8" and so on.
TIERS = ("Champions", "Loyal", "Potential", "At Risk", "Hibernating", "Lost")

# Rule-based RFM segments in the order the crosstab lists them.
RULE_SEGMENTS = ("Champions", "Loyal", "At Risk", "Hibernating", "Lost")

# English weekday names, Monday = 0.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Default analysis parameters.
HOME_COUNTRY = "United Kingdom"
SNAPSHOT = _dt.date(2023, 12, 10)
SEED = 42
K_RANGE = tuple(range(2, 11))
CHOSEN_K = 4
MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.3
MIN_LIFT = 1.0

# Stock-code patterns left out of sales analysis when no exclusion table is given:
# postage, manual entries, fees, discounts, samples, tests, fillers and vouchers.
DEFAULT_EXCLUDED_CODES = (
    "POST", "M", "BANK CHARGES", "D", "DOT", "CRUK", "AMAZONFEE", "S",
    "TEST001", "TEST002", "B", "PADS", "GIFT_*",
)

# The eight columns of a raw invoice line, in sheet order.
LINE_COLUMNS = (
    "invoice", "stock_code", "description", "quantity",
    "invoice_ts", "price", "customer_id", "country",
)
