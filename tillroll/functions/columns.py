"""Scalar column expressions: text normalisation, returns, revenue, dates, scores."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.constants import TIERS

# Characters that count as white space at the edges of a text: ASCII controls
# tab to carriage return, separators 1C-1F, space, next line, no-break space,
# Ogham space, the en quad to hair space range, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic spaces.
EDGE_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    A character-set trim, not a regular expression: it runs inside generated
    code at the cost of a scan over the string's ends.
    """
    return F.btrim(col_(c), F.lit(EDGE_SPACES))


def normalize_text(c: str | Column) -> Column:
    """Strip edge white space and upper-case."""
    return F.upper(strip_spaces(c))


def is_return(invoice: str | Column = "invoice") -> Column:
    """A return (credit note) is an invoice starting with upper-case C; null is not."""
    return F.coalesce(col_(invoice).startswith("C"), F.lit(False))


def is_purchase(invoice: str | Column = "invoice") -> Column:
    return ~is_return(invoice)


def revenue(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Signed line value, exact: quantity times decimal price."""
    return (col_(quantity).cast(T.DecimalType(20, 0)) * col_(price)).cast(T.DecimalType(28, 3))


def month_end(ts: str | Column = "invoice_ts") -> Column:
    """Last day of the calendar month of a timestamp."""
    return F.last_day(F.to_date(col_(ts)))


def days_since(ts: str | Column, snapshot: _dt.date) -> Column:
    """Whole days from ``ts`` to midnight of ``snapshot``, floored.

    A purchase at noon the day before gives 0; one at 10:00 on the snapshot
    day gives -1.
    """
    t = col_(ts)
    day = F.to_date(t)
    after_midnight = F.when(t > day.cast(T.TimestampNTZType()), 1).otherwise(0)
    return (F.datediff(F.lit(snapshot), day) - after_midnight).cast(T.IntegerType())


def snapshot_start(snapshot: _dt.date) -> Column:
    """Midnight of the snapshot day as a zone-less timestamp."""
    return F.lit(_dt.datetime(snapshot.year, snapshot.month, snapshot.day)).cast(T.TimestampNTZType())


def quintile_bin(position: str | Column, n: str | Column) -> Column:
    """Equal-count bin 1..5 of a 1-based position among ``n`` ordered rows.

    Cutting positions 1..n at interpolated quantiles gives
    max(1, floor((5 (r - 1) + n - 2) / (n - 1))), and bin 1 when n = 1.
    """
    r = col_(position).cast(T.LongType())
    total = col_(n).cast(T.LongType())
    raw = F.floor((F.lit(5) * (r - 1) + total - 2) / (total - 1))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast(T.IntegerType())


def signed_log1p(c: str | Column) -> Column:
    """sign(x) * ln(1 + |x|), defined for negative values too."""
    x = col_(c).cast(T.DoubleType())
    return F.signum(x) * F.log1p(F.abs(x))


def tier_rank(label: str | Column, tiers: Sequence[str] = TIERS) -> Column:
    """1-based position of a label in the value tiers; 0 when it is not a tier."""
    return F.array_position(F.array(*[F.lit(t) for t in tiers]), col_(label)).cast(T.IntegerType())


def tier_label(rank: str | Column, tiers: Sequence[str] = TIERS) -> Column:
    """The rank-th tier name, then 'Segment 7', 'Segment 8' and so on."""
    r = col_(rank).cast(T.IntegerType())
    return F.coalesce(
        F.try_element_at(F.array(*[F.lit(t) for t in tiers]), r),
        F.concat(F.lit("Segment "), r.cast(T.StringType())),
    )


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; null when whole is 0."""
    return F.try_divide(part.cast(T.DoubleType()) * 100.0, whole.cast(T.DoubleType()))
