"""Exact arithmetic on Spark columns.

Rates and means in the reports are defined as exact fractions rounded half
away from zero.  Spark's decimal division keeps only six fractional digits
once precision runs out, so rounding its quotient a second time can land on
the wrong cent for large tables.  These helpers instead work on whole
numbers (counts, or amounts scaled to cents) and round with integer
arithmetic, so results do not depend on table size or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def whole(c: Column) -> Column:
    """Cast a column holding whole numbers to decimal(38,0)."""
    return c.cast(WHOLE)


def scaled(c: Column, places: int) -> Column:
    """Amount with `places` decimals turned into a whole number (e.g. dollars to cents)."""
    return whole(c * F.lit(Decimal(10) ** places))


def rounded_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half away from zero to `scale` places, as decimal(38, scale).

    `num` and `den` must hold whole numbers.  NULL when either is NULL or
    `den` is 0.
    """
    n = whole(num) * F.lit(10**scale).cast(WHOLE)
    d = whole(den)
    top = F.abs(n) * F.lit(2).cast(WHOLE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(WHOLE)
    q = whole((top - top % bottom) / bottom)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    if scale == 0:
        value = signed
    else:
        value = signed * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal(38,{scale})"))


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    """100 x part / total for whole-number columns, rounded half away from zero."""
    return rounded_ratio(whole(part) * F.lit(100).cast(WHOLE), total, scale)


def mean(total: Column, count: Column, value_scale: int, scale: int = 2) -> Column:
    """Exact mean from a sum of values with `value_scale` decimals and a count."""
    return rounded_ratio(scaled(total, value_scale), whole(count) * F.lit(10**value_scale).cast(WHOLE), scale)


def ratio_at_least(num: Column, den: Column, k) -> Column:
    """True when num / den >= k, decided by cross-multiplying (no rounding).

    NULL when den is 0 or NULL.
    """
    kk = F.lit(Decimal(str(k)))
    return F.when(den > 0, num >= den * kk).when(den < 0, num <= den * kk)


def count_where(cond: Column) -> Column:
    """Rows where `cond` is true; NULL over no rows, like SQL's SUM(CASE ...)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def count_if_true(cond: Column) -> Column:
    """Rows where `cond` is true; 0 over no rows."""
    return F.count(F.when(cond, F.lit(1)))
