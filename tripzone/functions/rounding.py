"""Exact decimal arithmetic for money and distance columns.

Fares, tips, totals and distances carry at most two decimals, but doubles
cannot hold most of them exactly, so a float mean such as (1.00 + 1.01) / 2
may land just below 1.005 and round the wrong way.  These helpers work in
whole hundredths (cents) held in 64-bit integers, round with integer division
(half away from zero) and convert to double once at the end.  Results are
therefore independent of partitioning and summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column) -> Column:
    """Whole hundredths of a value with at most two decimals.

    Null for null, NaN, infinite or out-of-range values.
    """
    return F.round(c * F.lit(100)).try_cast("bigint")


def not_in_cents(c: Column) -> Column:
    """True for a non-null value that cannot be expressed in cents (NaN, inf)."""
    return c.isNotNull() & cents(c).isNull()


def exact_sum(c: Column) -> Column:
    """Aggregate: sum of a two-decimal column, computed in cents.

    Null when every value is null.  If any value is NaN or infinite the plain
    float sum is returned, so such values propagate as in IEEE arithmetic.
    """
    return F.when(
        F.count_if(not_in_cents(c)) > 0, F.sum(c)
    ).otherwise(F.sum(cents(c)) / F.lit(100))


def div_round_half_away(num: Column, den: Column) -> Column:
    """round(num / den) to a whole number, half away from zero, exactly.

    ``num`` and ``den`` are integral (bigint or decimal(38,0)); ``den`` > 0.
    Returns a bigint; null when either side is null or ``den`` is 0.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.signum(n).cast("bigint") * q)


def mean_2dp(sum_cents: Column, count: Column) -> Column:
    """Mean of two-decimal values rounded to 2 decimals, from cents and count."""
    return div_round_half_away(sum_cents, count) / F.lit(100)


def percent_1dp(part_cents: Column, whole_cents: Column) -> Column:
    """100 * part / whole rounded to 1 decimal; null when whole is 0 or null.

    Works for a negative whole by moving its sign into the numerator.
    """
    num = part_cents.cast("decimal(38,0)") * 1000 * F.signum(whole_cents).cast("decimal(38,0)")
    den = F.abs(whole_cents).cast("decimal(38,0)")
    return F.when(whole_cents != 0, div_round_half_away(num, den) / F.lit(10))
