"""Exact decimal money rules as Spark column expressions.

Money is carried as ``decimal(24,6)`` per account and ``decimal(38,6)`` in
aggregates.  Ratios are computed with integer arithmetic on unscaled values
so that rounding happens exactly once, half away from zero; Spark's own
decimal division first rounds the quotient to a type-dependent scale and a
second rounding to the target scale could then go the wrong way.
Discounting uses a floating-point power, as the model defines, and is
rounded once when cast back to six decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,6)"
MONEY_SUM = "decimal(38,6)"
RATIO = "decimal(18,10)"
FRACTION = "decimal(18,12)"
FACTOR = "decimal(9,6)"
BIG_INT = "decimal(38,0)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_money(cents: Column | str) -> Column:
    """Integer cents to euros as decimal(24,6); exact."""
    return (col(cents).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def unscaled(value: Column, scale: int = 6) -> Column:
    """The unscaled integer of a decimal with at most ``scale`` fraction digits."""
    return (value * F.lit(10**scale).cast("decimal(19,0)")).cast(BIG_INT)


def units_to_decimal(units: Column, scale: int, out_type: str) -> Column:
    """An integer count of 10**-scale units as an exact decimal."""
    return (units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(out_type)


def ratio_of_integers(n: Column, d: Column, scale: int, out_type: str) -> Column:
    """n / d for integer-valued columns, rounded half away from zero to ``scale`` digits.

    The quotient is formed as ``(2|n|·10^s + |d|) div 2|d|`` on decimal(38,0)
    values, which is the exactly rounded magnitude.  The scaled quotient must
    fit a long, which holds for every ratio the model forms (fractions and
    loss rates are at most 1).  A zero denominator gives 0.
    """
    n = n.cast(BIG_INT)
    d = d.cast(BIG_INT)
    an, ad = F.abs(n), F.abs(d)
    two = F.lit(2).cast("decimal(1,0)")
    num = an * two * F.lit(10**scale).cast("decimal(19,0)") + ad
    units = F.call_function("div", num.cast(BIG_INT), (ad * two).cast(BIG_INT))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -units).otherwise(units)
    return F.when(d == 0, F.lit(0).cast(out_type)).otherwise(units_to_decimal(signed, scale, out_type))


def ratio_half_up(numerator: Column, denominator: Column, scale: int, out_type: str, in_scale: int = 6) -> Column:
    """numerator / denominator of two decimals, rounded once, half away from zero."""
    return ratio_of_integers(unscaled(numerator, in_scale), unscaled(denominator, in_scale), scale, out_type)


def discount(units: Column, rate_bps: Column, months: Column, scale: int = 6) -> Column:
    """amount / (1 + rate/10000)^(months/12), rounded half away from zero to 6 digits.

    ``units`` is the exact amount in units of 10**-scale euro.  The power
    is taken in floating point and the quotient rounded once by the cast.
    """
    amount = units.cast("double") / F.lit(float(10**scale))
    power = F.pow(F.lit(1.0) + rate_bps.cast("double") / F.lit(10_000.0), months.cast("double") / F.lit(12.0))
    return (amount / power).cast(MONEY)


def share_of_money(money: Column, share: Column) -> Column:
    """money times a share from 0 to 1, rounded once to 6 digits.

    A share needs one digit before its point, so the whole product of any amount
    fits a decimal of 38 digits.
    """
    return (money.cast(MONEY) * share.cast("decimal(13,12)")).cast(MONEY)
