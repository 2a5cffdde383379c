"""Exact money arithmetic.

Prices and costs arrive as doubles with two places and discounts as doubles
with three.  Adding doubles depends on the order of the additions, so every
measure is computed on decimals (``decimal(12,2)`` money, ``decimal(4,3)``
fractions), summed as decimals and only cast to double at the very end.  All
rounding is half away from zero, which is what Spark's ``round`` does on
decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
FRACTION = "decimal(4,3)"


def _exact(c: Column | str, places: int, target: str) -> Column:
    """A double with ``places`` decimals as an exact decimal.

    The double is scaled to an integer (``rint`` of the scaled value, exact for
    values with at most ``places`` decimals) and the integer becomes a
    decimal.  This avoids the per-row text conversion of a direct
    double-to-decimal cast, which costs about twice as much on the hot path.
    """
    col = F.col(c) if isinstance(c, str) else c
    units = F.rint(col * F.lit(float(10**places))).cast("long")
    return (units.cast("decimal(18,0)") * F.lit(Decimal(1).scaleb(-places))).cast(target)


def money(c: Column | str) -> Column:
    """A two-place amount as an exact decimal."""
    return _exact(c, 2, MONEY)


def money_total(c: Column | str) -> Column:
    """A two-place total (up to 16 integer digits) as an exact decimal."""
    return _exact(c, 2, "decimal(18,2)")


def fraction(c: Column | str) -> Column:
    """A three-place fraction (such as a discount) as an exact decimal."""
    return _exact(c, 3, FRACTION)


def discount_rate(discount_pct: Column | str = "discount_pct") -> Column:
    """Discount fraction of a line: a null discount (or no promotion) means 0."""
    return F.coalesce(fraction(discount_pct), F.lit(Decimal("0.000")).cast(FRACTION))


def gross_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Unrounded quantity times unit price."""
    return F.col(quantity) * money(unit_price)


def discount_amount(discount_pct: str = "discount_pct") -> Column:
    """Unrounded discount of a line."""
    return gross_revenue() * discount_rate(discount_pct)


def net_revenue(discount_pct: str = "discount_pct") -> Column:
    """Unrounded net revenue of a line: quantity * price * (1 - discount).

    Exact with at most five decimals; null when the price is null.
    """
    return gross_revenue() - discount_amount(discount_pct)


def line_cost(quantity: str = "quantity", unit_cost: str = "unit_cost") -> Column:
    """Unrounded cost of a line: quantity times unit cost."""
    return F.col(quantity) * money(unit_cost)


def round_money(c: Column) -> Column:
    """Round an exact amount half away from zero to cents."""
    return F.round(c, 2)


def as_double(c: Column) -> Column:
    return c.cast("double")


def rounded_line_measures() -> dict[str, Column]:
    """The five per-line measures rounded to cents at every step.

    Each is rounded before the next one uses it, as the wide sales table
    stores them: gross, cost, discount (from the rounded gross), net and
    margin.  Values stay decimal; callers cast to double when storing.
    """
    gross = round_money(gross_revenue())
    cost = round_money(line_cost())
    disc = round_money(gross * discount_rate())
    net = round_money(gross - disc)
    margin = round_money(net - cost)
    return {
        "gross_revenue": gross,
        "cost": cost,
        "discount_amount": disc,
        "net_revenue": net,
        "gross_margin": margin,
    }


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """Exact quotient ``num / den`` rounded half away from zero, as a decimal.

    Decimal division in Spark keeps only a few extra digits, and rounding that
    result again can round a value twice.  Integral division of decimals is
    exact, so the magnitude is ``(2|n| 10^p + |d|) div (2|d|)`` scaled back by
    ``10^-p`` and signed afterwards.  Null when either side is null or the
    divisor is 0, never an error.
    """
    n = num.cast("decimal(38,6)")
    d = den.cast("decimal(38,6)")
    top = F.abs(n) * F.lit(2 * 10**places) + F.abs(d)
    magnitude = F.call_function("div", top, F.abs(d) * F.lit(2)).cast("decimal(38,0)")
    if places:
        magnitude = magnitude * F.lit(Decimal(1).scaleb(-places))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(n.isNull() | d.isNull() | (d == 0), F.lit(None)).otherwise(signed)


def mean_half_up(total: Column, count: Column, places: int) -> Column:
    """Exact mean from a sum and a count, rounded half away from zero."""
    return ratio_half_up(total, count, places)
