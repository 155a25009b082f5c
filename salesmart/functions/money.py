"""Exact money arithmetic.

Money columns are decimal(18,2).  Sums stay decimal so they do not depend on
partitioning or summation order, and rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _hundredth() -> Column:
    return F.lit(0.01).cast("decimal(2,2)")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(c: str | Column, precision: int = 10, scale: int = 0) -> Column:
    return _col(c).cast(f"decimal({precision},{scale})")


def gross_amount(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """qty x unit_price, exact: decimal(29,2); NULL when either is NULL."""
    return _col(price) * dec(qty)


def recomputed_revenue(
    qty: str | Column = "qty",
    price: str | Column = "unit_price",
    discount: str | Column = "discount_pct",
) -> Column:
    """qty x unit_price x (100 - d) / 100 with d = discount or 0, exact decimal(38,4).

    This is the BI layer's revenue: recomputed from price and discount rather
    than the stored total.
    """
    d = F.coalesce(_col(discount), F.lit(0))
    return (gross_amount(qty, price) * dec(F.lit(100) - d)) * _hundredth()


def discount_amount(
    qty: str | Column = "qty",
    price: str | Column = "unit_price",
    discount: str | Column = "discount_pct",
) -> Column:
    """qty x unit_price x d / 100, exact decimal(38,4); NULL when the discount is NULL."""
    return (gross_amount(qty, price) * dec(discount)) * _hundredth()




def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark's round is HALF_UP on decimals)."""
    return F.round(_col(c), places)


def money(c: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and type it decimal(38, places)."""
    return F.round(c, places).cast(f"decimal(38,{places})")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded fraction as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def pct(num: Column, den: Column) -> Column:
    """100 x num / den as double, unrounded; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), F.when(den != 0, den.cast("double")))


def exact_quotient(num: Column, den: Column) -> Column:
    """num / den in decimal arithmetic, NULL when den is 0 or NULL.

    The types leave room for 14 decimals, so rounding the result to cents isn't a
    second rounding that could push a value over the half.
    """
    return F.try_divide(num.cast("decimal(24,4)"), F.when(den != 0, den).cast("decimal(22,4)"))


def rounded_pct(num: Column, den: Column, places: int = 2) -> Column:
    """round_half_away(num x 100 / den, places) as double; NULL when den is 0 or NULL.

    Computed in decimal so the rounding is exact for money inputs.
    """
    return F.round(exact_quotient(num.cast("decimal(24,4)") * F.lit(100), den), places).cast("double")


def yoy_pct(cur: Column, prev: Column, places: int = 2) -> Column:
    """(cur - prev) / prev x 100 rounded half away from zero; NULL when prev is 0 or NULL."""
    return rounded_pct(cur - prev, prev, places)




def mean_change_pct(total: Column, count: Column, total_before: Column, count_before: Column) -> Column:
    """How much a mean of money values changed, in percent with 2 places; NULL without an earlier mean or if it is 0.

    From exact sums and counts in whole numbers, rounded half away from zero once.
    """
    def product(money_sum: Column, number: Column) -> Column:
        return (money_sum * 100).cast("decimal(25,0)") * number.cast("decimal(12,0)")

    base = product(total_before, count)
    change = product(total, count_before) - base
    size = F.when((base != 0) & (count_before != 0), F.abs(base).cast("decimal(33,0)"))
    rounded = F.call_function("div", F.abs(change).cast("decimal(32,0)") * F.lit(20000).cast("decimal(5,0)") + size, size * 2)
    return rounded.cast("double") / 100 * F.signum(change.cast("double")) * F.signum(base.cast("double"))


def mean(c: str | Column) -> Column:
    """Unrounded mean of money values as double: their exact sum over their number."""
    return F.try_divide(F.sum(_col(c)).cast("double"), F.count(_col(c)))


def exact_mean(total: Column, count: Column, places: int) -> Column:
    """Mean of money values rounded half away from zero to `places`, exactly.

    `total` is an exact decimal sum and `count` the number of summed values.
    """
    return F.round(exact_quotient(total, count), places).cast(f"decimal(38,{places})")
