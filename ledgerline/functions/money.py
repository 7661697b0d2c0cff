"""Exact money arithmetic for monthly prices.

An annual price contributes a twelfth of itself per month. Dividing each row by 12
before summing drifts (twelve twelfths of 100 become 99.999996 at 6 decimals), so money
is carried in twelfths: ``amount`` for an annual plan and ``amount * 12`` otherwise.
Sums and running sums of twelfths are exact decimals; the single division by 12 at
the end rounds half away from zero to 6 decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col
from ledgerline.schemas import MONEY

ANNUAL_PLAN = "Annual"
MONTHLY_PLAN = "Monthly"


def _twelve() -> Column:
    return F.lit(12).cast("decimal(2,0)")


def is_annual(plan_type: str | Column) -> Column:
    """Exactly 'Annual', case-sensitive; NULL and other spellings are not annual."""
    return F.coalesce(col(plan_type) == F.lit(ANNUAL_PLAN), F.lit(False))


def monthly_twelfths(amount: str | Column, plan_type: str | Column) -> Column:
    """Monthly value of a price in twelfths: the annual price, or 12 x a monthly one."""
    a = col(amount)
    return F.when(is_annual(plan_type), a).otherwise(a * _twelve())


def full_twelfths(amount: str | Column) -> Column:
    """The full price in twelfths."""
    return col(amount) * _twelve()


def from_twelfths(total: str | Column) -> Column:
    """Divide a twelfths total by 12, rounded half away from zero, as DECIMAL(28,6)."""
    return (col(total) / _twelve()).cast(MONEY)


def to_money(c: str | Column) -> Column:
    return col(c).cast(MONEY)
