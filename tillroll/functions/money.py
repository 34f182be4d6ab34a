"""Exact decimal arithmetic for monetary amounts.

Doubles round to the wrong cent even for ordinary prices, such as 16.50 at 23% VAT.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"
# The shop stores amounts and quantities with four decimal places.
AMOUNT_TYPE = "decimal(15,4)"
AMOUNT_SUM_TYPE = "decimal(28,4)"

CENT = Decimal("0.01")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(amount: Column) -> Column:
    """Round to cents with a decimal cast, which rounds half away from zero."""
    return amount.cast(MONEY_TYPE)


def gross_amount(net: Column, vat_percent: Column) -> Column:
    """Add VAT to a net amount and round to cents. Return null if either input is null."""
    return to_money(net * (vat_percent + 100) * lit(CENT))


def gross_sum(net: Column, vat_percent: Column) -> Column:
    """Sum `gross_amount` over one order's lines, returning 0 if all are null.

    Sums integer cents because summing high-precision decimals takes nearly twice as long.
    """
    cents = (net * (vat_percent + 100)).cast("decimal(18,0)").cast("long")
    return to_money(null_to_zero(F.sum(cents)) * lit(CENT))


def printed_vat_rate(vat_percent: Column | str) -> Column:
    """Truncate a VAT rate to the integer shown on receipts: 5.5 becomes 5, null becomes 0."""
    return null_to_zero(vat_percent).cast("int")


def format_money(amount: Column) -> Column:
    """Format an amount with two digits after the decimal point and no thousands separator."""
    return to_money(amount).cast("string")


def format_quantity(quantity: Column) -> Column:
    """Format whole quantities as integers and all others with three decimal places."""
    integer_part = quantity.cast("long")
    return when(quantity == integer_part, integer_part.cast("string")).otherwise(
        quantity.cast("decimal(18,3)").cast("string")
    )
