"""Exact decimal arithmetic for monetary amounts, using HALF_UP rounding (ties round away from zero)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif

from cofferlake.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(15,2)"
CONVERTED_AMOUNT_TYPE = "decimal(22,2)"
TOTAL_AMOUNT_TYPE = "decimal(32,2)"
KPI_VALUE_TYPE = "decimal(28,4)"

# The widest operand type that keeps every step of `exact_ratio` within Spark's 38-digit precision limit.
_OPERAND_TYPE = "decimal(30,2)"


def convert_currency(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Convert an amount at the given exchange rate, rounded to two decimal places; null if the rate is null."""
    return (as_column(amount) * as_column(rate)).cast(CONVERTED_AMOUNT_TYPE)


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_AMOUNT_TYPE)


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round once to four decimal places; null if either operand is null or the divisor is 0.

    Spark's decimal division rounds its result, so rounding again can introduce a double-rounding error.
    To avoid this, a remainder is subtracted from the numerator so the quotient has at most five decimal
    places. The division is then exact, and only the fifth decimal place determines the rounding.
    """
    dividend = as_column(numerator).cast(_OPERAND_TYPE)
    divisor = nullif(as_column(denominator).cast(_OPERAND_TYPE), lit(0))
    remainder = dividend % (divisor * Decimal("0.00001"))
    return ((dividend - remainder) / divisor).cast(KPI_VALUE_TYPE)
