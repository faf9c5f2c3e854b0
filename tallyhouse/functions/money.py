"""Money arithmetic. Amounts are decimals from end to end, so totals don't depend on the order of addition."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

_MILLIONTH = Decimal("0.000001")


def line_amount(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "unit_price"
) -> Column:
    """Return quantity times price, or null if either is null."""
    return as_column(quantity) * as_column(price)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def truncated_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` truncated toward zero to six decimal places, or null if the count is zero.

    Spark's decimal division rounds, so the remainder is subtracted first to make the division exact.
    """
    dividend = as_column(total).cast("decimal(38,6)")
    divisor = F.when(as_column(count) != 0, as_column(count))
    remainder = dividend % (divisor * F.lit(_MILLIONTH))
    return ((dividend - remainder) / divisor).cast("decimal(38,6)")
