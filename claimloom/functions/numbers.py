"""Column expressions for ratios and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide ``numerator`` by ``denominator`` as doubles. Returns null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half to even if ``digits`` is given."""
    value = ratio(as_column(numerator) * 100.0, denominator)
    return value if digits is None else F.bround(value, digits)


def total_amount(amount: ColumnOrName) -> Column:
    """Compute the exact sum, cast to a fixed decimal type so that re-aggregating does not widen it."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def mean_amount(amount: ColumnOrName) -> Column:
    """Compute the mean as the exact sum divided by the count. ``avg`` would round to six decimal places."""
    return ratio(F.sum(amount), F.count(amount))
