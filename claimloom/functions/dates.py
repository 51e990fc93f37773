"""Column expressions for the payer's year/day/month date format, date differences and reporting periods."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import ColumnOrName, as_column

# Match year/day/month against the entire string. Year 0000 is rejected because it is not a calendar year.
_PAYER_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def parse_date(
    text: ColumnOrName, pattern: str | None = None, strict: bool = False
) -> Column:
    """Parse a date string as year/day/month, or with a Spark datetime ``pattern`` if given.

    Invalid dates become null, or raise an error if ``strict`` is set.
    """
    text = as_column(text)
    if pattern:
        parsed = F.try_to_date(text, pattern)
    else:
        year = F.substring(text, 1, 4)
        month = F.substring_index(text, "/", -1)
        iso_text = F.concat_ws(
            "-", year, month, F.substring_index(F.substring(text, 6, 2), "/", 1)
        )
        parsed = F.when(text.rlike(_PAYER_DATE_PATTERN), iso_text.try_cast("date"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("not a date: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def repair_date(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Parse ``text`` as a date, using ``fallback`` if it is null or unparseable."""
    return F.coalesce(parse_date(text), parse_date(fallback))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``, excluding the end date."""
    return F.datediff(end, start)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the first day of the month. Casts to date first to avoid depending on the session time zone."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of months since year zero, for computing calendar month differences."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_in_year(date_col: ColumnOrName, year: int) -> Column:
    """Check whether a date is in ``year``, using a range predicate to allow partition pruning and data skipping."""
    return as_column(date_col).between(date(year, 1, 1), date(year, 12, 31))


def enrollment_date(as_of: date | None = None) -> Column:
    """Return ``as_of`` as a ``yyyy-MM-dd`` string, defaulting to the current date."""
    return F.lit(as_of.isoformat()) if as_of else F.current_date().cast("string")
