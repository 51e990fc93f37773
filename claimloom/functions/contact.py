"""Column expressions for phone numbers, emails and postal addresses."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import (
    ColumnOrName,
    as_column,
    normalize_text,
    is_blank,
    null_to_empty,
)

MissingPredicate = Callable[[ColumnOrName], Column]


def strip_phone(phone: ColumnOrName) -> Column:
    """Remove parentheses, hyphens and spaces, leaving all other characters unchanged."""
    return F.translate(phone, "()- ", "")


def phone_digits(phone: ColumnOrName) -> Column:
    """Extract the digits 0-9, or return null if there are none."""
    return F.nullif(F.regexp_replace(phone, "[^0-9]+", ""), F.lit(""))


def preferred_phone(
    cell: ColumnOrName, home: ColumnOrName, is_missing: MissingPredicate = is_blank
) -> Column:
    """Return the cell number, falling back to the home number if it is missing."""
    return F.when(is_missing(cell), as_column(home)).otherwise(as_column(cell))


def combine_address(line1: ColumnOrName, line2: ColumnOrName) -> Column:
    """Join two address lines with CRLF. Nulls are treated as empty, so the line break is always present."""
    return F.concat(null_to_empty(line1), F.lit("\r\n"), null_to_empty(line2))


def fill_email(
    email: ColumnOrName,
    mrn: ColumnOrName,
    prefix: str,
    domain: str,
    is_missing: MissingPredicate = is_blank,
) -> Column:
    """Replace a missing email with the placeholder address ``prefix+mrn@domain``."""
    placeholder = F.concat(F.lit(f"{prefix}+"), null_to_empty(mrn), F.lit(f"@{domain}"))
    return F.when(is_missing(email), placeholder).otherwise(as_column(email))


def email_key(email: ColumnOrName) -> Column:
    """Normalize an email into a match key for record linkage. Returns null unless it contains ``@``."""
    return F.when(as_column(email).contains("@"), normalize_text(email))


def phone_key(phone: ColumnOrName) -> Column:
    """Normalize a phone number into a match key for record linkage. Returns null unless it has exactly ten digits."""
    digits = phone_digits(phone)
    return F.when(F.length(digits) == 10, digits)
