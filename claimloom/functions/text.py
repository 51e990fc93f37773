"""Column expressions for blank checks, string normalization and person names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def is_empty(text: ColumnOrName) -> Column:
    """Check whether a string is null or empty. Never returns null."""
    return null_to_empty(text) == ""


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return is_empty(F.trim(text))


def fill_blank(text: ColumnOrName, value: str = "N/A") -> Column:
    return F.when(is_blank(text), value).otherwise(as_column(text))


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a string for comparison, treating null as empty."""
    return F.lower(F.trim(null_to_empty(text)))


def capitalize_first(name: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest, so ``mARY aNN`` becomes ``Mary ann``."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substr(name, F.lit(2))))


def split_name(name: ColumnOrName) -> tuple[Column, Column]:
    """Split a name into first and last name at the first space. A one-word name has a null last name."""
    parts = F.split(name, " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space. Returns null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
