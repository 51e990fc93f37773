"""Column expressions for diagnosis codes and delimited code lists."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import ColumnOrName

CLAIM_SEPARATOR = "^"
LIST_SEPARATOR = ", "
CATEGORY_LENGTH = 3


def principal_code(codes: ColumnOrName, separator: str = CLAIM_SEPARATOR) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(codes, separator, 1)


def claim_codes(
    codes: ColumnOrName, separator: str = CLAIM_SEPARATOR, keep_empty: bool = False
) -> Column:
    """Split a claim's codes into an array, preserving their order and formatting.

    Extra separators produce empty codes, which are dropped unless ``keep_empty`` is set.
    """
    parts = F.split(codes, re.escape(separator))
    return parts if keep_empty else F.array_remove(parts, "")


def normalize_code(code: ColumnOrName, keep: str = "") -> Column:
    """Keep only ASCII letters and digits and convert to uppercase, matching the format of the code lists.

    To normalize a whole delimited list at once, pass its separator as ``keep``.
    """
    return F.upper(F.regexp_replace(code, f"[^A-Za-z0-9{re.escape(keep)}]+", ""))


def code_category(code: ColumnOrName) -> Column:
    """Return the ICD-10 category of a code."""
    return F.substring(code, 1, CATEGORY_LENGTH)


def concat_codes(*columns: ColumnOrName, skip_nulls: bool = False) -> Column:
    """Concatenate code columns with commas. Returns null if any column is null, unless ``skip_nulls`` is set."""
    joined = F.concat_ws(",", *columns)
    return joined if skip_nulls else F.when(F.concat(*columns).isNotNull(), joined)


def squeeze_codes(codes: ColumnOrName) -> Column:
    """Collapse consecutive commas, then remove spaces."""
    return F.replace(F.regexp_replace(codes, ",+", ","), F.lit(" "))


def code_set(codes: ColumnOrName, keep_empty: bool = False) -> Column:
    """Parse a comma-separated string into a sorted array of distinct codes, with spaces removed.

    A leading or trailing comma produces an empty code, which is dropped unless ``keep_empty`` is set.
    """
    unique_codes = F.sort_array(F.array_distinct(F.split(squeeze_codes(codes), ",")))
    return unique_codes if keep_empty else F.array_remove(unique_codes, "")


def format_code_list(codes: ColumnOrName) -> Column:
    """Format an array of codes as a comma-separated string for display."""
    return F.array_join(codes, LIST_SEPARATOR)


def canonical_codes(codes: ColumnOrName, keep_empty: bool = False) -> Column:
    """Deduplicate a comma-separated string of codes and sort it in ascending order."""
    return format_code_list(code_set(codes, keep_empty))


def code_count(codes: ColumnOrName) -> Column:
    """Count the entries in a comma-separated string, including duplicate and empty entries."""
    return F.array_size(F.split(codes, ","))
