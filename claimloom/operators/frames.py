"""Schema helpers and DataFrame equivalents of SQL's DELETE and UPDATE."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import is_in_year
from claimloom.functions.text import is_blank

# Integers are grouped into about 2 ** _CELL_BITS equal-width bins, which are merged into at most _MAX_RANGES ranges.
_CELL_BITS, _MAX_RANGES = 12, 16


def rename_if_present(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply renames in order, each only if the old name exists and the new one does not."""
    names = list(rows.columns)
    for old, new in mapping.items():
        if old in names and new not in names:
            names[names.index(old)] = new
    return rows.toDF(*names)


def add_missing_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add missing columns as nulls of the given types, leaving existing columns unchanged."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in column_types.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns)


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where ``condition`` is true. All assignments are evaluated against the original row."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true. Unlike filtering on ``~condition``, this keeps rows where it is null."""
    return rows.where(~F.coalesce(condition, F.lit(False)))


def keep_present(rows: DataFrame, *columns: str, drop_empty: bool = False) -> DataFrame:
    """Keep rows where all ``columns`` are non-null, and also non-empty if ``drop_empty`` is set."""
    for name in columns:
        rows = rows.where(F.col(name) != "" if drop_empty else F.col(name).isNotNull())
    return rows


def drop_blank_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Remove rows where any of ``keys`` is null, empty or all spaces."""
    for name in keys:
        rows = rows.where(~is_blank(name))
    return rows


def filter_by_year(rows: DataFrame, date_column: str, year: int) -> DataFrame:
    return rows.where(is_in_year(date_column, year))


def first_matching_reason(
    reasons: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first condition that is true, or ``default`` if none is."""
    labels = [F.when(condition, name) for name, condition in reasons.items()]
    return F.coalesce(*labels, F.lit(default))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_for(rows: DataFrame, column: str, value: object) -> Column:
    """Return ``value`` as a literal of the column's type. Casting from a string avoids time zone shifts in timestamps."""
    return F.lit(None if value is None else str(value)).cast(
        rows.schema[column].dataType
    )


def covering_ranges(rows: DataFrame, column: str) -> list[tuple]:
    """Return a small list of inclusive ranges that cover every non-null value of ``column``.

    Integers are split at their largest gaps, so that an old id in a batch of new ones gets its own range
    instead of widening one range to span all history. Other types get a single range.
    """
    min_max = F.min(column), F.max(column)
    low, high = rows.agg(*min_max).first()
    if (
        not isinstance(low, int)
        or (shift := (high - low).bit_length() - _CELL_BITS) <= 0
    ):
        return [(low, high)]
    by_bin = keep_present(rows, column).groupBy(
        F.shiftright(F.col(column).cast("long"), shift)
    )
    bins = sorted(
        (bin_min, bin_max) for _, bin_min, bin_max in by_bin.agg(*min_max).collect()
    )
    split_indices = nlargest(
        _MAX_RANGES - 1, range(1, len(bins)), key=lambda i: bins[i][0] - bins[i - 1][1]
    )
    return [
        (bins[start][0], bins[stop - 1][1])
        for start, stop in pairwise([0, *sorted(split_indices), len(bins)])
    ]


def filter_by_key_ranges(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Keep rows that could match ``other`` on ``column``. Predicate pushdown skips out-of-range Parquet pages."""
    range_predicates = [
        F.col(column).between(
            literal_for(rows, column, low), literal_for(rows, column, high)
        )
        for low, high in covering_ranges(other, column)
    ]
    return rows.where(reduce(or_, range_predicates, F.isnull(column)))


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``. Nulls compare equal, as in ``groupBy``."""
    distinct_keys = keys.distinct().toDF(*(f"_wanted_{name}" for name in keys.columns))
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys.columns
    ]
    return filter_by_key_ranges(rows, keys, keys.columns[0]).join(
        distinct_keys, join_conditions, "left_semi"
    )


def drop_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join for ``rows`` that are already aggregated to a few per key. Null keys are never dropped.

    Implemented as a left outer join because Spark would push an anti join below the aggregation, where a
    hot key still has all its rows.
    """
    flagged_keys = keys.distinct().withColumn("_listed", F.lit(True))
    return (
        rows.join(flagged_keys, keys.columns, "left")
        .where(F.isnull("_listed"))
        .select(*rows.columns)
    )


def join_counts(
    rows: DataFrame, counts: DataFrame, keys: Sequence[str], fill_value: int = 0
) -> DataFrame:
    """Left join the count columns of ``counts`` to ``rows``, filling missing counts with ``fill_value``."""
    count_columns = [name for name in counts.columns if name not in keys]
    return rows.join(counts, list(keys), "left").fillna(fill_value, count_columns)
