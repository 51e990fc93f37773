"""Deduplication and top-k operators. Each reduces rows map-side before the shuffle."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.text import ColumnOrName


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task shuffles only its
    local top ``k`` rows per group.
    """
    ranked = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(place) <= k)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName
) -> DataFrame:
    """Keep the first row per key, treating null keys as one group. A hot key shuffles only one row per task."""
    return top_per_group(df, keys, [order_by], 1, place="_place").drop("_place")


def keep_first_loaded(
    df: DataFrame, key: str = "mrn", order_by: str = "row_id"
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that was loaded first."""
    return dedupe_by_key(df, [key], order_by)


def collapse_by_key(
    df: DataFrame,
    key: str,
    order_by: str,
    keep: Literal["first", "last"],
    **aggregations: Column
) -> DataFrame:
    """Return the first or last row per key, with ``aggregations`` over all the key's rows adding or replacing columns."""
    value_columns = [
        name for name in df.columns if name != key and name not in aggregations
    ]
    selected_row = {"first": F.min_by, "last": F.max_by}[keep](
        F.struct(*value_columns), order_by
    )
    collapsed = df.groupBy(key).agg(
        selected_row.alias("row"),
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return collapsed.select(key, "row.*", *aggregations)


def preview(df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, independent of the table's file layout."""
    return top_rows(df, order_by, n)
