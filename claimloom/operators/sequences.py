"""Running totals, lag and lead over window partitions too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.operators.skew import find_hot_buckets, key_bucket
from claimloom.sources.scratch import materialize

ColumnMapping = Mapping[str, Column]


def with_ordered_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: ColumnMapping | None = None,
    previous: ColumnMapping | None = None,
    following: ColumnMapping | None = None,
) -> DataFrame:
    """Add running ``totals`` of non-null values, and values from the ``previous`` (lag) and ``following`` (lead) rows.

    Equivalent to a window partitioned by ``keys`` and sorted ascending by ``order_by``, which must be unique within
    a key. Non-skewed keys use that window directly. Hot keys are range-partitioned into slices that run in parallel,
    and each slice is then corrected with the totals and boundary values carried over from the other slices.
    """
    totals, previous, following = totals or {}, previous or {}, following or {}
    hot_buckets = find_hot_buckets(df, keys)
    if not hot_buckets:
        return _unwrap_structs(
            _apply_window(df, keys, order_by, totals, previous, following),
            [*previous, *following],
        )

    is_hot = key_bucket(keys).isin(list(hot_buckets))
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both uses below.
    range_partitioned = df.where(is_hot).repartitionByRange(
        sum(hot_buckets.values()), *keys, *order_by
    )
    sliced = materialize(
        range_partitioned.withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_no"), *keys)
        )
    )
    slice_results = _apply_window(
        sliced, ["_slice"], order_by, totals, previous, following
    )
    boundaries = _compute_slice_boundaries(
        sliced, keys, order_by, totals, previous, following
    )
    # A range boundary splits at most one key, so there are at most two rows per partition to broadcast.
    skewed_df = slice_results.join(
        F.broadcast(boundaries), "_slice", "left"
    ).withColumns(
        {
            name: F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))
            for name in totals
        }
        | {
            name: F.coalesce(name, F.col("_carried")[name])
            for name in [*previous, *following]
        }
    )
    non_skewed_df = _apply_window(
        df.where(~is_hot), keys, order_by, totals, previous, following
    )
    return _unwrap_structs(
        non_skewed_df.unionByName(skewed_df.select(*non_skewed_df.columns)),
        [*previous, *following],
    )


def _wrap_in_struct(value: Column) -> Column:
    """Wrap ``value`` in a struct to distinguish a null in the adjacent row from having no adjacent row."""
    return F.struct(value.alias("value"))


def _unwrap_structs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: F.col(name)["value"] for name in columns})


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: ColumnMapping,
    previous: ColumnMapping,
    following: ColumnMapping,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns(
        {name: F.sum(value).over(cumulative_window) for name, value in totals.items()}
        | {
            name: F.lag(_wrap_in_struct(value)).over(window)
            for name, value in previous.items()
        }
        | {
            name: F.lead(_wrap_in_struct(value)).over(window)
            for name, value in following.items()
        }
    )


def _compute_slice_boundaries(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: ColumnMapping,
    previous: ColumnMapping,
    following: ColumnMapping,
) -> DataFrame:
    """For each slice of a multi-slice key, return the totals of preceding slices and the values of the adjacent rows."""
    sort_key = F.struct(*order_by)
    slice_summaries = sliced.groupBy("_slice", *keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            F.max_by(_wrap_in_struct(value), sort_key).alias(name)
            for name, value in previous.items()
        ),
        *(
            F.min_by(_wrap_in_struct(value), sort_key).alias(name)
            for name, value in following.items()
        ),
    )
    window = Window.partitionBy(*keys).orderBy("_slice._no")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    carry_over = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals),
        *(F.lag(name).over(window).alias(name) for name in previous),
        *(F.lead(name).over(window).alias(name) for name in following),
    )
    num_slices = F.count("*").over(Window.partitionBy(*keys))
    boundaries = slice_summaries.select(
        "_slice", carry_over.alias("_carried"), num_slices.alias("_slices")
    )
    return boundaries.where(F.col("_slices") > 1).drop("_slices")
