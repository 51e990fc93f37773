"""Size estimation, hot-key detection and skew-aware joins."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.session import (
    get_hot_key_threshold,
    get_shuffle_partitions,
    get_small_table_threshold,
)

# Keys are counted per hash bucket, so memory use is independent of key cardinality.
_NUM_BUCKETS = 16384


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` together fit the small-table threshold. Unknown sizes count as large."""
    if df.isStreaming:
        return False
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )
    return total_bytes <= get_small_table_threshold(df.sparkSession)


def key_bucket(keys: Sequence[Column | str]) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_NUM_BUCKETS))


def find_hot_buckets(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the key buckets that exceed a task's fair share of ``df``, mapped to the number of slices each needs.

    This costs one scan of the key columns. There is at most one hot bucket per shuffle partition.
    """
    if df.isStreaming or is_small(df):
        return {}
    spark = df.sparkSession
    bucket_sizes = dict(df.groupBy(key_bucket(keys)).count().collect())
    threshold = max(
        sum(bucket_sizes.values())
        / min(get_shuffle_partitions(spark), _NUM_BUCKETS // 4),
        get_hot_key_threshold(spark),
    )
    # Slices are hash-partitioned across tasks, so size them well below the threshold to even out collisions.
    return {
        bucket: ceil(4 * size / threshold)
        for bucket, size in bucket_sizes.items()
        if size > threshold
    }


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    A lookup that passes the size check is broadcast. Otherwise the join shuffles and hot keys are salted.
    The salt comes from the input partition id, so it is deterministic across task retries, and only the hot keys'
    lookup rows are replicated per salt. The result has the columns of ``df``, then the lookup's non-key columns.

    Hot-key detection evaluates ``df`` an extra time, so materialize it first if it is expensive. Materialize a lookup
    that is much larger than its source tables, or the size check will underestimate it. The check also ignores
    compression; a caller that has measured the in-memory size can set ``may_broadcast=False``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    if may_broadcast and is_small(lookup):
        lookup = F.broadcast(lookup)
    elif hot_buckets := find_hot_buckets(df, on):
        # The hash depends on the data type, so cast the lookup keys to hash identically on both sides.
        typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in on]
        df = df.withColumn(
            "_salt", F.pmod(F.spark_partition_id(), _slices(hot_buckets, on))
        )
        lookup = lookup.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), _slices(hot_buckets, typed_keys) - 1)),
        )
        on = [*on, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        "_salt", *aliases.values()
    )


def _slices(hot_buckets: dict[int, int], keys: Sequence[Column | str]) -> Column:
    slices_by_bucket = F.expr(
        f"map({', '.join(f'{bucket}L, {num_slices}' for bucket, num_slices in hot_buckets.items())})"
    )
    return F.coalesce(F.try_element_at(slices_by_bucket, key_bucket(keys)), F.lit(1))


def join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Perform a one-to-many left join that tolerates any skew in the number of children per parent.

    An outer join can split only its preserved side, so matched rows and parents without children are computed
    separately.
    """
    matched = join_lookup(children, parents, [key], "inner")
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return unmatched_parents.unionByName(matched, allowMissingColumns=True)
