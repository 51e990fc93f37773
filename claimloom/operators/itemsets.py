"""Frequent itemset mining that extends itemsets by one item per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import union_by_name
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import RollingCheckpoint, materialize


def explode_with_suffixes(baskets: DataFrame) -> DataFrame:
    """Explode the sorted array ``items`` into one row per ``item``, replacing ``items`` with the suffix after it."""
    other_columns = baskets.drop("items").columns
    suffix = F.slice("items", F.col("position") + 2, F.array_size("items"))
    exploded = baskets.select("*", F.posexplode("items").alias("position", "item"))
    return exploded.select(*other_columns, "item", suffix.alias("items"))


def frequent_itemsets(
    baskets: DataFrame, min_support: int, separator: str
) -> DataFrame:
    """Return each ``itemset``, delimited by ``separator``, whose total basket weight is at least ``min_support``.

    A basket has ``items`` (sorted, distinct strings) and a ``weight``. Each iteration extends only the frequent
    itemsets of the previous one, then merges identical basket suffixes and checkpoints them for the next.
    """
    frontier = baskets.withColumn("itemset", F.lit(None).cast("string"))
    levels = []
    checkpoint = RollingCheckpoint()
    while not levels or not frontier.isEmpty():
        candidates = (
            explode_with_suffixes(frontier)
            .withColumn("itemset", F.concat_ws(separator, "itemset", "item"))
            .drop("item")
        )
        support = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
        levels.append(materialize(support.where(F.col("weight") >= min_support)))
        extensible = join_lookup(
            candidates.where(F.array_size("items") > 0),
            levels[-1],
            ["itemset"],
            "left_semi",
        )
        frontier = checkpoint.replace(
            extensible.groupBy("itemset", "items").agg(F.sum("weight").alias("weight"))
        )
    return union_by_name(
        level.withColumn("size", F.lit(size))
        for size, level in enumerate(levels, start=1)
    )
