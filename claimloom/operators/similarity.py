"""Exact edit-distance join within blocks of any size.

Texts are compared only if they meet in a *bucket*, and buckets are chosen so that every near pair meets in one:

1. A small block is one bucket.
2. In a crowded block, each text goes to the buckets of its rarest grams (Xiao, Wang and Lin, 2008). An edit destroys
   at most ``_GRAM`` of them, so near texts share one of their ``_GRAM * edits + 1`` rarest. What many texts have in
   common, such as a placeholder first name, plays no part.
3. Where a bucket still has more texts than each has shortened forms, they meet by those forms instead.

The work per text is thus bounded by its length and its near matches, whatever the size of its block.
"""

from collections.abc import Sequence
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import union_by_name
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

# Up to this many distinct texts, comparing them directly is cheaper than indexing them.
DIRECT_BLOCK_SIZE = 64

_NGRAM_LENGTH = 4


def find_similar_texts(
    rows: DataFrame, block: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """Every pair of different texts in one block that are at most ``max_edits`` edits apart.

    Returns the block columns, ``text_a`` < ``text_b`` and the ``distance`` between the whole texts.
    """
    pairs = generate_candidate_pairs(rows, block, text, max_edits)
    return pairs.withColumn(
        "distance", F.levenshtein("text_a", "text_b", max_edits)
    ).where(F.col("distance") >= 0)


def generate_candidate_pairs(
    rows: DataFrame, block: Sequence[str], text: str, max_edits: int
) -> DataFrame:
    """The block columns and ``text_a`` < ``text_b``, once for each pair that may be near."""
    texts = materialize(rows.select(*block, F.col(text).alias("text")).distinct())
    sizes = (
        texts.groupBy(*block).agg(F.count("*").alias("texts")).where(F.col("texts") > 1)
    )
    sized = join_lookup(texts, sizes, block, "inner")
    sized = materialize(sized.select(F.struct(*block).alias("block"), "text", "texts"))
    crowded = F.col("texts") > DIRECT_BLOCK_SIZE
    index = sized.where(~crowded).select(
        F.xxhash64("block").alias("bucket"), "block", "text"
    )
    if not sized.where(crowded).isEmpty():
        index = union_by_name(
            [
                index,
                _index_oversized_blocks(sized.where(crowded).drop("texts"), max_edits),
            ]
        )
    # One number sorts far faster than several texts. The block is compared again in case hashes collide,
    # as a range so that it stays out of the join key.
    same_block = F.col("block_a").between(F.col("block_b"), F.col("block_b"))
    similar_length = F.abs(F.length("text_a") - F.length("text_b")) <= max_edits
    return materialize(
        index.toDF("bucket", "block_a", "text_a")
        .join(index.toDF("bucket", "block_b", "text_b").hint("merge"), "bucket")
        .where((F.col("text_a") < F.col("text_b")) & same_block & similar_length)
        .select("block_a.*", "text_a", "text_b")
        .distinct()
    )


def _index_oversized_blocks(texts: DataFrame, edits: int) -> DataFrame:
    # The padding gives all texts one gram in common, so that even the shortest meet.
    padded = F.concat("text", F.lit(" " * _NGRAM_LENGTH))
    starts = F.sequence(F.lit(1), F.length("text") + 1)
    buckets = F.array_distinct(
        F.transform(
            starts,
            lambda at: F.xxhash64("block", F.substring(padded, at, _NGRAM_LENGTH)),
        )
    )
    grams = texts.withColumn("bucket", F.explode(buckets))
    rarest = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "bucket"))),
        1,
        _NGRAM_LENGTH * edits + 1,
    )["bucket"]
    counted = join_lookup(
        grams, materialize(grams.groupBy("bucket").count()), ["bucket"], "inner"
    )
    entries = materialize(
        counted.groupBy("block", "text").agg(F.explode(rarest).alias("bucket"))
    )

    forms_each = F.avg(F.pow(F.length("text"), edits)) / factorial(edits)
    is_full = F.count("*") > F.greatest(forms_each, F.lit(DIRECT_BLOCK_SIZE))
    shared = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("texts"), is_full.alias("full"))
        .where("texts > 1")
    )
    placed = join_lookup(entries, materialize(shared), ["bucket"], "inner")
    forms = _deletion_variants(
        placed.where("full").select("block", "text").distinct(), edits
    )
    by_form = forms.withColumn("bucket", F.xxhash64("form", "block"))
    return union_by_name(
        rows.select("bucket", "block", "text")
        for rows in (placed.where(~F.col("full")), by_form)
    )


def _deletion_variants(texts: DataFrame, edits: int) -> DataFrame:
    """Two texts within k edits become equal when up to k characters are deleted from each."""
    forms = texts.withColumns({"form": F.col("text"), "cut": F.lit(1)})
    # Cuts move left to right, and take a run of one letter at its start. A cut past the end deletes nothing.
    places = F.sequence("cut", F.greatest(F.length("form") + 1, "cut"))
    starts_run = F.substring("form", "next_cut", 1) != F.substring(
        "form", F.col("next_cut") - 1, 1
    )
    for _ in range(edits):
        forms = (
            forms.withColumn("next_cut", F.explode(places))
            .where(starts_run | (F.col("next_cut") == F.col("cut")))
            .withColumns(
                {
                    "form": F.overlay("form", F.lit(""), "next_cut", F.lit(1)),
                    "cut": F.col("next_cut"),
                }
            )
        )
    return forms
