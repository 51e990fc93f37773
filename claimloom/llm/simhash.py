"""SimHash near-duplicate detection, with candidate generation by the pigeonring principle (Qin and Xiao, 2018).

Treat the ``m`` segments of a fingerprint as a ring. If two fingerprints differ in at most ``d`` bits, there is a start
segment from which every chain of ``l`` segments differs in at most ``l * d / m`` bits. The chain's prefix provides the
blocking keys that candidates must share; the rest prunes candidates before the full 64-bit comparison.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one row.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimloom.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from claimloom.llm.tasks import map_chunks, store, get_texts
from claimloom.llm.words import ascii_lower, split_words
from claimloom.operators.graphs import connected_components
from claimloom.operators.skew import join_lookup

_FINGERPRINT_BITS = 64
_SEED = 42
# Oversized buckets enumerate all values within half the Hamming distance: 2,081 per fingerprint at this limit.
_MAX_DISTANCE = 4


def compute_fingerprints(texts: Ragged, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = split_words(ascii_lower(texts)).joined()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    byte_ranges = zip(
        words.starts[shingle_starts].tolist(),
        words.stops[
            shingle_starts + np.repeat(shingle_sizes, shingle_counts) - 1
        ].tolist(),
    )
    text_bytes = words.texts.values.tobytes()
    hashes = np.fromiter(
        (xxh64_intdigest(text_bytes[start:stop], _SEED) for start, stop in byte_ranges),
        np.uint64,
    )
    non_empty = np.flatnonzero(shingle_counts)
    hash_offsets = lengths_to_offsets(shingle_counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for byte in range(_FINGERPRINT_BITS // 8):
        hash_bytes = (hashes >> 8 * byte).astype(np.uint8)
        for bit in range(8):
            votes = np.add.reduceat(hash_bytes >> bit & 1, hash_offsets, dtype=np.int32)
            fingerprints[non_empty] |= (votes > shingle_counts[non_empty] // 2).astype(
                np.uint64
            ) << 8 * byte + bit
    return fingerprints.view(np.int64)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


@dataclass(frozen=True)
class SegmentRing:
    """A ring of ``2 * max_distance + 1`` segments, so that a chain within budget starts with two matching segments."""

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments from ``start``."""
        return sum(
            1 << bit
            for bit in range(_FINGERPRINT_BITS)
            if (bit * self.segments // _FINGERPRINT_BITS - start) % self.segments
            < length
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return ``(start, bitmask)`` blocking keys. A chain within budget matches on one of the masks for its start.

        At most one segment can differ while the budget is one bit, so each of those segments is masked out in turn.
        """
        lengths = [
            length for length in range(1, self.segments + 1) if self.budget(length) == 1
        ]
        return [
            (start, self.chain(start, lengths[-1]) & ~self.chain(start + length - 1, 1))
            for start in range(self.segments)
            for length in lengths
        ] or [(0, self.chain(0, self.segments))]

    def within_budget(self, start: Column, diff_bits: Column) -> Column:
        """Check that every chain from ``start`` that is shorter than the ring stays within its bit budget."""
        conditions = []
        for length in range(1, self.segments):
            chain_mask = F.array(
                *(
                    F.lit(_to_signed_int64(self.chain(s, length))).cast("long")
                    for s in range(self.segments)
                )
            )[start]
            conditions.append(
                F.bit_count(diff_bits.bitwiseAND(chain_mask)) <= self.budget(length)
            )
        return reduce(lambda left, right: left & right, conditions, F.lit(True))


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits.

    Buckets of up to ``max_bucket_size`` fingerprints are compared pairwise; larger ones are handled by
    ``_link_oversized_buckets``.
    """
    ring = SegmentRing(max_distance)
    bucket_keys = [
        F.struct(
            F.lit(table_id).alias("table"),
            F.lit(start).alias("start"),
            F.col("fingerprint").bitwiseAND(_to_signed_int64(mask)).alias("bits"),
        )
        for table_id, (start, mask) in enumerate(ring.keys())
    ]
    bucket_cols = ["table", "start", "bits"]
    entries = distinct_fingerprints.select(
        "fingerprint", F.inline(F.array(*bucket_keys))
    )
    entries = store(
        entries.join(
            entries.groupBy(bucket_cols).count().where(F.col("count") > 1), bucket_cols
        )
    )

    small_buckets = entries.where(F.col("count") <= max_bucket_size)
    left, right = (
        small_buckets.select(*bucket_cols, F.col("fingerprint").alias(side))
        for side in "ab"
    )
    diff_bits = F.col("a").bitwiseXOR(F.col("b"))
    pairs = left.join(right, bucket_cols).where(F.col("a") < F.col("b"))
    candidates = pairs.where(ring.within_budget(F.col("start"), diff_bits))
    edges = candidates.where(F.bit_count(diff_bits) <= max_distance).select("a", "b")
    oversized_members = (
        entries.where(F.col("count") > max_bucket_size).select("fingerprint").distinct()
    )
    return edges.union(_link_oversized_buckets(oversized_members, max_distance))


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through shared Hamming midpoints, avoiding a pairwise comparison.

    The result is exact: fingerprints within ``max_distance`` share a midpoint, and all that share one are within
    ``max_distance`` of its representative.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(outer_radius + 1)
        for bits in combinations(range(_FINGERPRINT_BITS), n)
    ]
    neighbors = fingerprints.withColumn(
        "flip", F.explode(F.lit(np.array(flip_masks, np.uint64).view(np.int64)))
    )
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))
    ).over(midpoint_window)
    return neighbors.select(
        representative.alias("a"), F.col("fingerprint").alias("b")
    ).where(F.col("a") != F.col("b"))


def _row_key() -> Column:
    """Build a key that sorts by id, nulls last, with a text hash to distinguish rows that share an id."""
    fields = [
        F.isnull("doc_id"),
        F.col("doc_id").cast("long"),
        F.xxhash64(F.col("text").cast("string")),
    ]
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ["no_id", "doc_id", "content"])
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's key (``row``), its ``fingerprint`` and the smallest key in its cluster (``first``)."""
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance from 0 to {_MAX_DISTANCE}"
        )

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["row"], compute_fingerprints(get_texts(chunk), shingle_words)]

    schema = "row struct<no_id: boolean, doc_id: long, content: long>, fingerprint long"
    fingerprinted = store(
        map_chunks(
            docs.select(_row_key().alias("row"), "text"), schema, fingerprint_chunk
        )
    )
    distinct_fingerprints = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, max_bucket_size)
    )
    clustered = join_lookup(
        distinct_fingerprints, components.toDF("fingerprint", "class"), ["fingerprint"]
    )
    clustered = clustered.where(F.col("class").isNotNull() | (F.col("copies") > 1))
    clustered = store(
        clustered.select(
            "fingerprint", "first", F.coalesce("class", "fingerprint").alias("class")
        )
    )
    representatives = clustered.groupBy("class").agg(F.min("first").alias("first"))
    cluster_lookup = store(
        join_lookup(clustered.drop("first"), representatives, ["class"]).drop("class")
    )
    return join_lookup(fingerprinted, cluster_lookup, ["fingerprint"]).withColumn(
        "first", F.coalesce("first", "row")
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in each row's connected component.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits. ASCII letters are lowercased, a text
    with fewer than ``shingle_words`` words is a single shingle, and one that is null or has no words gets fingerprint
    zero. ``max_bucket_size`` affects the query plan but never the result.

    Every input row is returned, including duplicates. Rows with null ids are linked like any other, but
    ``component_id`` is null only if all ids in the cluster are null. Other columns are ignored.
    """
    clusters = _cluster_documents(docs, shingle_words, max_distance, max_bucket_size)
    return clusters.select(
        "row.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster: the one with the smallest id, with all columns."""
    key_counts = (
        _cluster_documents(docs, shingle_words, max_distance, max_bucket_size)
        .groupBy("row", "first")
        .count()
    )
    is_representative = F.col("row") == F.col("first")
    duplicate_keys = store(
        key_counts.where(~is_representative | (F.col("count") > 1)).select(
            "row", is_representative.alias("stays")
        )
    )
    keyed_docs = docs.select(_row_key().alias("row"), F.struct("*").alias("document"))
    deduplicated = join_lookup(keyed_docs, duplicate_keys, ["row"], "left_anti")
    if not (duplicated_representatives := duplicate_keys.where("stays")).isEmpty():
        deduplicated = deduplicated.union(
            join_lookup(
                keyed_docs, duplicated_representatives, ["row"], "left_semi"
            ).dropDuplicates(["row"])
        )
    return deduplicated.select("document.*")
