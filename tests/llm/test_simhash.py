import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimloom.llm.jobs import near_duplicates
from claimloom.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    link_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, settings


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def cluster_by_pairwise_distance(
    nodes: set[int], max_distance: int
) -> dict[int, frozenset]:
    return find_connected_components(
        nodes,
        (pair for pair in combinations(nodes, 2) if distance(*pair) <= max_distance),
    )


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = cluster_by_pairwise_distance({simhash for _, simhash in hashed_rows}, 2)
    rows_with_id = [row for row in hashed_rows if row[0] is not None]
    return [
        (
            *row,
            min(
                (
                    other_id
                    for other_id, simhash in rows_with_id
                    if simhash in clusters[row[1]]
                ),
                default=None,
            ),
        )
        for row in hashed_rows
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"),
    [(0, 32), (1, 2), (2, 1), (2, 4), (2, 1000), (3, 6)],
)
def test_connected_components_match_brute_force_across_bucket_sizes(
    spark, max_distance, bucket_size
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(12)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(500)
    ]
    nodes = {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(node,) for node in nodes], "fingerprint long"
    )
    edges = (
        link_fingerprints(fingerprints_df, max_distance, bucket_size)
        .distinct()
        .collect()
    )
    assert all(distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(nodes, edges) == cluster_by_pairwise_distance(
        nodes, max_distance
    )


def test_segment_filter_keeps_all_near_pairs_and_prunes_distant_pairs(spark):
    ring = SegmentRing(2)
    masks = [
        sum(1 << bit for bit in bits)
        for bits in [*combinations(range(64), 2), *combinations(range(0, 64, 3), 3)]
    ]
    rows = [
        (to_signed_int64(mask), start)
        for mask in masks
        for start, key_mask in ring.keys()
        if not mask & key_mask
    ]
    candidates_df = spark.createDataFrame(rows, "difference long, start int")
    filtered_rows = candidates_df.where(
        ring.within_budget(F.col("start"), F.col("difference"))
    ).collect()
    assert (
        len(
            {
                row.difference
                for row in filtered_rows
                if distance(row.difference, 0) == 2
            }
        )
        == 64 * 63 // 2
    )
    assert sum(distance(row[0], 0) == 3 for row in filtered_rows) < 0.6 * sum(
        distance(row[0], 0) == 3 for row in rows
    )


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_CONF])
def test_edge_case_rows_and_skewed_cluster_match_brute_force(spark, plan):
    base_text = generate_prose(9, 400)
    rows = make_edge_case_rows() + [(100 + n, base_text) for n in range(40)]
    rows += [(200 + n, f"{base_text} {generate_prose(n, 4)}") for n in range(60)]
    with settings(spark, plan):
        result_df = cluster_near_duplicates(
            with_conflicting_columns(documents(spark, rows), "row", "fingerprint")
        )
        assert_rows_equal(result_df, brute_force_near_dedup(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A  B C"),
        (2, "A  B C"),
        (None, "a b c"),
        (None, "d"),
        (None, "d"),
        (2, "e"),
    ]
    rows += [(7, None), (8, " ")]
    docs = with_conflicting_columns(documents(spark, rows), "row", "document", "_salt")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A  B C"), (None, "d"), (2, "e"), (7, None)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", canonical_id)
        for doc_id, simhash, canonical_id in brute_force_near_dedup(rows)
    ]
    assert_rows_equal(near_duplicates(spark, sample_dir), expected)
