"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from claimloom.operators import frames, graphs, ranking
from claimloom.operators.itemsets import frequent_itemsets
from claimloom.operators.periods import merge_intervals
from claimloom.operators.similarity import (
    DIRECT_BLOCK_SIZE,
    generate_candidate_pairs,
    find_similar_texts,
)
from claimloom.sources.scratch import RollingCheckpoint
from tests.support import assert_rows_equal

few_examples = examples(max_examples=8, deadline=None, derandomize=True, database=None)


def test_renames_apply_in_order_and_skip_collisions(spark):
    df = spark.createDataFrame([], "a int, b int, c int")
    assert frames.rename_if_present(
        df, {"a": "b", "c": "d", "d": "e", "x": "y"}
    ).columns == ["a", "b", "e"]


def test_existing_columns_are_not_replaced(spark):
    df = frames.add_missing_columns(spark.range(1), {"id": "string", "note": "string"})
    assert df.dtypes == [("id", "bigint"), ("note", "string")]
    assert_rows_equal(df, [(0, None)])


def test_update_uses_original_values_and_delete_keeps_rows_with_null_condition(spark):
    df = spark.createDataFrame([(1, 2), (3, 4), (None, 5)], "a int, b int")
    swapped_df = frames.update_where(
        df, F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}
    )
    assert_rows_equal(swapped_df, [(2, 1), (3, 4), (None, 5)])
    assert_rows_equal(frames.delete_where(df, F.col("a") == 1), [(3, 4), (None, 5)])


def test_null_safe_semi_join_matches_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "a"), (None, "b"), (2, None), (3, "c")], "k int, v string"
    )
    keys_df = spark.createDataFrame(
        [(None, "b"), (2, None), (2, None), (3, "x")], "k int, v string"
    )
    assert_rows_equal(frames.null_safe_semi_join(df, keys_df), [(None, "b"), (2, None)])


@few_examples
@given(strategies.lists(strategies.sampled_from(["a", "A", "", None]), max_size=12))
def test_deduplication_is_idempotent_and_independent_of_partitioning(spark, keys):
    df = spark.createDataFrame(list(enumerate(keys)), "row_id long, mrn string")
    deduplicated_df = ranking.keep_first_loaded(df.repartition(3))
    assert_rows_equal(
        ranking.keep_first_loaded(deduplicated_df),
        [(keys.index(key), key) for key in set(keys)],
    )


@few_examples
@given(
    strategies.lists(
        strategies.tuples(strategies.integers(0, 30), strategies.integers(0, 5)),
        max_size=10,
    )
)
def test_adjacent_intervals_merge_into_contiguous_spans(spark, intervals):
    def offset_to_date(offset: int) -> date:
        return date(2023, 1, 1) + timedelta(offset)

    covered_days = {
        start + offset for start, length in intervals for offset in range(length + 1)
    }
    starts, ends = (
        sorted(
            offset_to_date(day)
            for day in covered_days
            if day + step not in covered_days
        )
        for step in (-1, 1)
    )
    rows = [
        ("m", offset_to_date(start), offset_to_date(start + length))
        for start, length in intervals
    ]
    spans = merge_intervals(
        spark.createDataFrame(rows, "k string, a date, b date"),
        "k",
        "a",
        "b",
        max_gap=1,
    )
    assert_rows_equal(spans.select("span_start", "span_end"), zip(starts, ends))


@pytest.mark.parametrize("task_edges", [0, 100, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, task_edges):
    rng = random.Random(1)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, 1001 + leaf) for leaf in range(200)]
        + [(9, 9)]
    )
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    result = graphs.connected_components(
        spark.createDataFrame(edges + edges[:5], "a long, b long"), task_edges
    )
    assert_rows_equal(
        result, [(node, min(component)) for node, component in components.items()]
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_page_rank_matches_power_iteration(spark, monkeypatch, broadcast_nodes):
    monkeypatch.setattr(graphs, "_BROADCAST_NODES", broadcast_nodes)
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (2, 3, 5)]
    matrix = np.zeros((5, 5))
    for source, target, weight in edges:
        matrix[source, target] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.1 / 5 + 0.9 * scores @ (matrix / matrix.sum(axis=1, keepdims=True))
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    assert_rows_equal(
        graphs.page_rank(spark.range(5).toDF("node"), edges_df, 7, 0.9),
        enumerate(scores.tolist()),
    )


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_texts_match_brute_force_in_small_and_large_blocks(spark, max_edits):
    rng = random.Random(max_edits)
    words = ["".join(rng.choices("abé😀", k=rng.randrange(9))) for _ in range(260)]
    long_words = ["".join(rng.choices("abcdefgh", k=48))]
    for _ in range(90):
        word, pos = rng.choice(long_words), rng.randrange(48)
        long_words.append(
            word[:pos] + rng.choice(["", "x", "y"]) + word[pos + rng.randrange(2) :]
        )
    blocks = {
        "crowded": set(words[:230]),
        "small": set(words[230:]),
        "long": set(long_words),
        "alone": {"ab"},
    }
    assert (
        len(blocks["small"])
        < DIRECT_BLOCK_SIZE
        < min(len(blocks["crowded"]), len(blocks["long"]))
    )
    df = spark.createDataFrame(
        [(name, word) for name, block in blocks.items() for word in block],
        ["block", "word"],
    )
    expected = [
        (name, a, b, distance)
        for name, block in blocks.items()
        for a, b in combinations(sorted(block), 2)
        if (distance := _edit_distance(a, b)) <= max_edits
    ]
    assert_rows_equal(find_similar_texts(df, ["block"], "word", max_edits), expected)


def test_long_text_in_large_block_is_compared_without_truncation(spark):
    words = [chr(code_point) * 9 for code_point in range(200, 300)] + [
        "y" * 5000 + suffix for suffix in ("", "z", "abcd")
    ]
    matches = find_similar_texts(
        spark.createDataFrame([(0, word) for word in words], ["block", "word"]),
        ["block"],
        "word",
        2,
    )
    assert_rows_equal(matches, [(0, "y" * 5000, "y" * 5000 + "z", 1)])


@pytest.mark.parametrize(
    ("size", "letters", "most_per_name"), [(20_000, 10, 50), (1500, 5, 100)]
)
def test_long_common_prefix_generates_few_candidate_pairs(
    spark, size, letters, most_per_name
):
    rng = random.Random(0)
    first_name = "".join(rng.choices(ascii_lowercase, k=41))
    names = {
        f"{first_name} {''.join(rng.choices(ascii_lowercase, k=letters))}"
        for _ in range(size)
    }
    df = spark.createDataFrame(
        [(0, name) for name in [*names, f"x{min(names)[1:-1]}"]], ["block", "name"]
    )
    candidates = generate_candidate_pairs(df, ["block"], "name", 2)
    assert candidates.count() < most_per_name * size
    assert not candidates.where("length(text_a) != length(text_b)").isEmpty()


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(2)
    baskets = [
        (sorted(rng.sample("abcdefg", rng.randrange(7))), rng.randrange(1, 4))
        for _ in range(60)
    ]
    support_counts = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))
    result = frequent_itemsets(
        spark.createDataFrame(baskets, "items array<string>, weight long"), 10, "+"
    )
    assert_rows_equal(
        result,
        [
            ("+".join(items), support, len(items))
            for items, support in support_counts.items()
            if support >= 10
        ],
    )


def test_old_key_in_batch_does_not_trigger_full_history_scan(spark, tmp_path):
    spark.range(0, 400_000, numPartitions=2).write.parquet(str(tmp_path / "history"))
    batch_df = spark.createDataFrame(
        [(7,), (None,), *((key,) for key in range(399_900, 400_100))], "id long"
    ).coalesce(1)
    filtered_df = frames.filter_by_key_ranges(
        spark.read.parquet(str(tmp_path / "history")), batch_df, "id"
    )
    assert_rows_equal(filtered_df, [(key,) for key in [7, *range(399_900, 400_000)]])
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


@pytest.mark.parametrize(
    "keys",
    [[], [None], [-(2**63), -1, 0, 2**63 - 1], [(-n) ** 3 for n in range(-99, 99)]],
)
def test_bounded_number_of_ranges_covers_all_keys(spark, keys):
    ranges = frames.covering_ranges(
        spark.createDataFrame([(key,) for key in keys], "id long").coalesce(1), "id"
    )
    assert len(ranges) <= 16
    assert all(
        any(low <= key <= high for low, high in ranges)
        for key in keys
        if key is not None
    )


def test_rolling_checkpoint_deletes_previous_version_only_after_successful_write(spark):
    checkpoint = RollingCheckpoint()
    initial_df = checkpoint.replace(spark.range(0, 3, numPartitions=1))
    [initial_file] = (
        Path(uri.removeprefix("file:")) for uri in initial_df.inputFiles()
    )
    with pytest.raises(Exception, match="simulated"):
        checkpoint.replace(
            initial_df.select(
                F.raise_error(F.lit("simulated")).cast("long").alias("id")
            )
        )
    assert initial_file.exists()
    assert_rows_equal(
        checkpoint.replace(initial_df.selectExpr("id + 1 AS id")), [(1,), (2,), (3,)]
    )
    assert not initial_file.exists()
