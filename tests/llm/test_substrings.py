from itertools import product

import duckdb
import numpy as np
import pytest

from claimloom.llm import substrings
from claimloom.llm.jobs import repeated_passages
from claimloom.llm.jobs_sql import REPEATED_PASSAGES_SQL
from claimloom.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    generate_repetitive_text,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    settings,
)


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(doc_id: int | None, text: str | None) -> list[tuple]:
        tokens = [] if doc_id is None else words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(doc_id, text))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        )
        results.append(
            (
                doc_id,
                None if text is None else deduplicated_text,
                len(words(text)),
                len(removed_positions),
            )
        )
    return results


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_is_minimal(period, size):
    assert len(difference_cover(period)) == size


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    rows = []
    for case_id, (length, *offsets) in enumerate(product([12, 13], range(7), range(7))):
        passage = [f"{case_id}:{position}" for position in range(length)]
        rows += [
            (1000 * side + case_id, " ".join([f"lead{side}"] * offset + passage))
            for side, offset in enumerate(offsets)
        ]
    actual = remove_repeated_passages(
        documents(spark, sorted(rows)), single_spaced=True
    ).collect()
    assert_rows_equal(actual, brute_force_substring_dedup(rows, 13))
    assert sum(row.n_removed for row in actual) == 13 * 49


@pytest.mark.parametrize(
    ("window", "rows_per_chunk"), [(1, 1000), (4, 3), (13, 1), (13, 1000)]
)
def test_repetitive_text_matches_brute_force_across_batch_sizes(
    spark, window, rows_per_chunk
):
    rows = [
        (
            seed * 37 % 50,
            generate_repetitive_text(seed, seed * 3, "ab" if window > 4 else "abcdefg"),
        )
        for seed in range(60)
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_chunk)}
    ):
        result_df = remove_repeated_passages(
            documents(spark, rows), window, single_spaced=True
        )
        assert_rows_equal(result_df, brute_force_substring_dedup(rows, window))


def test_edge_case_rows_match_brute_force_and_preserve_other_columns(odd_docs):
    docs = with_conflicting_columns(
        odd_docs, "n_words", "n_removed", "marks", "content"
    )
    result_df = remove_repeated_passages(docs, single_spaced=True)
    expected = [
        (*row, "marks", "content")
        for row in brute_force_substring_dedup(make_edge_case_rows(), 13)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_words", "n_removed", "marks", "content"),
        expected,
    )


@pytest.mark.parametrize("ids_repeat", [True, False])
def test_joins_reuse_text_exchange_and_edge_case_rows_match_brute_force(
    spark, ids_repeat
):
    rows = (
        make_edge_case_rows()
        if ids_repeat
        else list(dict(reversed(make_edge_case_rows())).items())
    )
    with settings(spark, LARGE_TABLE_CONF):
        result_df = remove_repeated_passages(documents(spark, rows), single_spaced=True)
        assert_rows_equal(result_df, brute_force_substring_dedup(rows, 13))
    assert any(
        "ReusedExchange" in line and "text" in line
        for line in get_physical_plan(result_df).splitlines()
    )


def test_hashes_are_emitted_in_text_order_and_omit_content_column_for_unique_ids(
    spark, monkeypatch
):
    captured_dfs = []
    original_map_chunks = substrings.map_chunks

    def spy_map_chunks(*args):
        captured_dfs.append(original_map_chunks(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(substrings, "map_chunks", spy_map_chunks)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        remove_repeated_passages(
            documents(spark, [(1, generate_prose(1, 100)), (2, generate_prose(1, 100))])
        )
        anchor_hashes, window_hashes = (
            df.where("doc_id = 1").toArrow() for df in captured_dfs
        )
    for hashes in (anchor_hashes, window_hashes):
        assert "content" not in hashes.column_names
        assert len(hashes) > 1 and (np.diff(hashes["mark"]) > 0).all()


def test_anchor_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_ANCHOR_BITS", 4)
    rows = [
        (
            seed,
            f"{generate_prose(seed, 40)} {generate_prose(100 + seed % 3, 10 + seed)}",
        )
        for seed in range(12)
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), single_spaced=True),
        brute_force_substring_dedup(rows, 13),
    )


def test_preserves_whitespace_of_remaining_words(spark):
    rows = [(1, " a b\tc\n"), (2, "x\n\ny a  b c\nz\n"), (3, "a b c")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert_rows_equal(
        result_df.select("doc_id", "text"), [rows[0], (2, "x\n\ny z\n"), (3, "")]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_matches_sql(
            repeated_passages(spark, sample_dir), conn, REPEATED_PASSAGES_SQL
        )
