from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.llm.jobs import repetition_verdicts
from claimloom.llm.repetition import with_repetition_metrics, suffix_array
from tests.llm.corpus import (
    generate_repetitive_text,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def find_repeated_positions(tokens: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def brute_force_repetition_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_coverage = len(find_repeated_positions(tokens, 3))
    span_positions = find_repeated_positions(tokens, 8)
    longest_repeat = next(
        length
        for length in range(len(tokens) + 1)
        if not find_repeated_positions(tokens, length + 1)
    )
    base_failed = len(tokens) < 50 or 100 * trigram_coverage > 50 * len(tokens)
    repeated_fraction = len(span_positions) / max(len(tokens), 1)
    spans = list(
        zip(
            sorted(p for p in span_positions if p - 1 not in span_positions),
            sorted(p + 1 for p in span_positions if p + 1 not in span_positions),
        )
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_metrics = (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        trigram_coverage,
    )
    return (
        *base_metrics,
        base_failed,
        not base_failed and repeated_fraction <= 0.3 and longest_repeat <= 200,
        repeated_fraction,
        longest_repeat,
        spans,
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_and_lcp_match_brute_force(values):
    symbols = [*values, -1]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_starts] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, [*suffixes[1:], []])
    ]


def test_all_metrics_match_brute_force(spark):
    repetitive_rows = [
        (
            100 + seed,
            generate_repetitive_text(seed, 3 * seed, ["a", "é", "b\n"][: 1 + seed % 3]),
        )
        for seed in range(50)
    ]
    rows = [*make_edge_case_rows(), *repetitive_rows]
    metric_rows = with_repetition_metrics(
        with_conflicting_columns(documents(spark, rows), "kept", "N_WORDS")
    ).collect()
    actual = [
        (row.doc_id, *row[-10:-1], list(map(tuple, row.repeated_spans)))
        for row in metric_rows
    ]
    assert_rows_equal(
        actual,
        [(doc_id, *brute_force_repetition_metrics(text)) for doc_id, text in rows],
    )


def test_each_threshold_rejects_text_that_passes_base_rules(spark):
    high_coverage_text = (
        f"{generate_prose(1, 40)} {generate_prose(2, 120)} {generate_prose(1, 40)}"
    )
    long_repeat_text = (
        f"{generate_prose(1, 201)} {generate_prose(2, 2000)} {generate_prose(1, 201)}"
    )
    metrics_df = with_repetition_metrics(
        documents(
            spark,
            enumerate([generate_prose(0, 200), high_coverage_text, long_repeat_text]),
        )
    )
    assert_rows_equal(
        metrics_df.where("NOT base_failed").select("doc_id", "kept"),
        [(0, True), (1, False), (2, False)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert with_repetition_metrics(no_docs).isEmpty()


def test_job_retains_high_quality_documents(spark, sample_dir):
    labelled_df = repetition_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.where("quality = 1 AND NOT base_failed")
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        > 0.95
    )
