import re

import duckdb
import pytest

from claimloom.llm import decontamination
from claimloom.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_contaminated_spans,
)
from claimloom.llm.jobs import benchmark_contamination
from claimloom.llm.jobs_sql import BENCHMARK_CONTAMINATION_SQL
from claimloom.llm.tasks import store
from tests.llm.corpus import (
    generate_repetitive_text,
    documents,
    lower,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

BENCHMARK_ITEMS = [
    (9, generate_prose(1, 14).upper()),
    (10, generate_prose(1, 12)),
    (10, generate_prose(1, 12)),
    (None, "École, école"),
]
BENCHMARK_ITEMS += [(3, None), (4, "?!")]
BENCHMARK_ITEMS += [
    (5, "two_words"),
    (6, "again again"),
    (7, generate_repetitive_text(99, 30, "ab")),
]


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def brute_force_contamination(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        }
        for start in range(len(tokens)):
            if tuple(tokens[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start + 1, start + ngram_size + 1))
                item_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    ("plan", "broadcast_bytes"), [({}, 1 << 20), (LARGE_TABLE_CONF, 1500)]
)
def test_hits_match_brute_force_regardless_of_broadcast_limit(
    spark, plan, broadcast_bytes
):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + seed, generate_repetitive_text(seed, 100, "abAB"))
            for seed in range(30)
        ),
        *[(7, "two words")] * 30,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "words", "hit_words", "document"
    )
    with settings(spark, plan):
        marked_df = mark_contamination(
            docs, benchmark(spark, BENCHMARK_ITEMS), broadcast_bytes=broadcast_bytes
        )
        result_df = marked_df.select(
            "doc_id", "n_words", "hit_words", "item_ids", "digest"
        )
        assert_rows_equal(
            result_df,
            [
                (doc_id, *brute_force_contamination(text), "digest")
                for doc_id, text in rows
            ],
        )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, "» Keep this. The ANSWER, is 42!\nAnd this."),
        (2, "(the answer is 42)"),
    ]
    rows += [(3, "the answer is"), (4, None)]
    docs = with_conflicting_columns(documents(spark, rows), "pieces")
    benchmark_df = benchmark(spark, [(1, "the answer is 42")])
    assert_rows_equal(
        drop_contaminated(docs, benchmark_df).select("doc_id", "text"), rows[2:]
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark_df)
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(1, "» Keep this. And this."), (2, "("), *rows[2:]],
    )


def test_handles_empty_benchmark_or_corpus(spark, odd_docs, no_docs):
    assert_rows_equal(
        drop_contaminated(odd_docs, benchmark(spark, [])), make_edge_case_rows()
    )
    assert mark_contamination(no_docs, benchmark(spark, BENCHMARK_ITEMS)).isEmpty()


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or store(df),
    )
    result_df = benchmark_contamination(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result_df)]),
    )
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_matches_sql(result_df, conn, BENCHMARK_CONTAMINATION_SQL)


def test_skewed_phrase_is_salted_and_all_matches_are_found(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or store(df),
    )
    docs = documents(
        spark, [(n, f"page {n}: {'two words' if n else 'clean'}") for n in range(200)]
    )
    with settings(spark, LARGE_TABLE_CONF):
        marked_df = mark_contamination(
            docs, benchmark(spark, [(1, "two words"), (2, "Two words!")])
        )
        assert_rows_equal(
            marked_df.select("doc_id", "item_ids"),
            [(n, ["1", "2"] if n else []) for n in range(200)],
        )
    assert re.search(r"hashpartitioning\(phrase#\d+, _salt", plans[-1])
