import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import katz
from claimloom.llm.jobs import language_model_scores
from claimloom.llm.katz import KatzModel, good_turing_discounts
from claimloom.llm.records import pack, unpack
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [" start"] * (order - 1) + words(lower(text)) + [" end"]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        self.weigh = cache(self.weigh)
        for length in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, length))
            self.discounts[length] = good_turing_discounts(Counter(counts.values()), 5)
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    def weigh(self, context: tuple) -> tuple[dict, float]:
        counts = self.after[context]
        discounts = self.discounts[len(context) + 1]
        discounted_counts = {
            word: count * discounts[min(count, 6)] for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        seen_probs = {
            word: discounted_count / total
            for word, discounted_count in discounted_counts.items()
        }
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        seen_probs, backoff_weight = self.weigh(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> tuple:
        unigrams = self.after[()]
        text_ngrams = ngrams(text, self.order)
        counts = [unigrams[ngram[-1]] for ngram in text_ngrams]
        total = unigrams.total() + len(unigrams) + 1
        base_score = sum(log10((count + 1) / total) for count in counts)
        return (
            len(text_ngrams),
            sum(map(bool, counts)),
            base_score,
            sum(log10(self.probability(g[:-1], g[-1])) for g in text_ngrams),
        )

    def scores(self, rows: Iterable[tuple]) -> list[tuple]:
        return [(doc_id, *self.score(text)) for doc_id, text in rows]


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 80)))
        for _ in range(count)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 2**63 - 1) | st.integers(0, 300), min_size=2, max_size=2
        )
    )
)
def test_pack_unpack_round_trip(rows):
    records = np.array(rows, np.int64).reshape(-1, 2)
    packed = pack(records, np.array([0, len(rows) // 2, len(rows)]))
    assert (
        unpack(packed, 2).tolist() == rows
        and unpack(packed[1:], 2).tolist() == rows[len(rows) // 2 :]
    )


def test_total_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    discounts = good_turing_discounts(count_of_counts, 5)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252)) and discounts[6] == 1
    )
    assert sum(
        n * count * (1 - discounts[count]) for count, n in count_of_counts.items()
    ) == pytest.approx(count_of_counts[1])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model_across_partitions(spark, order):
    train_texts = generate_zipf_texts(0, 200)
    texts = generate_zipf_texts(0, 20) + generate_zipf_texts(1, 40)
    model = KatzModel.fit(
        documents(spark, enumerate(train_texts)), order, shard_tokens=700
    )
    assert_rows_equal(
        model.score(documents(spark, enumerate(texts))),
        ReferenceKatzModel(train_texts, order).scores(enumerate(texts)),
    )


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        generate_zipf_texts(0, 60) + ["always together"] * 9, order=3
    )
    vocabulary = [*reference.after[()], "unknown"]
    for context in [*reference.after, ("unknown", "w1"), ("w1", "unknown")]:
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)


def test_edge_case_scores_match_reference_model(odd_docs):
    docs = with_conflicting_columns(odd_docs, "block", "cell", "score")
    reference = ReferenceKatzModel([text for _, text in make_edge_case_rows()], 2)
    assert_rows_equal(
        KatzModel.fit(docs).score(docs), reference.scores(make_edge_case_rows())
    )


def test_small_model_scores_large_corpus_with_replicated_partitions(spark, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 300)
    texts = generate_zipf_texts(2, 50)
    reference = ReferenceKatzModel(["w1 w2 w1"], 2)
    model = KatzModel.fit(documents(spark, [(0, "w1 w2 w1")]), shard_tokens=1)
    assert_rows_equal(
        model.score(documents(spark, enumerate(texts))),
        reference.scores(enumerate(texts)),
    )


def test_save_and_load_preserves_scores(spark, tmp_path):
    train_texts = generate_zipf_texts(0, 50)
    texts = generate_zipf_texts(1, 10)
    KatzModel.fit(documents(spark, enumerate(train_texts)), shard_tokens=700).save(
        str(tmp_path)
    )
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        documents(spark, enumerate(texts))
    )
    assert_rows_equal(
        scores_df, ReferenceKatzModel(train_texts, 2).scores(enumerate(texts))
    )


def test_model_fit_on_empty_corpus_returns_zero_log_probability(spark, no_docs):
    model = KatzModel.fit(no_docs)
    assert model.score(no_docs).isEmpty()
    assert_rows_equal(
        model.score(documents(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_job_trains_on_six_folds_and_scores_all_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    is_held_out = {doc.doc_id: zlib.crc32(b"%d" % doc.doc_id) % 7 == 2 for doc in docs}
    reference = ReferenceKatzModel(
        [doc.text for doc in docs if not is_held_out[doc.doc_id]], 2
    )
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    expected = [
        (
            doc.doc_id,
            is_held_out[doc.doc_id],
            reference.after[()].total(),
            *reference.score(doc.text),
        )
        for doc in docs
    ]
    assert_rows_equal(language_model_scores(spark, data_dir).select(columns), expected)
