import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm.gru import Tagger
from claimloom.llm.jobs import document_languages
from claimloom.llm.language_id import LanguageIdentifier
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    rows = [
        (1000 + n, generate_prose(n, 50, language), language)
        for n, language in enumerate([*SYLLABLES] * 20)
    ]
    invalid_rows = [
        (1, None, "dd"),
        (2, "123", "dd"),
        (None, "abc", "dd"),
        (3, "abc", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows[:5], *invalid_rows], ", lang string"),
        "label",
        "windows",
    )
    return LanguageIdentifier.fit(docs, steps=60)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(
        *(
            rng.normal(size=param.shape)
            for param in Tagger.untrained(4, 3, 2, rng).parameters
        )
    )
    symbols = rng.integers(0, 4, (5, 3))
    labels = np.array([0, 1, 1])
    weights = rng.random((5, 3))

    def loss() -> float:
        return -(
            weights * np.log(tagger.probabilities(symbols)[:, labels, np.arange(3)])
        ).sum()

    assert_gradients(
        loss, tagger.parameters, tagger.gradients(symbols, labels, weights)
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    [row] = model.identify(
        documents(
            spark,
            [(1, f"{generate_prose(0, 2000, 'bb')} {generate_prose(0, 9000, 'cc')}")],
        )
    ).collect()
    assert (
        model.languages == tuple(SYLLABLES)
        and row.lang_pred == "cc"
        and 0.65 < row.lang_score < 0.85
    )


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    rows = model.identify(with_conflicting_columns(odd_docs, "lang_pred")).collect()
    assert_rows_equal([row[:2] for row in rows], make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_model_fit_on_empty_corpus_predicts_undetermined(spark, no_docs):
    model = LanguageIdentifier.fit(no_docs.withColumn("lang", F.lit("aa")))
    assert model.identify(no_docs).isEmpty()
    assert_rows_equal(
        model.identify(documents(spark, [(1, "text")])), [(1, "text", "und", 0.0)]
    )


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")))
        .first()[0]
        > 0.98
    )
