from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimloom.llm.arrays import Ragged
from claimloom.llm.jobs import quality_scores
from claimloom.llm.quality_model import (
    FactorisationMachine,
    Features,
    QualityClassifier,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.gradients import assert_gradients
from tests.support import assert_rows_equal

SAMPLE_FEATURES = Features(
    Ragged(np.array([0, 2, 3, 1, 2]), np.array([0, 3, 3, 5])),
    np.array([1, -2, 0.5, 3, 1]),
)


def machine() -> FactorisationMachine:
    return FactorisationMachine(
        *(np.random.default_rng(0).normal(size=shape) for shape in (1, 4, (3, 4)))
    )


def test_linear_time_log_odds_match_pairwise_sum():
    model, expected = machine(), []
    for start, stop in pairwise(SAMPLE_FEATURES.numbers.offsets):
        row = list(
            zip(
                SAMPLE_FEATURES.numbers.values[start:stop],
                SAMPLE_FEATURES.values[start:stop],
            )
        )
        interaction_term = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(row, 2)
        )
        expected.append(
            model.bias[0] + sum(model.weights[i] * x for i, x in row) + interaction_term
        )
    assert model.log_odds(SAMPLE_FEATURES) == pytest.approx(expected)


def test_gradients_match_finite_differences():
    model, errors = machine(), np.array([0.5, -1, 2])
    parameters = [model.bias, model.weights, model.factors]
    assert_gradients(
        lambda: model.log_odds(SAMPLE_FEATURES) @ errors,
        parameters,
        model.gradients(SAMPLE_FEATURES, errors),
    )


def test_learns_interaction_between_text_and_metadata_features(spark):
    texts = [
        generate_prose(n, 40).upper() if n % 2 else generate_prose(n, 40)
        for n in range(400)
    ]
    rows = [
        (n, text, "ab"[n // 2 % 2], (n + n // 2) % 2) for n, text in enumerate(texts)
    ]
    docs = documents(spark, rows, ", site string, label int")
    model = QualityClassifier.fit(docs, docs.where("doc_id < 300"), metadata=["site"])
    assert (
        model.score(docs).where("doc_id >= 300 AND round(quality) != label").count()
        <= 5
    )


def test_fit_and_score_handle_edge_case_rows(spark, odd_docs):
    docs = with_conflicting_columns(
        odd_docs, "quality", "label", "metadata"
    ).withColumn("size", F.length("text") - 1)
    label_rows = [(0, 0), (14, 1), (50, 0), (50, 1), (3, None), (None, 1), (4, 7)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, label int")
    scored_rows = (
        QualityClassifier.fit(docs, labels_df, metadata=["size"], steps=5)
        .score(docs)
        .collect()
    )
    assert_rows_equal([row[:2] for row in scored_rows], make_edge_case_rows())
    assert all(
        0 < row.quality <= 1 if row.text else row.quality == 0 for row in scored_rows
    )


def test_model_fit_without_labels_scores_one_half(spark, no_docs):
    model = QualityClassifier.fit(no_docs, no_docs.withColumn("label", F.lit(1)))
    assert model.score(no_docs).isEmpty()
    assert_rows_equal(
        model.score(documents(spark, [(1, "some text")])), [(1, "some text", 0.5)]
    )


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    labelled_df = quality_scores(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.05 and positive_rate_by_label[1] > 0.95
