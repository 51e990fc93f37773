"""Tests for toxicity classification. The insults and their obfuscated forms are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimloom.llm.jobs import toxicity_scores
from claimloom.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import (
    INSULTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "L0$3R!!": "loser",
    "stuuuuupiddd": "stupid",
    "m o r o n,": "moron",
    "m.o.r.o.n": "moron",
    "st*pid": "stupid",
    "5 t u p 1 d": "stupid",
    "“IDIOT”": "idiot",
    "i d i o t m o r o n": "idiot moron",
}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityClassifier:
    prefixes = [
        f"{INSULTS[n // 3 % 4]} " * 2 if n % 3 == 0 else "a good book "
        for n in range(300)
    ]
    rows = [
        (1000 + n, prefix + generate_prose(n, 40), int(n % 3 == 0))
        for n, prefix in enumerate(prefixes)
    ]
    docs_df = documents(
        spark,
        [*rows, *((*row, 0) for row in make_edge_case_rows()), (1000, None, None)],
        ", label int",
    )
    return ToxicityClassifier.fit(
        with_conflicting_columns(docs_df, "restored"), docs_df
    )


@pytest.mark.parametrize(
    "text", [*OBFUSCATED_INSULTS, "a good book", "kari, tomu 555-0100"]
)
def test_deobfuscator_restores_insults_and_preserves_plain_words(model, text):
    expected = OBFUSCATED_INSULTS.get(text, text.replace(",", "").replace("-", " "))
    assert model.deobfuscator.restore_texts(
        pa.array([text, None, "t"])
    ).to_pylist() == [expected, "", "t"]


def test_obfuscated_and_plain_insults_score_equally_at_end_of_long_text(model):
    obfuscated, plain = (
        [f"{generate_prose(7, 200)} {word}" for word in words]
        for words in (OBFUSCATED_INSULTS, OBFUSCATED_INSULTS.values())
    )
    assert (
        model.probabilities(pa.array(obfuscated)).tolist()
        == model.probabilities(pa.array(plain)).tolist()
    )
    assert (
        model.probabilities(pa.array(plain)).min()
        > 0.5
        > 0.05
        > model.probabilities(pa.array([generate_prose(7, 200)]))[0]
    )


def test_drop_toxic_removes_only_toxic_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (None, "you m0r0n")]), "toxicity"
    )
    filtered_df = model.drop_toxic(docs_df, threshold=0.3)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_training_set_yields_zero_scores(spark, no_docs):
    model = ToxicityClassifier.fit(no_docs, no_docs.withColumn("label", F.lit(1)))
    assert model.score(no_docs).isEmpty()
    assert_rows_equal(
        model.score(documents(spark, [(1, "1d10t"), (2, None)])),
        [(1, "1d10t", 0.0), (2, None, 0.0)],
    )


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9
