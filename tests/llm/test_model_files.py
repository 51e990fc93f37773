"""Test that classifier predictions are unchanged after save and load. The weights and insults are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm.arrays import Ragged
from claimloom.llm.deobfuscation import Deobfuscator
from claimloom.llm.gru import Tagger
from claimloom.llm.language_id import LanguageIdentifier
from claimloom.llm.quality_model import (
    NUM_BUCKETS,
    FactorisationMachine,
    QualityClassifier,
)
from claimloom.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal

TEXTS = pa.array([*EDGE_CASE_TEXTS, "you 1d10t", "idiotic"])


def save_and_reload(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    return type(model).load(spark, str(tmp_path / "model"))


@pytest.mark.parametrize("stems", [[], ["idiot ", "éco"]])
def test_toxicity_model_round_trip_preserves_deobfuscator_and_word_boundaries(
    spark, tmp_path, stems
):
    deobfuscator = Deobfuscator.fit(documents(spark, [(1, "you idiot " * 50)]))
    model = ToxicityClassifier(
        deobfuscator, pa.array(stems, pa.string()), np.ones(len(stems)), 0.01
    )
    scores = save_and_reload(spark, model, tmp_path).probabilities(TEXTS)
    assert scores.tolist() == model.probabilities(TEXTS).tolist()
    assert (scores[-2] > scores[-1]) == bool(stems)


@pytest.mark.parametrize("metadata", [(), ("site",)])
def test_quality_model_round_trip_preserves_weights_and_metadata(
    spark, tmp_path, metadata
):
    weights = (
        np.random.default_rng(0).normal(0, 0.1, shape)
        for shape in (1, 3 * NUM_BUCKETS, (2, 3 * NUM_BUCKETS))
    )
    model = QualityClassifier(FactorisationMachine(*weights), metadata)
    docs = documents(
        spark, [(1, "some text", "a"), (2, "some text", None)], ", site string"
    )
    assert_rows_equal(
        save_and_reload(spark, model, tmp_path).score(docs), model.score(docs)
    )


def test_language_identifier_round_trip_preserves_languages_and_network(
    spark, tmp_path
):
    model = LanguageIdentifier(
        ("aa", "bb"), Tagger.untrained(257, 4, 2, np.random.default_rng(0))
    )
    loaded_model = save_and_reload(spark, model, tmp_path)
    texts = Ragged.from_strings(TEXTS)
    assert loaded_model.languages == model.languages
    assert (
        loaded_model.probabilities(texts).tolist()
        == model.probabilities(texts).tolist()
    )


def test_save_rejects_overwrite_and_load_rejects_wrong_model_type(spark, tmp_path):
    model = LanguageIdentifier((), None)
    path = str(tmp_path / "model")
    assert save_and_reload(spark, model, tmp_path) == model
    with pytest.raises(FileExistsError):
        model.save(spark, path)
    with pytest.raises(ValueError, match="not a quality model"):
        QualityClassifier.load(spark, path)
