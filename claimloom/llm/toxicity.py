"""Toxicity scoring for deobfuscated text.

Abuse is usually a few words in otherwise ordinary text, so the model is a noisy-OR: each occurrence of a learned
word stem independently makes a document toxic with some probability, and the document is clean only if none does.
Stems cover inflected forms in any language. Everything is learned from labels; there is no built-in word list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.arrays import Ragged, lengths_to_offsets
from claimloom.llm.deobfuscation import Deobfuscator
from claimloom.llm.model_files import load_arrays, save_arrays
from claimloom.llm.tasks import (
    with_computed_columns,
    map_chunks,
    store,
    unused_column_name,
)
from claimloom.llm.training import LabelledSample, sample_labelled_documents
from claimloom.llm.words import split_words

# A stem is a word prefix. Words get a trailing space, so a stem that ends in a space matches a whole word.
_STEM_LENGTHS = range(3, 11)
# Longer texts have more spurious matches, so their occurrences are down-weighted by the square root of the length.
_FULL_WEIGHT_WORDS = 100
# A candidate stem's minimum number of toxic documents, and its minimum lift in toxic over clean documents.
_MIN_DOCUMENTS, _MIN_LIFT = 2, 3
# Pseudo-count of non-toxic occurrences per stem, which favours a few common stems over many rare ones.
_PRIOR_OCCURRENCES = 0.5
# Early stopping keeps the weight spread across related stems, which generalises better from few examples.
_ITERATIONS = 30
_MIN_RATE = 0.001


def _stem_weights(
    texts: pa.Array, stems: pa.Array | None = None
) -> tuple[pa.Array, Ragged, np.ndarray]:
    """Return the stem vocabulary (``stems``, or all stems found), each text's stem indices, and their weights."""
    words = split_words(Ragged.from_strings(texts))
    vocab, word_ids = words.distinct()
    padded = pc.binary_join_element_wise(vocab.cast(pa.string()), "", " ")
    prefixes = pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS]
    )
    stems = prefixes.unique() if stems is None else stems
    lookup = (
        pc.index_in(prefixes, stems)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS), -1)
        .T
    )
    has_stem = (lookup >= 0) & (
        pc.utf8_length(padded).to_numpy()[:, None] >= _STEM_LENGTHS
    )
    matches = (
        Ragged(lookup[has_stem], lengths_to_offsets(has_stem.sum(axis=1)))
        .take(word_ids)
        .merged(words.offsets)
    )
    packed_keys, counts = np.unique(
        matches.owners << 32 | matches.values, return_counts=True
    )
    doc_indices, stem_ids = np.divmod(packed_keys, 1 << 32)
    weights = counts * np.sqrt(
        _FULL_WEIGHT_WORDS / np.maximum(words.counts[doc_indices], _FULL_WEIGHT_WORDS)
    )
    return (
        stems,
        Ragged(
            stem_ids, lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        ),
        weights,
    )


def _select_candidate_stems(examples: DataFrame, max_stems: int) -> pa.Array:
    def count_documents(chunk: pa.RecordBatch) -> list:
        stems, stem_ids, _ = _stem_weights(chunk["text"])
        is_toxic = chunk["label"].to_numpy()[stem_ids.owners] == 1
        return [
            stems,
            *(
                np.bincount(stem_ids.values[mask], minlength=len(stems))
                for mask in (is_toxic, ~is_toxic)
            ),
        ]

    class_sizes = dict(examples.groupBy("label").count().collect())
    counts = (
        map_chunks(examples, "stem string, toxic long, clean long", count_documents)
        .groupBy("stem")
        .sum()
    )
    toxic = F.col("sum(toxic)")
    clean = F.col("sum(clean)")
    candidates = counts.where(
        (toxic >= _MIN_DOCUMENTS)
        & (toxic * class_sizes.get(0, 0) >= _MIN_LIFT * clean * class_sizes.get(1, 0))
    )
    top_stems = candidates.orderBy(
        F.desc(toxic * toxic / (toxic + clean)), "stem"
    ).limit(max_stems)
    return pa.array([row.stem for row in top_stems.collect()], pa.string())


def _fit_rates(
    examples: DataFrame, stems: pa.Array, sample: LabelledSample
) -> tuple[np.ndarray, float]:
    """Fit the per-stem rates and the base rate of the noisy-OR model by expectation-maximisation."""

    def extract_features(chunk: pa.RecordBatch) -> list:
        _, stem_ids, weights = _stem_weights(chunk["text"], stems)
        return [
            chunk["doc_id"],
            chunk["label"],
            stem_ids.to_lists(),
            Ragged(weights, stem_ids.offsets).to_lists(),
        ]

    schema = "doc_id long, label int, stems array<int>, weights array<double>"
    features = (
        map_chunks(examples, schema, extract_features).toArrow().sort_by("doc_id")
    )
    stem_ids, weights = (
        Ragged.from_lists(features[name].combine_chunks())
        for name in ("stems", "weights")
    )
    is_toxic = features["label"].to_numpy() == 1
    if not is_toxic.any():
        return np.zeros(len(stems)), 0.0
    sample_weights = sample.weights(features["label"].to_pylist())
    sample_weights /= sample_weights[is_toxic].max()
    exposure = np.bincount(
        stem_ids.values, weights.values * sample_weights[stem_ids.owners], len(stems)
    )

    stem_ids, weights = (
        stem_ids.take(np.flatnonzero(is_toxic)),
        weights.take(np.flatnonzero(is_toxic)).values,
    )
    doc_indices = stem_ids.owners
    rates = np.full(len(stems), 0.01)
    base_rate = 0.01
    for _ in range(_ITERATIONS):
        inv_probs = -1 / np.expm1(
            -base_rate
            - np.bincount(doc_indices, rates[stem_ids.values] * weights, len(stem_ids))
        )
        rates *= np.bincount(
            stem_ids.values, weights * inv_probs[doc_indices], len(stems)
        ) / (exposure + _PRIOR_OCCURRENCES)
        base_rate *= inv_probs.sum() / (sample_weights.sum() + _PRIOR_OCCURRENCES)
    return rates, base_rate


@dataclass(frozen=True)
class ToxicityClassifier:
    deobfuscator: Deobfuscator
    stems: pa.Array
    rates: np.ndarray
    base_rate: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_size: int = 12_000,
        max_stems: int = 2048,
    ) -> "ToxicityClassifier":
        """Fit the deobfuscator on all ``docs`` and the classifier on at most ``sample_size`` labelled documents.

        ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean); other values, including null, are ignored.
        At most ``max_stems`` weights are collected per sampled document. With no toxic examples, all scores are 0.
        """
        deobfuscator = Deobfuscator.fit(docs)
        sample = sample_labelled_documents(
            docs.select("doc_id", "text"),
            labels.where(F.col("label").isin(0, 1)),
            sample_size,
        )
        examples = store(
            deobfuscator.restore(sample.rows).select(
                "doc_id", "label", F.col("restored").alias("text")
            )
        )
        stems = _select_candidate_stems(examples, max_stems)
        rates, base_rate = _fit_rates(examples, stems, sample)
        return cls(
            deobfuscator,
            stems.filter(rates >= _MIN_RATE),
            rates[rates >= _MIN_RATE],
            base_rate,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, including its deobfuscator, to a new file."""
        params = {
            "stems": np.array(self.stems.to_pylist(), str),
            "rates": self.rates,
            "base_rate": self.base_rate,
        }
        save_arrays(spark, path, "toxicity", costs=self.deobfuscator.costs, **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityClassifier":
        arrays = load_arrays(spark, path, "toxicity")
        stems = pa.array(arrays["stems"].tolist(), pa.string())
        return cls(
            Deobfuscator(arrays["costs"]),
            stems,
            arrays["rates"],
            float(arrays["base_rate"]),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        _, stem_ids, weights = _stem_weights(
            self.deobfuscator.restore_texts(texts), self.stems
        )
        evidence = np.bincount(
            stem_ids.owners, self.rates[stem_ids.values] * weights, len(texts)
        )
        return 1 - np.exp(-self.base_rate - evidence)

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add or replace ``output_col`` with the probability that each text is toxic.

        Each row is scored on its full text, without a shuffle. A null or empty text gets the minimum score, the
        same as any text that contains no learned stem.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            f"{output_col} double",
            lambda chunk: [model.value.probabilities(chunk["text"])],
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input columns."""
        score_col = unused_column_name(docs)
        return (
            self.score(docs, score_col)
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )
