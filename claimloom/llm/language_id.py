"""Language identification with a recurrent network whose per-byte predictions are mean-pooled per document.

Text is split into consecutive fixed-size windows for both training and inference. This bounds the backpropagation
depth and allows windows from documents of any length to be batched together.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from claimloom.llm.gru import Tagger
from claimloom.llm.model_files import load_arrays, save_arrays
from claimloom.llm.tasks import with_computed_columns, map_chunks, get_texts
from claimloom.llm.training import Adam, sample_labelled_documents

UNDETERMINED = "und"
WINDOW_BYTES = 48

_PAD_TOKEN = 256
_WINDOWS_PER_DOCUMENT = 16
_TRAINING_BATCH_SIZE = 128
# Small enough for the arrays of one time step to fit in the CPU cache.
_SCORING_BATCH_SIZE = 512


def _split_windows(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return one row per window, padding the last window of each text, and the number of windows per text."""
    counts = -(-texts.lengths // WINDOW_BYTES)
    windows = np.full((counts.sum(), WINDOW_BYTES), _PAD_TOKEN, np.int16)
    windows.ravel()[
        concat_ranges(lengths_to_offsets(counts)[:-1] * WINDOW_BYTES, texts.lengths)
    ] = texts.values
    return windows, counts


def _has_letter(chunk: pa.RecordBatch) -> np.ndarray:
    return (
        pc.match_substring_regex(chunk["text"], r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _sample_training_windows(chunk: pa.RecordBatch) -> list:
    """Sample up to ``_WINDOWS_PER_DOCUMENT`` evenly spaced windows from each text."""
    windows, counts = _split_windows(get_texts(chunk))
    n_sampled = np.minimum(counts, _WINDOWS_PER_DOCUMENT) * _has_letter(chunk)
    doc_idx = np.repeat(np.arange(len(chunk)), n_sampled)
    window_idx = lengths_to_offsets(counts)[doc_idx] + (
        2 * concat_ranges(0 * n_sampled, n_sampled) + 1
    ) * counts[doc_idx] // (2 * n_sampled[doc_idx])
    return [
        chunk["doc_id"],
        chunk["label"],
        Ragged(
            windows[window_idx].ravel(), lengths_to_offsets(n_sampled) * WINDOW_BYTES
        ).to_lists(),
    ]


def _train(
    windows: np.ndarray, class_ids: np.ndarray, hidden_size: int, steps: int
) -> Tagger:
    rng = np.random.default_rng(0)
    class_counts = np.bincount(class_ids)
    tagger = Tagger.untrained(_PAD_TOKEN + 1, hidden_size, len(class_counts), rng)
    optimizer = Adam(tagger.parameters, [0.08, 0.02, 0.04, 0.02], steps)
    sampling_probs = 1 / class_counts[class_ids] / len(class_counts)
    for batch in rng.choice(
        len(class_ids), (steps, _TRAINING_BATCH_SIZE), p=sampling_probs
    ):
        tokens = windows[batch].T
        mask = tokens != _PAD_TOKEN
        optimizer.step(tagger.gradients(tokens, class_ids[batch], mask / mask.sum()))
    return tagger


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    tagger: Tagger | None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_size: int = 4096,
        hidden_size: int = 8,
        steps: int = 300,
    ) -> "LanguageIdentifier":
        """Train a model to predict ``lang`` on at most ``sample_size`` documents, weighting languages equally.

        Rows with no id, no language or no letters are ignored. Without training data, the model always predicts ``und``.
        """
        labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
        sample = sample_labelled_documents(
            docs.select("doc_id", "text"), labels, sample_size
        )
        schema = "doc_id long, label string, windows array<short>"
        train_data = (
            map_chunks(sample.rows, schema, _sample_training_windows)
            .toArrow()
            .sort_by("doc_id")
        )
        windows = Ragged.from_lists(train_data["windows"].combine_chunks())
        if not len(windows.values):
            return cls((), None)
        window_labels = np.repeat(
            train_data["label"].to_numpy(), windows.lengths // WINDOW_BYTES
        )
        languages, class_ids = np.unique(window_labels, return_inverse=True)
        return cls(
            tuple(languages),
            _train(
                windows.values.reshape(-1, WINDOW_BYTES), class_ids, hidden_size, steps
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        save_arrays(
            spark,
            path,
            "language",
            languages=self.languages,
            **(vars(self.tagger) if self.tagger else {})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        arrays = load_arrays(spark, path, "language")
        languages = tuple(arrays.pop("languages").tolist())
        return cls(languages, Tagger(**arrays) if languages else None)

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return a (texts, languages) matrix of probabilities, averaged over the bytes of each text."""
        windows, counts = _split_windows(texts)
        doc_idx = np.repeat(np.arange(len(texts)), counts)
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            tokens = windows[batch].T
            byte_probs = (
                self.tagger.probabilities(tokens) * (tokens != _PAD_TOKEN)[:, None]
            )
            np.add.at(prob_sums, doc_idx[batch], byte_probs.sum(axis=0).T)
        return np.minimum(prob_sums / np.maximum(texts.lengths, 1)[:, None], 1)

    def _predict(self, chunk: pa.RecordBatch) -> list:
        if not self.languages:
            return [[UNDETERMINED] * len(chunk), np.zeros(len(chunk))]
        probs = self.probabilities(get_texts(chunk))
        has_letter = _has_letter(chunk)
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return [
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        ]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``lang_score``, replacing any existing columns with those names.

        Each row is classified on its full text, without a shuffle. Ties go to the language that sorts first. Text
        that is null or has no letters gets ``und`` with score 0.
        """
        return with_computed_columns(
            docs, "lang_pred string, lang_score double", self._predict
        )
