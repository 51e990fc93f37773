"""Shared classifier training utilities: holdout folds, bounded sampling of labelled documents and an optimiser."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import store
from claimloom.operators.ranking import dedupe_by_key

MAX_CLASSES = 1024
_SAMPLING_HASH_RANGE = 1 << 48


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to a string, falls in ``fold``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class LabelledSample:
    """Sampled documents with their ``label``, and the document count per label before sampling."""

    rows: DataFrame
    totals: dict

    def weights(self, labels: Sequence) -> np.ndarray:
        """Return each sampled document's weight: the number of labelled documents it represents."""
        sample_counts = Counter(labels)
        return np.array([self.totals[label] / sample_counts[label] for label in labels])


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int
) -> LabelledSample:
    """Draw a class-balanced sample of at most ``size`` documents that appear in ``labels`` (``doc_id``, ``label``).

    Sampling is based on a hash of the id, so it does not depend on partitioning or retries. Null ids and labels
    are dropped. Duplicate ids are reduced to one document, with the highest label.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = store(labelled.join(docs.select("doc_id").distinct(), "doc_id"))
    totals = dict(
        labelled.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(totals) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} classes")
    thresholds = [
        F.when(F.col("label") == label, _SAMPLING_HASH_RANGE * size / len(totals) / n)
        for label, n in totals.items()
    ]
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE)) / F.coalesce(
        *thresholds, F.lit(1)
    )
    sampled_labels = (
        labelled.where(sample_key < 1).orderBy(sample_key, "doc_id").limit(size)
    )
    sampled_docs = docs.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "_content", F.xxhash64(*docs.columns)
    )
    return LabelledSample(
        dedupe_by_key(sampled_docs, ["doc_id"], "_content").drop("_content"), totals
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015).

    Updates ``parameters`` in place, each with a learning rate that decays linearly to zero over ``steps``.
    """

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        rates: Sequence[float | np.ndarray],
        steps: int,
    ):
        self._steps, self._done = steps, 0
        self._state = [
            (param, lr, 0 * param, 0 * param)
            for param, lr in zip(parameters, rates, strict=True)
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        decay = 1 - self._done / self._steps
        self._done += 1
        for gradient, (param, lr, avg, avg_sq) in zip(
            gradients, self._state, strict=True
        ):
            avg += 0.1 * (gradient - avg)
            avg_sq += 0.01 * (gradient**2 - avg_sq)
            param -= (
                decay
                * lr
                * avg
                / (1 - 0.9**self._done)
                / (np.sqrt(avg_sq / (1 - 0.99**self._done)) + 1e-8)
            )
