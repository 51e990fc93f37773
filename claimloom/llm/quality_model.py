"""A factorisation machine (Rendle, 2010) that scores document quality.

The features are hashed words, text structure statistics and hashed metadata. Each feature has a linear weight and a
latent vector, and pairwise interactions are modelled as dot products of those vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from claimloom.llm.arrays import Ragged, mix, lengths_to_offsets
from claimloom.llm.model_files import load_arrays, save_arrays
from claimloom.llm.repetition import SYMBOLS
from claimloom.llm.tasks import (
    with_computed_columns,
    map_chunks,
    get_texts,
    unused_column_name,
)
from claimloom.llm.training import Adam, sample_labelled_documents, sigmoid
from claimloom.llm.words import Spans, ascii_lower, is_in, is_between, split_words

NUM_BUCKETS = 1 << 14
_NUM_STRUCTURE_FEATURES = 12
_BATCH_SIZE = 128
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix: ``numbers`` holds each row's feature indices and ``values`` the matching values."""

    numbers: Ragged
    values: np.ndarray

    def take(self, row_idx: np.ndarray) -> "Features":
        return Features(
            self.numbers.take(row_idx),
            Ragged(self.values, self.numbers.offsets).take(row_idx).values,
        )


def _count_buckets_per_text(
    doc_idx: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, bucket and count for every non-empty hash bucket of each text."""
    keys, counts = np.unique(
        doc_idx * n_buckets + (hashes & (n_buckets - 1)).view(np.int64),
        return_counts=True,
    )
    return *np.divmod(keys, n_buckets), counts


def _structure_features(texts: Ragged, words: Spans, hashes: np.ndarray) -> np.ndarray:
    """Compute ``_NUM_STRUCTURE_FEATURES`` features per text, each scaled to roughly [-1, 1]."""
    data = texts.values
    n_words = np.maximum(words.counts, 1)
    char_masks = [is_between(data, "A", "Z"), is_between(data, "0", "9")]
    char_masks += [
        is_in(data, characters) for characters in (SYMBOLS, b".,;:", b"!?", b"\n")
    ]
    ratios = [
        texts.where(mask).lengths / np.maximum(texts.lengths, 1) for mask in char_masks
    ]

    doc_idx, _, counts = _count_buckets_per_text(words.owners, hashes, 1 << 32)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, doc_idx, counts - 1)
    bigram_ends = np.flatnonzero(words.positions)
    bigram_hashes = mix(hashes[bigram_ends - 1]) + hashes[bigram_ends]
    bigram_doc_idx, _, bigram_counts = _count_buckets_per_text(
        words.owners[bigram_ends], bigram_hashes, 1 << 32
    )
    word_lengths = words.stops - words.starts
    ratios += [
        max_repeats / n_words,
        np.bincount(doc_idx, counts - 1, len(texts)) / n_words,
        np.bincount(bigram_doc_idx, bigram_counts - 1, len(texts)) / n_words,
        words.totals(word_lengths <= 3) / n_words,
    ]
    length_features = [
        np.log1p(words.counts) / 10,
        np.log1p(words.totals(word_lengths) / n_words) / 4,
    ]
    return 2 * np.column_stack([*np.sqrt(ratios), *np.minimum(length_features, 1)]) - 1


def extract_features(texts: Ragged, metadata: Ragged) -> Features:
    """Build sparse features from each text and its ``metadata`` hashes. Word features are L2-normalized per text."""
    words = split_words(ascii_lower(texts))
    hashes = words.hashes()[0]
    word_doc_idx, word_buckets, word_counts = _count_buckets_per_text(
        words.owners, hashes, NUM_BUCKETS
    )
    meta_doc_idx, meta_buckets, meta_counts = _count_buckets_per_text(
        metadata.owners, metadata.values, NUM_BUCKETS
    )
    structure_doc_idx, structure_idx = np.divmod(
        np.arange(len(texts) * _NUM_STRUCTURE_FEATURES), _NUM_STRUCTURE_FEATURES
    )
    doc_idx = np.concatenate([word_doc_idx, meta_doc_idx, structure_doc_idx])
    feature_idx = np.concatenate(
        [word_buckets, NUM_BUCKETS + meta_buckets, 2 * NUM_BUCKETS + structure_idx]
    )
    word_values = np.sqrt(word_counts / words.counts[word_doc_idx])
    values = np.concatenate(
        [
            word_values,
            meta_counts / 4,
            _structure_features(texts, words, hashes).ravel(),
        ]
    )
    sort_order = np.argsort(doc_idx, kind="stable")
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(texts)))
    return Features(
        Ragged(feature_idx[sort_order], offsets), values[sort_order].astype(np.float32)
    )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: a global ``bias``, per-feature linear ``weights`` and (rank, features) latent ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _vector_sums(self, features: Features) -> np.ndarray:
        row_idx = features.numbers.owners
        feature_idx = features.numbers.values
        n_rows = len(features.numbers)
        return np.array(
            [
                np.bincount(row_idx, factor[feature_idx] * features.values, n_rows)
                for factor in self.factors
            ]
        )

    def log_odds(self, features: Features) -> np.ndarray:
        """Compute each row's log odds in linear time: pairwise interactions total (sum^2 - sum of squares) / 2."""
        feature_idx = features.numbers.values
        squared_norms = (self.factors**2).sum(axis=0)
        unary_terms = (
            self.weights[feature_idx] * features.values
            - 0.5 * squared_norms[feature_idx] * features.values**2
        )
        squared_sums = 0.5 * (self._vector_sums(features) ** 2).sum(axis=0)
        return (
            self.bias
            + np.bincount(features.numbers.owners, unary_terms, len(features.numbers))
            + squared_sums
        )

    def gradients(self, features: Features, errors: np.ndarray) -> list[np.ndarray]:
        """Compute parameter gradients from ``errors``, the loss derivatives with respect to each row's log odds."""
        row_idx = features.numbers.owners
        feature_idx = features.numbers.values
        n_features = len(self.weights)
        weighted_errors = errors[row_idx] * features.values
        sum_terms = np.array(
            [
                np.bincount(feature_idx, weighted_errors * sums[row_idx], n_features)
                for sums in self._vector_sums(features)
            ]
        )
        self_terms = self.factors * np.bincount(
            feature_idx, weighted_errors * features.values, n_features
        )
        return [
            errors.sum(keepdims=True),
            np.bincount(feature_idx, weighted_errors, n_features),
            sum_terms - self_terms,
        ]


def _train(
    features: Features,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    rank: int,
    steps: int,
) -> FactorisationMachine:
    rng = np.random.default_rng(0)
    n_features = 2 * NUM_BUCKETS + _NUM_STRUCTURE_FEATURES
    params = [np.zeros(1), np.zeros(n_features), np.zeros((rank, n_features))]
    model = FactorisationMachine(*params)
    if len(labels):
        active_features = np.flatnonzero(np.bincount(features.numbers.values))
        model.factors[:, active_features] = rng.normal(
            0, 0.01, (rank, len(active_features))
        )
        # Word features are numerous and sparse, so they get a lower learning rate and stronger regularization.
        lr_scale = np.where(np.arange(n_features) < NUM_BUCKETS, 0.05, 1)
        optimizer = Adam(params, [0.1, 0.1 * lr_scale, 0.05 * lr_scale], steps)
        for _ in range(steps):
            batch = rng.choice(
                len(labels), _BATCH_SIZE, p=sample_weights / sample_weights.sum()
            )
            batch_features = features.take(batch)
            errors = (
                sigmoid(model.log_odds(batch_features)) - labels[batch]
            ) / _BATCH_SIZE
            bias_grad, *grads = model.gradients(batch_features, errors)
            optimizer.step(
                [
                    bias_grad,
                    *(
                        grad + _REG_PARAM / lr_scale * param
                        for grad, param in zip(grads, params[1:])
                    ),
                ]
            )
    return model


def _metadata_hashes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash the metadata columns: numeric values by their log2 bucket, and all others, including null, by value."""
    numeric_cols = {
        name
        for name in column_names
        if isinstance(docs.schema[name].dataType, NumericType)
    }
    values = [
        F.floor(F.log2(name)) if name in numeric_cols else F.col(name)
        for name in column_names
    ]
    return F.array(
        *(F.xxhash64(F.lit(name), value) for name, value in zip(column_names, values))
    ).cast("array<long>")


@dataclass(frozen=True)
class QualityClassifier:
    machine: FactorisationMachine
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        sample_size: int = 4096,
        rank: int = 8,
        steps: int = 300,
    ) -> "QualityClassifier":
        """Train on at most ``sample_size`` documents that have a row in ``labels`` (``doc_id``, ``label`` 0 or 1).

        ``metadata`` lists the columns to use as features alongside the text. Feature hashing bounds the features per
        document, and therefore the data collected to the driver. Labels other than 0 or 1, including null, are
        ignored. With no valid labels, every non-empty text scores 0.5.
        """
        docs_with_metadata = docs.select(
            "doc_id", "text", _metadata_hashes(docs, metadata).alias("metadata")
        )
        sample = sample_labelled_documents(
            docs_with_metadata, labels.where(F.col("label").isin(0, 1)), sample_size
        )

        def featurize_chunk(chunk: pa.RecordBatch) -> list:
            features = extract_features(
                get_texts(chunk), Ragged.from_lists(chunk["metadata"])
            )
            values = Ragged(features.values, features.numbers.offsets)
            return [
                chunk["doc_id"],
                chunk["label"],
                features.numbers.to_lists(),
                values.to_lists(),
            ]

        schema = "doc_id long, label int, numbers array<int>, values array<float>"
        train_data = (
            map_chunks(sample.rows, schema, featurize_chunk).toArrow().sort_by("doc_id")
        )
        feature_idx, values = (
            Ragged.from_lists(train_data[name].combine_chunks())
            for name in ("numbers", "values")
        )
        targets = train_data["label"].to_numpy()
        return cls(
            _train(
                Features(feature_idx, values.values),
                targets,
                sample.weights(targets),
                rank,
                steps,
            ),
            tuple(metadata),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        save_arrays(
            spark, path, "quality", metadata=self.metadata, **vars(self.machine)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        arrays = load_arrays(spark, path, "quality")
        metadata = tuple(arrays.pop("metadata").tolist())
        return cls(FactorisationMachine(**arrays), metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``quality``, the probability of label 1, replacing any existing column with that name.

        Each row is scored on its full text, without a shuffle. Null or empty text scores 0.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)
        metadata_col = unused_column_name(docs)

        def score_chunk(chunk: pa.RecordBatch) -> list:
            texts = get_texts(chunk)
            features = extract_features(texts, Ragged.from_lists(chunk[metadata_col]))
            return [
                sigmoid(broadcast_model.value.log_odds(features)) * (texts.lengths > 0)
            ]

        docs_with_metadata = docs.withColumn(
            metadata_col, _metadata_hashes(docs, self.metadata)
        )
        return with_computed_columns(
            docs_with_metadata,
            "quality double",
            score_chunk,
            reads=["text", metadata_col],
        ).drop(metadata_col)
