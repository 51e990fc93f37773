"""A word n-gram language model with Katz backoff (Katz, 1987), stored in sharded tables that scale with the corpus.

    P(w | h) = d(c) * c / total(h)              if the n-gram h w was seen c > 0 times
             = backoff(h) * P(w | h without its first word)       otherwise

``d`` is the Good-Turing discount, and ``backoff(h)`` normalizes the probabilities given ``h`` to sum to exactly one.
The probability mass discounted from unigrams is assigned to the unknown word.

There is one table per n-gram length, sharded by a hash of the whole n-gram. Text is scored in blocks, following Brants
et al. (2007): each block looks up its distinct n-grams once, then evaluates the formula for every token from the
responses. As a result, frequent words never become hot keys, and no n-gram table is ever broadcast.

Words are ASCII-lowercased. Both words and n-grams are identified by 64-bit hashes.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from claimloom.llm.records import KeyIndex, pack, row_hashes, unpack
from claimloom.llm.tasks import (
    arrow_schema,
    to_record_batch,
    map_chunks,
    store,
    get_texts,
)
from claimloom.llm.words import ascii_lower, split_words
from claimloom.operators.frames import union_by_name
from claimloom.sources.files import Location

BLOCK_BYTES = 6 << 20

_START, _END, _FIRST_WORD = range(3)
# Maximum number of frequent words that get short codes, via a 12 MB broadcast. This is only a space optimization.
_SHORT_CODES = 1 << 20

_CELLS = "shard int, size long, cell binary"
_QUESTIONS = f"block long, length int, {_CELLS}"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def good_turing_discounts(
    count_of_counts: Mapping[int, int], max_discounted: int
) -> np.ndarray:
    """Compute the Katz discount for each count up to ``max_discounted + 1`` from the number of n-grams per count.

    A discount defaults to 1 if sparse counts leave it undefined or outside (0, 1].
    """
    discounts = np.ones(max_discounted + 2)
    correction = (
        (max_discounted + 1)
        * count_of_counts.get(max_discounted + 1, 0)
        / count_of_counts[1]
        if count_of_counts.get(1)
        else 1
    )
    for count in range(1, max_discounted + 1):
        if correction < 1 and count_of_counts.get(count):
            ratio = (
                (count + 1)
                * count_of_counts.get(count + 1, 0)
                / (count * count_of_counts[count])
            )
            if correction < ratio <= 1:
                discounts[count] = (ratio - correction) / (1 - correction)
    return discounts


def _compute_backoff_weights(
    total: np.ndarray, leftover: np.ndarray, lower_order_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total count and backoff weight of each context.

    ``leftover`` is the count removed by discounting, and ``lower_order_mass`` is the lower-order probability of the
    words seen after the context. If nothing was discounted, a pseudocount is added so that no word has probability 0.
    """
    total = total + (leftover == 0)
    leftover = leftover + (leftover == 0)
    return total, leftover / total / (1 - lower_order_mass)


@dataclass(frozen=True)
class _BackoffParams:
    """Parameters held outside the tables: discounts by n-gram length, and the empty context's total and backoff."""

    order: int
    discounts: dict[int, np.ndarray]
    total: int
    unknown: float

    def value_columns(self, length: int) -> int:
        """Return the number of value columns: the count, plus context total and backoff below the highest order."""
        return 1 if length == self.order else 3

    def keys(self, ngrams: np.ndarray, length: int) -> KeyIndex:
        """Build the lookup keys of the given length: the suffixes of ``ngrams``, followed by their contexts."""
        suffixes = ngrams[:, -length:]
        return KeyIndex(
            suffixes
            if length == self.order
            else np.concatenate([suffixes, ngrams[:, -length - 1 : -1]])
        )

    def discounted(self, counts: np.ndarray, length: int) -> np.ndarray:
        return counts * self.discounts[length].take(counts, mode="clip")

    def evaluate(
        self, ngrams: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the conditional probability and unigram count of the last word of each n-gram."""
        responses = responses.sort_by("shard")
        n_ngrams = len(ngrams)
        counts = {}
        totals = {0: self.total}
        backoffs = {0: self.unknown}
        for length in range(1, self.order + 1):
            cells = responses["cell"].filter(responses["length"].to_numpy() == length)
            values = unpack(cells, self.value_columns(length)).T
            key_ids = self.keys(ngrams, length).numbers
            counts[length] = values[0][key_ids[:n_ngrams]]
            if length < self.order:
                totals[length] = np.maximum(values[1], 1)[key_ids[n_ngrams:]]
                backoffs[length] = np.where(
                    values[1] > 0, values[2].view(np.float64), 1
                )[key_ids[n_ngrams:]]

        def compute_probs(length: int) -> np.ndarray | float:
            if not length:
                return 1.0
            seen_probs = self.discounted(counts[length], length) / totals[length - 1]
            return np.where(
                counts[length] > 0,
                seen_probs,
                backoffs[length - 1] * compute_probs(length - 1),
            )

        return compute_probs(self.order), counts[1]


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``queries`` found in ``sorted_values``, and the positions where they were found."""
    positions = np.searchsorted(sorted_values, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == queries[in_bounds]]
    return matched, positions[matched]


def _distinct_words(texts: Ragged) -> tuple[np.ndarray, Ragged]:
    """Dictionary-encode the words, returning the distinct word hashes and each text's indices into them."""
    words = split_words(ascii_lower(texts))
    encoded = pa.array((words.quick_hashes() >> 1).view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), Ragged(
        encoded.indices.to_numpy(), words.offsets
    )


class _WordEncoder:
    """Encodes the most frequent words by frequency rank and all other words by hash."""

    def __init__(self, hashes_by_rank: np.ndarray):
        self._ranks = np.argsort(hashes_by_rank).astype(np.int32)
        self._hashes = hashes_by_rank[self._ranks]

    @property
    def by_rank(self) -> np.ndarray:
        return self._hashes[np.argsort(self._ranks)]

    def tokens(self, texts: Ragged) -> Ragged:
        hashes, word_ids = _distinct_words(texts)
        codes = hashes.copy()
        sort_order = np.argsort(hashes)
        matched, positions = _search_sorted(self._hashes, hashes[sort_order])
        codes[sort_order[matched]] = _FIRST_WORD + self._ranks[positions]
        return Ragged(codes[word_ids.values], word_ids.offsets).closed_by(_END)


def _ngrams(tokens: Ragged, length: int) -> np.ndarray:
    """Return the n-gram ending at each token, left-padding each text with start tokens."""
    ngrams = np.empty((len(tokens.values), length), np.int64)
    for lag in range(length):
        ngrams[:, -1 - lag] = np.roll(tokens.values, lag)
        ngrams[
            concat_ranges(tokens.offsets[:-1], np.minimum(tokens.lengths, lag)),
            -1 - lag,
        ] = _START
    return ngrams


def _count_words(docs: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> list:
        hashes, word_ids = _distinct_words(get_texts(chunk))
        return [hashes, np.bincount(word_ids.values)]

    partial_counts = map_chunks(docs, "word long, count long", count_chunk, BLOCK_BYTES)
    return store(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def _most_frequent_words(word_counts: DataFrame) -> np.ndarray:
    """Return at most ``_SHORT_CODES`` word hashes by descending count.

    The frequency threshold is computed first, so that only these words are collected to the driver.
    """
    bucket = F.floor(F.log2("count"))
    histogram = dict(word_counts.groupBy(bucket).count().collect())
    min_bucket = next(
        cutoff
        for cutoff in range(65)
        if sum(n for b, n in histogram.items() if b >= cutoff) <= _SHORT_CODES
    )
    top_words = word_counts.where(bucket >= min_bucket).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _apply_per_shard(
    cells: DataFrame, keys: list[str], columns: str, func: Callable[[pa.Table], list]
) -> DataFrame:
    schema = arrow_schema(columns)
    return store(
        cells.groupBy(keys).applyInArrow(
            lambda shard: pa.table(to_record_batch(func(shard), schema)), columns
        )
    )


def _count_ngrams(
    docs: DataFrame, encoder: Broadcast, order: int, shards: int, max_discounted: int
) -> DataFrame:
    """Count n-grams per length and shard. The ``kinds`` column holds the number of n-grams with each low count."""

    def count_chunk(chunk: pa.RecordBatch) -> list:
        tokens = encoder.value.tokens(get_texts(chunk))
        parts = []
        for length in range(1, order + 1):
            keys = KeyIndex(_ngrams(tokens, length))
            parts.append(
                _prepend_label_columns(
                    [length], keys.deal(shards, np.bincount(keys.numbers))
                )
            )
        return _concat_parts(parts)

    def merge_counts(shard: pa.Table) -> list:
        length = shard["length"][0].as_py()
        records = unpack(shard["cell"], length + 1)
        keys = KeyIndex(records[:, :-1])
        counts = keys.sums(records[:, -1])
        return [
            [length],
            *keys.deal(shards, counts),
            [np.bincount(counts[counts <= max_discounted + 1])],
        ]

    partial_counts = map_chunks(docs, f"length int, {_CELLS}", count_chunk, BLOCK_BYTES)
    return _apply_per_shard(
        partial_counts,
        ["length", "shard"],
        f"length int, {_CELLS}, kinds array<long>",
        merge_counts,
    )


def _prepend_label_columns(labels: list[int], columns: list) -> list:
    """Prepend one constant column per label to ``columns``."""
    return [*(np.full(len(columns[0]), label) for label in labels), *columns]


def _concat_parts(parts: list[list]) -> list:
    """Concatenate ``parts`` vertically, where each part is a list of columns."""
    return [
        pa.concat_arrays([pa.array(array) for array in arrays])
        for arrays in zip(*parts)
    ]


@dataclass(frozen=True)
class _Tables:
    """Sharded n-gram tables, keyed by n-gram length, with batched request/response lookups."""

    formula: _BackoffParams
    shards: int
    by_length: dict[int, DataFrame]

    def consult(
        self,
        blocks: DataFrame,
        get_ngrams: Callable[[pa.Table], np.ndarray],
        columns: str,
        finalize: Callable[[pa.Table, np.ndarray, np.ndarray], list],
    ) -> DataFrame:
        """Look up and evaluate the n-grams in each row of ``blocks``, which must be materialized.

        ``finalize`` receives the row with its probabilities and unigram counts, and returns the output columns.
        """
        params = self.formula
        shards = self.shards
        schema = arrow_schema(columns)

        def build_requests(block: pa.RecordBatch) -> list:
            ngrams = get_ngrams(block)
            block_id = block["block"][0].as_py()
            lengths = range(1, params.order + 1)
            return _concat_parts(
                [
                    _prepend_label_columns(
                        [block_id, n], params.keys(ngrams, n).deal(shards)
                    )
                    for n in lengths
                ]
            )

        def evaluate_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    finalize(
                        block, *params.evaluate(get_ngrams(block), block_responses)
                    ),
                    schema,
                )
            )

        requests = map_chunks(
            blocks, _QUESTIONS, build_requests, chunk_bytes=1, column="cell"
        )
        responses = store(
            self._answer(requests, blocks.agg(F.sum("size")).first()[0] or 0)
        )
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(evaluate_block, columns)
        )

    def _answer(self, requests: DataFrame, n_ngrams: int) -> DataFrame:
        """Resolve lookup requests. Each task loads one table shard at a time and streams its requests against it."""
        params = self.formula
        schema = arrow_schema(_QUESTIONS)

        def lookup_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_key = None
            for batch in batches:
                run_starts = run_start_mask(
                    *(
                        np.asarray(batch[name])
                        for name in ("length", "shard", "is_question")
                    )
                )
                for start, stop in pairwise([*np.flatnonzero(run_starts), len(batch)]):
                    rows = batch[start:stop]
                    length = batch["length"][start].as_py()
                    shard_key = (length, rows["shard"][0].as_py())
                    width = params.value_columns(length)
                    if not rows["is_question"][0].as_py():
                        table = unpack(rows["cell"][:1], length + width)
                        loaded_key = shard_key
                        hashes = row_hashes(table[:, :length])
                        continue
                    lookup_keys = unpack(rows["cell"], length)
                    values = np.zeros((len(lookup_keys), width), np.int64)
                    if loaded_key == shard_key:
                        matched, positions = _search_sorted(
                            hashes, row_hashes(lookup_keys)
                        )
                        values[matched] = table[positions, length:]
                    cells = pack(values, lengths_to_offsets(rows["size"].to_numpy()))
                    yield to_record_batch(
                        [
                            rows["block"],
                            rows["length"],
                            rows["shard"],
                            rows["size"],
                            cells,
                        ],
                        schema,
                    )

        # When the input is much larger than the training corpus, replicate each shard proportionally to spread the load.
        n_replicas = max(round(n_ngrams / max(params.total, BLOCK_BYTES)), 1)
        tables = union_by_name(self.by_length.values()).select(
            "length", "shard", "cell"
        )
        combined = union_by_name(
            [
                tables.withColumn(
                    "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
                ),
                requests.withColumn("copy", F.pmod(F.hash("block"), F.lit(n_replicas))),
            ]
        ).withColumn("is_question", F.col("block").isNotNull())
        sorted_df = combined.repartition(
            "length", "shard", "copy"
        ).sortWithinPartitions("length", "shard", "is_question")
        return sorted_df.mapInArrow(lookup_partition, _QUESTIONS)

    def extended(self, counts: DataFrame) -> "_Tables":
        """Return the tables extended by one order.

        The new order's ``counts`` supply the context totals and backoff weights of the current highest-order table.
        """
        params = self.formula
        shards = self.shards
        length = self.formula.order

        # Cells only hold integers, so probability sums and backoff weights are bit-cast from float64 to int64.
        def sum_by_context(
            shard: pa.Table, lower_order_probs: np.ndarray, _: np.ndarray
        ) -> list:
            records = unpack(shard["cell"], length + 2)
            contexts = KeyIndex(records[:, :length])
            ngram_counts = records[:, -1]
            sums = map(
                contexts.sums,
                [
                    ngram_counts,
                    ngram_counts - params.discounted(ngram_counts, length + 1),
                    lower_order_probs,
                ],
            )
            return contexts.deal(shards, *(column.view(np.int64) for column in sums))

        def add_backoff_weights(shard: pa.Table) -> list:
            is_table = np.asarray(shard["length"].is_valid())
            table = unpack(shard["cell"].filter(is_table), length + 1)
            sums = unpack(shard["cell"].filter(~is_table), length + 3)
            keys = KeyIndex(np.concatenate([table[:, :length], sums[:, :length]]))
            ngram_counts = keys.sums(np.pad(table[:, -1], (0, len(sums))))
            total, leftover, lower_order_mass = np.pad(
                sums[:, length:].T, [(0, 0), (len(table), 0)]
            )
            total, backoff = _compute_backoff_weights(
                keys.sums(total),
                *(keys.sums(x.view(np.float64)) for x in (leftover, lower_order_mass)),
            )
            return [
                [length],
                *keys.deal(shards, ngram_counts, total, backoff.view(np.int64)),
            ]

        blocks = counts.select(
            F.col("shard").cast("long").alias("block"), "size", "cell"
        )
        partial_sums = self.consult(
            blocks,
            lambda shard: unpack(shard["cell"], length + 2)[:, 1:-1],
            _CELLS,
            sum_by_context,
        )
        combined = union_by_name([self.by_length[length], partial_sums])
        new_tables = {
            length: _apply_per_shard(
                combined, ["shard"], f"length int, {_CELLS}", add_backoff_weights
            ),
            length + 1: counts,
        }
        return _Tables(
            replace(params, order=length + 1), shards, self.by_length | new_tables
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff language model.

    ``train_tokens`` counts the training words plus one end token per text; ``vocabulary`` counts the distinct tokens.
    """

    train_tokens: int
    vocabulary: int
    _coder: Broadcast
    _tables: _Tables

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        max_discounted: int = 5,
        shard_tokens: int = 1 << 20,
    ) -> "KatzModel":
        """Fit the model by counting all n-grams of up to ``order`` words, without pruning.

        Tables have one shard per ``shard_tokens`` tokens and are materialized in shared storage. Null text is treated
        as empty, and duplicate rows are all counted. A model fitted on no documents gives every token probability 1.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        docs = docs.select("text")
        word_counts = _count_words(docs)
        n_documents = docs.count()
        n_words, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
        n_tokens = (n_words or 0) + n_documents
        encoder = docs.sparkSession.sparkContext.broadcast(
            _WordEncoder(_most_frequent_words(word_counts))
        )
        shards = max(ceil(n_tokens / shard_tokens), 1)
        counts = _count_ngrams(docs, encoder, order, shards, max_discounted)

        count_of_counts = {length: {} for length in range(1, order + 1)}
        histogram = (
            counts.select("length", F.posexplode("kinds"))
            .groupBy("length", "pos")
            .sum("col")
        )
        for length, count, n in histogram.collect():
            count_of_counts[length][count] = n
        discounts = {
            length: good_turing_discounts(count_of_counts[length], max_discounted)
            for length in count_of_counts
        }
        leftover = sum(
            n * count * (1 - discounts[1][count])
            for count, n in count_of_counts[1].items()
        )
        params = _BackoffParams(
            1, discounts, *_compute_backoff_weights(n_tokens, leftover, 0)
        )
        tables = _Tables(params, shards, {1: counts.where(F.col("length") == 1)})
        for length in range(2, order + 1):
            tables = tables.extended(counts.where(F.col("length") == length))
        return cls(n_tokens, n_distinct + (n_documents > 0), encoder, tables)

    def save(self, folder: str) -> None:
        """Save the model to a new folder so that it can be reused after the Spark application ends."""
        tables = union_by_name(self._tables.by_length.values())
        params = self._tables.formula
        spark = tables.sparkSession
        tables.select("length", "shard", "cell").write.partitionBy("length").parquet(
            f"{folder}/ngrams"
        )
        Location(spark, f"{folder}/common_words").create(
            self._coder.value.by_rank.astype("<i8").tobytes()
        )
        metadata = {
            "train_tokens": self.train_tokens,
            "vocabulary": self.vocabulary,
            "shards": self._tables.shards,
            "discounts": [
                discounts.tolist() for discounts in params.discounts.values()
            ],
            "total": int(params.total),
            "unknown": params.unknown,
        }
        Location(spark, f"{folder}/model.json").create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(Location(spark, f"{folder}/model.json").read_text())
        discounts = dict(enumerate(map(np.array, metadata["discounts"]), start=1))
        params = _BackoffParams(
            len(discounts), discounts, metadata["total"], metadata["unknown"]
        )
        cells = spark.read.schema("length int, shard int, cell binary").parquet(
            f"{folder}/ngrams"
        )
        tables = _Tables(
            params,
            metadata["shards"],
            {n: cells.where(F.col("length") == n) for n in discounts},
        )
        encoder = _WordEncoder(
            np.frombuffer(Location(spark, f"{folder}/common_words").read(), "<i8")
        )
        return cls(
            metadata["train_tokens"],
            metadata["vocabulary"],
            spark.sparkContext.broadcast(encoder),
            tables,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, even if its id is null or duplicated. Only ``doc_id`` and ``text`` are read.

        - ``n_tokens``: word count plus one end token, so 1 for null or empty text;
        - ``n_known``: number of those tokens seen in training;
        - ``score``: log10 probability of the whole text;
        - ``base_score``: baseline log10 probability under a unigram model with add-one smoothing.
        """
        encoder = self._coder
        order = self._tables.formula.order
        add_one_total = self.train_tokens + self.vocabulary + 1

        def make_block(chunk: pa.RecordBatch) -> list:
            tokens = encoder.value.tokens(get_texts(chunk))
            return [
                [chunk["doc_id"].to_pylist()],
                [tokens.lengths],
                [len(tokens.values)],
                pack(tokens.values[:, None]),
            ]

        def unpack_tokens(block: pa.Table) -> Ragged:
            return Ragged(
                unpack(block["cell"], 1).ravel(),
                lengths_to_offsets(block["lengths"][0].values.to_numpy()),
            )

        def sum_by_document(
            block: pa.Table, probabilities: np.ndarray, counts: np.ndarray
        ) -> list:
            lengths = block["lengths"][0].values.to_numpy()
            per_token = [
                np.sign(counts),
                np.log10((counts + 1) / add_one_total),
                np.log10(probabilities),
            ]
            sums = [
                np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
                for values in per_token
            ]
            return [block["doc_ids"][0].values, lengths, *sums]

        block_schema = (
            "doc_ids array<long>, lengths array<long>, size long, cell binary"
        )
        blocks = map_chunks(
            docs.select("doc_id", "text"), block_schema, make_block, BLOCK_BYTES
        )
        blocks = store(blocks.withColumn("block", F.monotonically_increasing_id()))
        return self._tables.consult(
            blocks,
            lambda block: _ngrams(unpack_tokens(block), order),
            _SCORES,
            sum_by_document,
        )
