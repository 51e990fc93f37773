"""Substring deduplication: remove passages that appear in an earlier document, using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every residue. For any two
occurrences of a window, some offset smaller than the period therefore puts both on a cover position. Only short
*anchors* at those positions need to be hashed: 3 of every 7 positions for 13-word windows.

1. Group anchors by hash. Most text has no shared anchor and needs no further search.
2. Expand each shared anchor to the windows that contain it. Group these by a 96-bit hash, and mark all
   occurrences except those with the smallest ``doc_id``.
3. Join the marks back to their documents.

Document pairs are never generated. Duplicates within a chunk are resolved map-side, and each chunk emits a hash
only once, so a passage found in every document costs one row per 2 MB of text. Hashes are emitted in text order
so that the document key columns compress well in the shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.arrays import (
    Ragged,
    range_coverage_mask,
    mix,
    concat_ranges,
    run_start_mask,
)
from claimloom.llm.tasks import (
    BatchFunction,
    with_computed_columns,
    map_chunks,
    store,
    get_texts,
    unused_column_name,
)
from claimloom.llm.words import Spans, split_words
from claimloom.operators.skew import is_small
from claimloom.session import get_shuffle_partitions

# Brute-force search for a minimum cover is fast up to this period, where 6 of 31 positions suffice.
_MAX_PERIOD = 31
# A mark packs a run of word positions into one integer: the start in these low bits, the length above them.
# Length zero denotes a single pending position, to be resolved after the shuffle.
_POSITION_BITS = 32
# Anchors only select candidates, so a hash collision costs a few extra windows and never changes the result.
# These bits distinguish anchors within a shuffle partition: with 4 million anchors, about 1 in 1,000 collides.
_ANCHOR_BITS = 32


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum set of residues whose pairwise differences include every residue modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(
        mix(np.arange(1, length + 1, dtype=np.uint64)) | 1
    ):
        hashes += word_hashes[offset:][starts] * multiplier
    return hashes.view(np.int64)


def _leading_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return hashes & (-1 << (64 - num_bits))


def _sequence_start_mask(words: Spans, length: int) -> np.ndarray:
    """Return a mask of the words that start a sequence of ``length`` words within their text."""
    return words.positions + length <= words.counts[words.owners]


def _encode_marks(
    words: Spans, pending: np.ndarray, resolved: np.ndarray, gap: int = 1
) -> tuple[np.ndarray, ...]:
    """Encode ``pending`` words, then runs of ``resolved`` words. Return the marks and their start word indices."""
    resolved = np.sort(resolved)
    is_run_start = run_start_mask(words.owners[resolved]) | (
        np.diff(resolved, prepend=0) > gap
    )
    first_indices = resolved[is_run_start]
    last_indices = resolved[np.roll(is_run_start, -1)]
    run_marks = (last_indices - first_indices + 1) << _POSITION_BITS | words.positions[
        first_indices
    ]
    return np.append(words.positions[pending], run_marks), np.append(
        pending, first_indices
    )


def _decode_marks(words: Spans, mark_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and length of each mark."""
    marks = Ragged.from_lists(mark_lists)
    lengths, positions = np.divmod(marks.values, 1 << _POSITION_BITS)
    return words.offsets[marks.owners] + positions, np.maximum(lengths, 1)


def _is_settled() -> Column:
    return F.col("mark") >= 1 << _POSITION_BITS


@dataclass(frozen=True)
class _PassageSearch:
    """Per-chunk implementation of the three steps: anchor hashing, window hashing and passage removal."""

    window: int
    period: int
    cover: tuple[int, ...]
    single_spaced: bool
    anchor_bits: int
    row_key: tuple[str, ...]

    def anchors(self, chunk: pa.RecordBatch) -> list:
        words = split_words(get_texts(chunk))
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), self.cover)[
            words.positions % self.period
        ]
        starts = np.flatnonzero(
            in_cover
            & _sequence_start_mask(words, anchor_length)
            & (words.counts >= self.window)[words.owners]
        )
        hashes = _leading_bits(
            _sequence_hashes(words.hashes()[0], starts, anchor_length), self.anchor_bits
        )
        order = np.argsort(hashes)
        is_first = run_start_mask(hashes[order])
        emitted = np.sort(order[is_first])
        duplicates = order[~(is_first & np.roll(is_first, -1))]
        marks, mark_starts = _encode_marks(
            words, starts[emitted], starts[duplicates], gap=self.period
        )
        return self._rows(chunk, words.owners[mark_starts], marks, hashes[emitted])

    def windows(self, chunk: pa.RecordBatch) -> list:
        chunk = chunk.drop_null()
        words = split_words(get_texts(chunk))
        anchor_starts, lengths = _decode_marks(words, chunk["marks"])
        min_starts = anchor_starts - np.minimum(
            words.positions[anchor_starts], self.period - 1
        )
        starts = np.flatnonzero(
            range_coverage_mask(min_starts, anchor_starts + lengths, len(words))
            & _sequence_start_mask(words, self.window)
        )
        hashes, checksums = (
            _sequence_hashes(word_hashes, starts, self.window)
            for word_hashes in words.hashes()
        )
        doc_ids = chunk["doc_id"].to_numpy()[words.owners[starts]]
        order = np.lexsort((doc_ids, hashes))
        checksums = _leading_bits(checksums, 32)
        doc_ids = doc_ids[order]
        is_first = run_start_mask(hashes[order], checksums[order])
        in_later_doc = doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1]
        # Emit only a window's first occurrence within a document. The removal step finds the others.
        emitted = np.sort(
            order[
                ~in_later_doc & (is_first | run_start_mask(words.owners[starts[order]]))
            ]
        )
        marks, mark_starts = _encode_marks(
            words, starts[emitted], starts[order[in_later_doc]]
        )
        checksums = np.pad(checksums[emitted], (0, len(marks) - len(emitted)))
        return self._rows(
            chunk, words.owners[mark_starts], marks, hashes[emitted], checksums
        )

    def _rows(
        self,
        chunk: pa.RecordBatch,
        row_indices: np.ndarray,
        marks: np.ndarray,
        hashes: np.ndarray,
        *extra_columns,
    ) -> list:
        """Build the output columns. Resolved marks have no hash, so they get a synthetic shuffle key to avoid skew."""
        doc_ids, *content_hashes = (
            chunk[name].to_numpy()[row_indices] for name in self.row_key
        )
        synthetic_keys = mix(
            mix(doc_ids[len(hashes) :].view(np.uint64))
            + marks[len(hashes) :].view(np.uint64)
        )
        return [
            doc_ids,
            *content_hashes,
            *extra_columns,
            np.append(hashes, synthetic_keys.view(np.int64)),
            marks,
        ]

    def remove(self, chunk: pa.RecordBatch, marks: pa.Array) -> list:
        words = split_words(get_texts(chunk))
        marked_starts = concat_ranges(*_decode_marks(words, marks))
        has_marks = marks.is_valid().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(
            has_marks[words.owners] & _sequence_start_mask(words, self.window)
        )
        doc_salted_hashes = words.hashes()[0] ^ mix(words.owners.view(np.uint64))
        distinct_hashes, window_ids = np.unique(
            _sequence_hashes(doc_salted_hashes, starts, self.window),
            return_inverse=True,
        )
        is_marked = (
            np.bincount(
                window_ids[np.searchsorted(starts, marked_starts)],
                minlength=len(distinct_hashes),
            )
            > 0
        )
        duplicate_starts = starts[is_marked[window_ids]]
        is_removed = range_coverage_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )
        cleaned_texts = (
            words.where(~is_removed).joined().texts
            if self.single_spaced
            else _remove_words(words, is_removed)
        )
        return [
            pc.if_else(chunk["text"].is_valid(), cleaned_texts.to_binary(), None),
            words.counts,
            words.totals(is_removed),
        ]


def _remove_words(words: Spans, is_removed: np.ndarray) -> Ragged:
    """Return the texts without the words flagged in ``is_removed`` and their trailing whitespace."""
    num_bytes = len(words.texts.values)
    stops = np.minimum(
        np.append(words.starts, num_bytes)[1:], words.texts.offsets[words.owners + 1]
    )
    return words.texts.where(
        ~range_coverage_mask(words.starts[is_removed], stops[is_removed], num_bytes)
    )


def _row_key(docs: DataFrame) -> dict[str, Column]:
    """Return the join key between marks and rows: the id, plus a text hash only if ids are not unique."""
    key = {"doc_id": F.col("doc_id").cast("long")}
    if docs.groupBy(key["doc_id"]).count().where(F.col("count") > 1).isEmpty():
        return key
    return key | {"content": F.hash(F.col("text").cast("string")).cast("long")}


def _collect_marks(marks: DataFrame, row_key: Iterable[str]) -> DataFrame:
    return marks.groupBy(*row_key).agg(F.collect_set("mark").alias("marks"))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, single_spaced: bool = False
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller ``doc_id``.

    Windows are matched against the original input, not the cleaned text. Every row is returned with the cleaned
    ``text``, its original ``n_words`` and ``n_removed``; existing columns with those names are replaced. Remaining
    words keep their whitespace, or are joined by single spaces if ``single_spaced`` is set.

    A null text stays null and has zero words. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching. Long texts are not truncated.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    period = min((window + 1) // 2, _MAX_PERIOD)
    row_key = _row_key(docs)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    match_col = unused_column_name(docs)
    anchor_bits = _ANCHOR_BITS + num_partitions.bit_length()
    search = _PassageSearch(
        window,
        period,
        difference_cover(period),
        single_spaced,
        anchor_bits,
        tuple(row_key),
    )

    def hash_and_partition(
        df: DataFrame, hash_chunk: BatchFunction, *extra_cols: str
    ) -> DataFrame:
        hashes = map_chunks(
            df,
            ", ".join(
                f"{name} long" for name in (*row_key, *extra_cols, "key", "mark")
            ),
            hash_chunk,
        )
        # AQE would coalesce partitions by compressed size, leaving each task too many rows to sort.
        return hashes if is_small(docs) else hashes.repartition(num_partitions, "key")

    def with_marks(marks: DataFrame) -> DataFrame:
        join_condition = [
            key_expr == F.col(match_col)[name] for name, key_expr in row_key.items()
        ]
        return docs.join(
            marks.select(F.struct("*").alias(match_col)), join_condition, "left"
        )

    keyed_docs = docs.select(
        *(key_expr.alias(name) for name, key_expr in row_key.items()), "text"
    ).dropna()
    anchors = hash_and_partition(keyed_docs, search.anchors).withColumn(
        "copies", F.count("*").over(Window.partitionBy("key"))
    )
    shared_anchors = store(
        _collect_marks(anchors.where(_is_settled() | (F.col("copies") > 1)), row_key)
    )

    # Null out unmarked rows instead of filtering them, so both joins can reuse one shuffle of the text.
    candidates = with_marks(shared_anchors).select(
        f"{match_col}.*", F.when(F.isnotnull(match_col), F.col("text")).alias("text")
    )
    windows = hash_and_partition(candidates, search.windows, "check")
    windows = windows.withColumn(
        "earliest", F.min("doc_id").over(Window.partitionBy("key", "check"))
    )
    duplicate_marks = _collect_marks(
        windows.where(_is_settled() | (F.col("doc_id") > F.col("earliest"))), row_key
    )
    if len(docs.columns) > 2:
        # Extra columns require a separate shuffle. Materializing the marks frees the first shuffle's disk space for it.
        duplicate_marks = store(duplicate_marks)

    def remove_passages(chunk: pa.RecordBatch) -> list:
        return search.remove(chunk, pc.struct_field(chunk[match_col], "marks"))

    marked_docs = with_marks(duplicate_marks)
    return with_computed_columns(
        marked_docs,
        "text string, n_words long, n_removed long",
        remove_passages,
        reads=["text", match_col],
    ).drop(match_col)
