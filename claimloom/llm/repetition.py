"""Repetition-based quality filters, computed from a word-level suffix array of each text.

Suffixes with a common prefix form an interval of the suffix array, whose depth is given by the longest common prefix
(LCP) of adjacent suffixes. The deepest interval containing a suffix is the longest repeat starting at that position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import range_coverage_mask, run_start_mask
from claimloom.llm.tasks import with_computed_columns, get_texts
from claimloom.llm.words import Spans, is_in, split_words, is_code_point_start

SYMBOLS = b"#*$%&|<>"

_OUTPUT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, repeated_fraction double, longest_repeat long, repeated_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filters.

    A text fails the base rules if it has fewer than ``min_words`` words, or if repeats of ``short_repeat`` words cover
    more than ``max_short_percent`` of it. To be kept, its repeats of at least ``long_repeat`` words must also cover at
    most ``max_fraction`` of its words, and none may be longer than ``max_repeat``.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_short_percent: int = 50
    long_repeat: int = 8
    max_fraction: float = 0.3
    max_repeat: int = 200


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with the next. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane, 2007). The ranks from
    each round show whether two positions match on 1, 2, 4, ... symbols, so each LCP is computed by binary lifting.
    """
    size = len(symbols)
    order = np.arange(size)
    unsorted_slots = np.arange(size)
    sort_keys = symbols
    ranks = np.zeros(size, np.int32)
    ranks_by_level = []
    while len(unsorted_slots):
        key_order = np.argsort(sort_keys)
        suffixes = order[unsorted_slots] = order[unsorted_slots[key_order]]
        is_first = run_start_mask(sort_keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(unsorted_slots * is_first)
        tied = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
        unsorted_slots = unsorted_slots[tied]
        suffixes = suffixes[tied]
        sort_keys = (
            ranks[suffixes] * np.int64(size)
            + ranks[suffixes + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(ranks.copy())

    lcp = np.zeros(size, np.int64)
    if size:
        candidates = np.flatnonzero(~run_start_mask(symbols[order])[1:])
        left = order[candidates]
        right = order[candidates + 1]
        for level, ranks in reversed(list(enumerate(ranks_by_level[:-1]))):
            matches = np.flatnonzero(ranks[left] == ranks[right])
            left[matches] += 1 << level
            right[matches] += 1 << level
        lcp[candidates] = left - order[candidates]
    return order, lcp


def maximal_repeats(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence within a text that is not contained in a longer one."""
    vocab, word_ids = words.distinct()
    # Give each text a disjoint alphabet and a unique sentinel, so one suffix array covers all texts.
    symbol_indices = np.arange(len(words)) + words.owners
    symbols = -1 - np.arange(len(words) + len(words.texts))
    symbols[symbol_indices] = words.owners * len(vocab) + word_ids
    order, lcp = suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[order] = np.maximum(lcp, np.roll(lcp, 1))
    repeat_lengths = repeat_lengths[symbol_indices]
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _count_duplicate_lines(words: Spans) -> np.ndarray:
    lines = Spans.runs(words.texts, words.texts.values != ord("\n"))
    lines = lines.where(
        np.searchsorted(words.starts, lines.stops)
        > np.searchsorted(words.starts, lines.starts)
    )
    distinct_lines, line_ids = lines.distinct()
    _, first_indices = np.unique(
        lines.owners * len(distinct_lines) + line_ids, return_index=True
    )
    return lines.counts - np.bincount(
        lines.owners[first_indices], minlength=len(words.texts)
    )


def _mask_to_spans(words: Spans, mask: np.ndarray) -> pa.Array:
    is_run_start = run_start_mask(mask, words.owners)
    first_indices = np.flatnonzero(mask & is_run_start)
    last_indices = np.flatnonzero(mask & np.roll(is_run_start, -1))
    spans = pa.StructArray.from_arrays(
        [words.positions[first_indices], words.positions[last_indices] + 1],
        ["start", "stop"],
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(first_indices, words.offsets), spans
    )


def _compute_repetition_metrics(chunk: pa.RecordBatch, rules: RepetitionRules) -> list:
    texts = get_texts(chunk)
    words = split_words(texts)
    word_chars = (
        words.totals(words.stops - words.starts)
        - texts.where(~is_code_point_start(texts.values)).lengths
    )
    n_symbols = texts.where(is_in(texts.values, SYMBOLS)).lengths

    starts, lengths = maximal_repeats(words)
    in_short_repeat, in_long_repeat = (
        range_coverage_mask(
            starts[lengths >= min_length],
            (starts + lengths)[lengths >= min_length],
            len(words),
        )
        for min_length in (rules.short_repeat, rules.long_repeat)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)
    n_repeat_words = words.totals(in_short_repeat)
    repeated_fraction = words.totals(in_long_repeat) / np.maximum(words.counts, 1)

    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_short_percent * words.counts
    )
    passed = (
        ~base_failed
        & (repeated_fraction <= rules.max_fraction)
        & (longest_repeat <= rules.max_repeat)
    )
    base_metrics = [
        words.counts,
        word_chars,
        n_symbols,
        _count_duplicate_lines(words),
        n_repeat_words,
    ]
    return [
        *base_metrics,
        base_failed,
        passed,
        repeated_fraction,
        longest_repeat,
        _mask_to_spans(words, in_long_repeat),
    ]


def with_repetition_metrics(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add per-row repetition metrics and the ``base_failed`` and ``kept`` flags, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words inside short repeats, including the first occurrence;
    - ``repeated_spans`` and ``repeated_fraction``: the union of long repeats, as zero-based, half-open word ranges;
    - ``longest_repeat``: length in words. Occurrences may overlap.

    Null or empty texts get zero metrics and fail the minimum length rule. Long texts are not truncated, duplicate
    rows are evaluated independently, and existing columns with these names are replaced.
    """
    return with_computed_columns(
        docs, _OUTPUT_SCHEMA, lambda chunk: _compute_repetition_metrics(chunk, rules)
    )
