"""Deobfuscate leetspeak, spaced-out letters and repeated letters using a noisy channel model.

Each run of a character has several candidate readings, each with a cost: ``1`` may be *i*, *l* or a literal digit,
``ooo`` may be *o* or *oo*, and a separator between letters may be dropped. The candidates for a text segment form a
lattice, and Viterbi decoding minimizes the channel cost plus the cost under a character language model of the corpus.
"""

import re
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import Ragged
from claimloom.llm.tasks import BoundedCache, with_computed_columns, map_chunks
from claimloom.llm.words import Spans, is_in, split_words

# Maps each leetspeak character to the letters it commonly replaces. An asterisk masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}

# Channel costs for each kind of reading, as negative natural log probabilities.
# Digits and currency signs are unusual in words, so they are more likely than ordinary punctuation to replace a letter.
_ODD_AS_LETTER = 1.0
_ODD_AS_ITSELF = 3.0
_PUNCTUATION_AS_LETTER = 3.0
_GAP_AS_NOTHING = 1.0
_DOUBLE_AS_SINGLE = 4.0
_STRETCH_AS_SHORTER = 0.5

# Model alphabet: 0 is a word boundary, 1-26 are a-z, and all other letters are bucketed into the remaining symbols.
_SYMBOLS, _ORDER = 32, 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_LAST_CODE_POINT = 0xFFFF

_LETTER_PATTERN = re.compile(r"[^\W\d_]")
# Fast path: a word with no doubled letters and optional trailing punctuation has a single path through the lattice.
_PLAIN_WORD_PATTERN = re.compile(r"((?:([^\W\d_])(?!\2))++)[.,;:?]*+")


@cache
def _build_symbol_table() -> np.ndarray:
    code_points = np.arange(_LAST_CODE_POINT + 1)
    table = np.where(
        [chr(code_point).isalpha() for code_point in code_points],
        27 + code_points % (_SYMBOLS - 27),
        0,
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.int32)


def _encode_symbols(text: str) -> np.ndarray:
    return _build_symbol_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )


def _count_ngrams(chunk: pa.RecordBatch) -> list:
    """Count the character n-grams in a batch, resetting the context at word boundaries."""
    symbols = _encode_symbols(
        " ".join([*pc.utf8_lower(chunk["text"]).drop_null().to_pylist(), ""])
    )
    ngrams = symbols.copy()
    prev_symbols = np.roll(symbols, 1)
    for lag in range(1, _ORDER):
        ngrams += prev_symbols * _SYMBOLS**lag
        prev_symbols = np.roll(symbols, lag + 1) * (prev_symbols > 0)
    counts = np.bincount(ngrams)
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    return [observed_ngrams, counts[observed_ngrams]]


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Return negative log probabilities for all n-grams, using interpolated Witten-Bell (1991) smoothing."""
    counts = counts.reshape([_SYMBOLS] * _ORDER)
    probabilities = 1 / _SYMBOLS
    for order in range(1, _ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(_ORDER - order)))
        num_types = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (order_counts + num_types * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probabilities).astype(np.float32).ravel()


@lru_cache(maxsize=1 << 16)
def readings(character: str, times: int) -> list[tuple[str, list[int], float]]:
    """Return the candidate readings for a run of one character, as (text, model symbols, channel cost) tuples."""
    length_costs = {1: {1: 0}, 2: {2: 0, 1: _DOUBLE_AS_SINGLE}}.get(
        times, dict.fromkeys([1, 2], _STRETCH_AS_SHORTER)
    )
    if character.isalpha():
        candidates = {
            character * length: cost
            for length, cost in ({times: _DOUBLE_AS_SINGLE} | length_costs).items()
        }
    else:
        if character.isdigit() or character in "@$€":
            candidates, substitution_cost = {
                character * times if character.isdigit() else " ": _ODD_AS_ITSELF
            }, _ODD_AS_LETTER
        else:
            candidates, substitution_cost = {
                " ": 0,
                "": _GAP_AS_NOTHING,
            }, _PUNCTUATION_AS_LETTER
        for letter in LEETSPEAK.get(character, ""):
            candidates |= {
                letter * length: substitution_cost + cost
                for length, cost in length_costs.items()
            }
    return [
        (text, _encode_symbols(text).tolist(), cost)
        for text, cost in candidates.items()
    ]


def viterbi_decode(segment: str, costs: memoryview) -> str:
    """Return the text of the lowest-cost lattice path. Each state encodes the last symbols of the current word."""
    paths = {0: (0.0, None)}
    for character, run in groupby(segment):
        next_paths = {}
        for text, symbols, channel_cost in readings(character, len(list(run))):
            for context, (cost, path) in paths.items():
                cost += channel_cost
                for symbol in symbols:
                    if ngram := context * _SYMBOLS + symbol:
                        cost += costs[ngram]
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                if context not in next_paths or cost < next_paths[context][0]:
                    next_paths[context] = (cost, (path, text))
        paths = next_paths
    _, path = paths[
        min(
            paths,
            key=lambda state: paths[state][0]
            + (costs[state * _SYMBOLS] if state else 0),
        )
    ]
    texts = []
    while path:
        path, text = path
        texts.append(text)
    return "".join(reversed(texts))


def _split_segments(texts: Ragged) -> Spans:
    """Split texts into independently decoded segments: a word, or a run of single characters such as ``s p a m!``."""
    words = split_words(texts)
    text_bytes = texts.values
    first_bytes = text_bytes[words.starts]
    tail_lengths = (
        words.stops - words.starts - (1 + np.digitize(first_bytes, [0xC0, 0xE0, 0xF0]))
    )
    is_single_char = (tail_lengths == 0) | (tail_lengths == 1) & is_in(
        text_bytes[words.stops - 1], b".,;:!?"
    )
    is_segment_start = ~(is_single_char & np.roll(is_single_char, 1)) | (
        words.positions == 0
    )
    return Spans(
        texts,
        words.starts[is_segment_start],
        words.stops[np.roll(is_segment_start, -1)],
    )


class Deobfuscator:
    """Noisy channel decoder. Its language model is a fixed 4 MB table, regardless of corpus size."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    @classmethod
    def fit(cls, docs: DataFrame) -> "Deobfuscator":
        """Fit a character 4-gram model on the full text of all documents. An empty corpus gives a uniform model."""
        partial_counts = map_chunks(
            docs.select("text"), "ngram int, count long", _count_ngrams
        )
        totals = (
            partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.bincount(
            totals["ngram"].to_numpy(), totals["count"].to_numpy(), _SYMBOLS**_ORDER
        )
        return cls(_smoothed_costs(counts))

    @cached_property
    def _restored(self) -> BoundedCache:
        return BoundedCache(self._restore_each)

    def _restore_each(self, segments: list[bytes]) -> Iterator[bytes]:
        costs = memoryview(self.costs)
        for segment in map(bytes.decode, segments):
            if plain_match := _PLAIN_WORD_PATTERN.fullmatch(segment):
                words = [plain_match[1]]
            elif _LETTER_PATTERN.search(segment):
                words = viterbi_decode(segment, costs).split()
            else:
                words = re.findall(r"\d+", segment)
            yield " ".join([*words, ""]).encode()

    def restore_texts(self, texts: pa.Array) -> pa.Array:
        segments = _split_segments(Ragged.from_strings(pc.utf8_lower(texts)))
        unique_segments, inverse_indices = segments.distinct()
        restored = pa.array(self._restored(unique_segments), pa.large_binary()).take(
            inverse_indices
        )
        joined = Ragged.from_strings(restored).merged(segments.offsets).to_binary()
        return pc.ascii_rtrim(joined.view(pa.large_string()), " ")

    def restore(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``restored`` with the most likely words, lowercased, single-spaced and without punctuation.

        Null text yields an empty string.
        """
        decoder = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            "restored string",
            lambda chunk: [decoder.value.restore_texts(chunk["text"])],
        )
