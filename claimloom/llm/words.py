"""Vectorised operations on the words and lines of UTF-8 texts, represented as byte spans."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from claimloom.llm.arrays import Ragged, mix, lengths_to_offsets, concat_ranges

SPACE = ord(" ")

_LONG_SPAN_BYTES = 32
_SPANS_PER_CHUNK = 1 << 14
_LENGTH_HASHES = mix(np.arange(_LONG_SPAN_BYTES + 1, dtype=np.uint64))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | is_between(data, "\t", "\r")


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for character in characters:
        mask |= data == character
    return mask


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def ascii_lower(texts: Ragged) -> Ragged:
    """Lowercase ASCII A to Z, leaving all other bytes unchanged."""
    return Ragged(
        texts.values + is_between(texts.values, "A", "Z") * np.uint8(32), texts.offsets
    )


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a batch of texts. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    texts: Ragged
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def runs(cls, texts: Ragged, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues = np.zeros(len(mask) + 1, bool)
        continues[1:-1] = mask[1:] & mask[:-1]
        continues[texts.offsets] = False
        return cls(
            texts,
            np.flatnonzero(mask & ~continues[:-1]),
            np.flatnonzero(mask & ~continues[1:]) + 1,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each span within its text."""
        return np.arange(len(self)) - self.offsets[self.owners]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer or boolean per span, for each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def where(self, mask: np.ndarray) -> "Spans":
        return Spans(self.texts, self.starts[mask], self.stops[mask])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct byte strings and each span's index into them."""
        bounds = np.append(
            np.column_stack([self.starts, self.stops]), len(self.texts.values)
        )
        spans_and_gaps = Ragged(self.texts.values, bounds).to_binary()
        encoded = spans_and_gaps.take(
            np.arange(0, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per span, as an array of shape ``(2, len(self))``."""
        strings, indices = self.distinct()
        digests = b"".join(map(xxh3_128_digest, strings.to_numpy(zero_copy_only=False)))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(indices, axis=1)

    def quick_hashes(self) -> np.ndarray:
        """Return one 64-bit hash per span, mixing eight bytes at a time. Only long spans are hashed individually."""
        data = np.pad(self.texts.values, (0, 8))
        lengths = self.stops - self.starts
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        hashes = _LENGTH_HASHES.take(lengths, mode="clip")
        for chunk_start in range(0, len(self), _SPANS_PER_CHUNK):
            active = np.arange(
                chunk_start, min(chunk_start + _SPANS_PER_CHUNK, len(self))
            )
            for offset in range(0, _LONG_SPAN_BYTES, 8):
                remaining = lengths[active] - offset
                block = uint64_view[
                    self.starts[active] + offset
                ] & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
                hashes[active] = mix(hashes[active] + block)
                active = active[np.flatnonzero(remaining > 8)]
        for span in np.flatnonzero(lengths > _LONG_SPAN_BYTES):
            hashes[span] = xxh3_64_intdigest(data[self.starts[span] : self.stops[span]])
        return hashes

    def joined(self) -> "Spans":
        """Join each text's spans with single spaces and return the same spans over the resulting texts."""
        lengths = self.stops - self.starts
        new_offsets = lengths_to_offsets(
            lengths + (self.positions < self.counts[self.owners] - 1)
        )
        data = np.full(new_offsets[-1], SPACE, np.uint8)
        data[concat_ranges(new_offsets[:-1], lengths)] = self.texts.values[
            concat_ranges(self.starts, lengths)
        ]
        return Spans(
            Ragged(data, new_offsets[self.offsets]),
            new_offsets[:-1],
            new_offsets[:-1] + lengths,
        )


def split_words(texts: Ragged) -> Spans:
    return Spans.runs(texts, ~is_space(texts.values))
