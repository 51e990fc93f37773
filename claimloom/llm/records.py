"""Varint encoding of integer matrices into binary blobs, for datasets with one record per word of a corpus.

A Spark row needs about 30 bytes for a pair of small word ids. Varints need one byte per seven bits, and each task
batches all its records for a shard into one blob. Spark still partitions, shuffles and stores the blobs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import Ragged, mix, lengths_to_offsets, run_start_mask

# Process arrays in chunks that fit in the CPU cache, which is several times faster.
_CHUNK_SIZE = 1 << 14
# (mask, shift) steps that spread 56 bits across the low seven bits of eight bytes.
_BIT_SPREAD_STEPS = [
    (0x00FFFFFFF0000000, 4),
    (0x0FFFC0000FFFC000, 2),
    (0x3F803F803F803F80, 1),
]
# Indexed by varint size (up to nine bytes): which of the first eight bytes are used, and their continuation bits.
_BYTE_MASKS = np.array([(1 << 8 * min(size, 8)) - 1 for size in range(10)], "<u8")
_CONTINUATION_BITS = np.roll(_BYTE_MASKS, 1) & 0x8080808080808080


def _apply_in_chunks(
    func: Callable[..., np.ndarray], *arrays: np.ndarray
) -> np.ndarray:
    starts = range(0, max(len(arrays[0]), 1), _CHUNK_SIZE)
    return np.concatenate(
        [
            func(*(array[start : start + _CHUNK_SIZE] for array in arrays))
            for start in starts
        ]
    )


def _varint_sizes(values: np.ndarray) -> np.ndarray:
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += (values >= 1 << bits).view(np.uint8)
    return sizes


def _encode_varints(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    payload = values & (1 << 56) - 1
    for mask, shift in _BIT_SPREAD_STEPS:
        payload += (payload & mask) * ((1 << shift) - 1)
    slots = np.column_stack([payload | _CONTINUATION_BITS.take(sizes), values >> 56])
    starts = np.arange(0, 16 * len(values), 16)
    offsets = np.append(np.column_stack([starts, starts + sizes]), 16 * len(values))
    varints = (
        Ragged(slots.view(np.uint8).ravel(), offsets).to_binary().take(starts >> 3)
    )
    return Ragged.from_strings(varints).values


def pack(records: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode one blob per row range in ``offsets``, or a single blob by default. Values must be non-negative."""
    values = records.ravel().view("<u8")
    sizes = _apply_in_chunks(_varint_sizes, values)
    offsets = np.array([0, len(records)]) if offsets is None else offsets
    return Ragged(
        _apply_in_chunks(_encode_varints, values, sizes),
        lengths_to_offsets(sizes)[offsets * records.shape[1]],
    ).to_binary()


def unpack(blobs: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Decode ``blobs`` and concatenate their rows in order."""
    encoded = Ragged.from_strings(
        blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    ).values
    # Leading padding acts as a terminator before the first value; trailing padding keeps 8-byte reads in bounds.
    padded = np.pad(encoded, (1, 9))
    uint64_windows = np.ndarray(len(encoded) + 1, "<u8", padded, offset=1, strides=1)

    def decode(previous_ends: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - previous_ends
        values = uint64_windows[previous_ends] & (
            _BYTE_MASKS & 0x7F7F7F7F7F7F7F7F
        ).take(sizes)
        for mask, shift in reversed(_BIT_SPREAD_STEPS):
            values -= (values >> shift & mask) * ((1 << shift) - 1)
        nine_byte_indices = np.flatnonzero(sizes == 9)
        values[nine_byte_indices] |= padded[ends[nine_byte_indices]].astype("<u8") << 56
        return values

    ends = np.flatnonzero(padded[:-9] < 0x80)
    return (
        _apply_in_chunks(decode, ends[:-1], ends[1:])
        .view(np.int64)
        .reshape(-1, num_columns)
    )


def row_hashes(keys: np.ndarray) -> np.ndarray:
    def hash_rows(rows: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            hashes = mix(hashes + column.view(np.uint64) + 1)
        return hashes

    return _apply_in_chunks(hash_rows, keys)


def _sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    Sorting values is much faster than ``argsort``, so each index is packed into the low bits of its hash.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = (order & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if np.any(sorted_hashes[1:] < sorted_hashes[:-1]):
        # Two hashes differ only in their low bits, so fall back to argsort.
        order = np.argsort(hashes)
        sorted_hashes = hashes[order]
    return sorted_hashes, order


class KeyIndex:
    """Index of a key matrix: the distinct ``rows``, sorted by hash, and each input row's index in ``numbers``."""

    def __init__(self, keys: np.ndarray):
        inverse = slice(None)
        if keys.shape[1] == 1:
            # Single-word keys have so many duplicates that it is faster to deduplicate before sorting.
            encoded = pa.array(keys[:, 0]).dictionary_encode()
            keys = encoded.dictionary.to_numpy()[:, None]
            inverse = encoded.indices.to_numpy()
        hashes, order = _sort_with_indices(row_hashes(keys))
        is_first = run_start_mask(hashes)
        key_ids = np.empty(len(keys), np.int32)
        key_ids[order] = np.cumsum(is_first, dtype=np.int32) - 1
        self.rows = keys.take(order[is_first], axis=0)
        self.numbers = key_ids[inverse]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per input row) by distinct key."""
        sums = np.zeros(len(self.rows), values.dtype)
        np.add.at(sums, self.numbers, values)
        return sums

    def deal(self, num_shards: int, *columns: np.ndarray) -> list:
        """Hash-partition the distinct rows with ``columns`` appended. Return shard ids, row counts and blobs."""
        shard_ids = ((row_hashes(self.rows) >> 32) * num_shards >> 32).astype(np.int32)
        offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(shard_ids))
        return [
            shard_ids[offsets[:-1]],
            np.diff(offsets),
            pack(np.column_stack([self.rows, *columns]), offsets),
        ]
