"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Heman, Nes and Boncz, 2006).

Each block holds 128 values. All fields are little-endian:

    base        4 bytes            block minimum; values are stored as offsets from it
    width       1 byte             bits per packed value, enough for the chosen percentile
    exceptions  1 byte             number of values that need more than ``width`` bits
    high_bytes  1 byte             bytes per exception
    packed      16 * width bytes   low bits of every value
    positions   1 byte each        index of each exception within the block
    high bits   high_bytes each    remaining high bits of each exception
"""

from math import ceil

import numpy as np

from claimloom.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

BLOCK_VALUES = 128
HEADER = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


class _BlockLayout:
    """Byte offsets of each section in a sequence of blocks, computed from the block headers."""

    def __init__(self, headers: np.ndarray):
        self.widths, self.exceptions, high_bytes = (
            headers[name].astype(np.int64) for name in HEADER.names[1:]
        )
        packed_bytes = self.widths * BLOCK_VALUES // 8
        self.starts = lengths_to_offsets(
            HEADER.itemsize + packed_bytes + self.exceptions * (1 + high_bytes)
        )
        self._packed = self.starts[:-1] + HEADER.itemsize
        self.positions = concat_ranges(self._packed + packed_bytes, self.exceptions)
        self.high_bits = concat_ranges(
            self._packed + packed_bytes + self.exceptions, self.exceptions * high_bytes
        )
        self.stored_high_bytes = (
            np.arange(4) < np.repeat(high_bytes, self.exceptions)[:, None]
        )

    def packed(self, width: int) -> np.ndarray:
        return self._packed[self.widths == width, None] + np.arange(
            width * BLOCK_VALUES // 8
        )


def _header_byte_positions(starts: np.ndarray) -> np.ndarray:
    return (starts[:-1, None] + np.arange(HEADER.itemsize)).ravel()


def pack_blocks(values: np.ndarray, percentile: float = 90) -> Ragged:
    """Encode ``values`` and return the bytes of each block. A partial last block is padded with its minimum value."""
    blocks = np.empty((ceil(len(values) / BLOCK_VALUES), BLOCK_VALUES), "<u4")
    blocks.ravel()[: len(values)] = values
    if remainder := len(values) % BLOCK_VALUES:
        blocks[-1, remainder:] = blocks[-1, :remainder].min()
    sorted_blocks = np.sort(blocks, axis=1)
    headers = np.zeros(len(blocks), HEADER)
    headers["base"] = sorted_blocks[:, 0]
    headers["width"] = _bit_lengths(
        sorted_blocks[:, ceil((BLOCK_VALUES - 1) * percentile / 100)]
        - sorted_blocks[:, 0]
    )
    blocks -= sorted_blocks[:, :1]
    high_bits = blocks >> headers["width"][:, None]
    exception_idx = np.flatnonzero(high_bits > 0)
    headers["exceptions"] = np.bincount(
        exception_idx // BLOCK_VALUES, minlength=len(blocks)
    )
    headers["high_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    layout = _BlockLayout(headers)
    buffer = np.empty(layout.starts[-1], np.uint8)
    buffer[_header_byte_positions(layout.starts)] = headers.view(np.uint8)
    for width in np.unique(layout.widths):
        bits = np.unpackbits(
            blocks[layout.widths == width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        buffer[layout.packed(width).ravel()] = np.packbits(
            bits[:, :width], bitorder="little"
        )
    buffer[layout.positions] = exception_idx % BLOCK_VALUES
    buffer[layout.high_bits] = (
        high_bits.ravel()[exception_idx]
        .view(np.uint8)
        .reshape(-1, 4)[layout.stored_high_bytes]
    )
    return Ragged(buffer, layout.starts)


def unpack_blocks(packed: Ragged) -> np.ndarray:
    """Decode consecutive blocks into a flat array, including any padding in the last block."""
    buffer = packed.values
    headers = buffer[_header_byte_positions(packed.offsets)].view(HEADER)
    layout = _BlockLayout(headers)
    if not np.array_equal(layout.starts, packed.offsets):
        raise ValueError("the block index does not match the block headers")
    blocks = np.zeros((len(headers), BLOCK_VALUES), "<u4")
    for width in np.unique(layout.widths[layout.widths > 0]):
        low_bits = np.unpackbits(
            buffer[layout.packed(width)], bitorder="little"
        ).reshape(-1, width)
        bits = np.zeros((len(low_bits), 32), np.uint8)
        bits[:, :width] = low_bits
        blocks[layout.widths == width] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_VALUES)
        )
    high_bits = np.zeros(layout.stored_high_bytes.shape, np.uint8)
    high_bits[layout.stored_high_bytes] = buffer[layout.high_bits]
    block_idx = np.repeat(np.arange(len(headers)), layout.exceptions)
    blocks[block_idx, buffer[layout.positions]] |= (
        high_bits.view("<u4").ravel() << headers["width"][block_idx]
    )
    return (blocks + headers["base"][:, None]).ravel()
