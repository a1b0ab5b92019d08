"""Elias-Fano encoding for sorted integers (Vigna, "Quasi-succinct indices", 2013).

Each value is split into low bits, which are bit-packed, and high bits, which are unary-coded: value ``i`` sets bit
``high + i``. This takes at most ``2 + log2(mean gap)`` bits per value, rounded up.
"""

from __future__ import annotations

import struct

import numpy as np

from tableferry.llm.arrays import sliding_uint64_view

# Count, first value, number of low bits.
_HEADER = "<IqB"
_HEADER_BYTES = struct.calcsize(_HEADER)

# Store the position of every Nth set bit so that select queries only scan a short distance.
SAMPLE_INTERVAL = 128

# The widest field that fits in an eight-byte read at any bit offset.
_MAX_BIT_WIDTH = 57


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative, non-decreasing integers. The layout is header, samples, low bits, high bits."""
    values = np.asarray(values, "<i8")
    if not len(values):
        return struct.pack(_HEADER, 0, 0, 0)
    if values[0] < 0 or (values[1:] < values[:-1]).any():
        raise ValueError("Only ascending, non-negative integers can be encoded")
    offsets = values - values[0]
    width = min(
        max(int(offsets[-1]) // len(values), 1).bit_length() - 1, _MAX_BIT_WIDTH
    )
    low = (
        np.unpackbits(offsets.view(np.uint8), bitorder="little")
        .reshape(-1, 64)[:, :width]
        .ravel()
    )
    positions = (offsets >> width) + np.arange(len(values))
    high = np.zeros(positions[-1] + 1, bool)
    high[positions] = True
    parts = positions[::SAMPLE_INTERVAL].astype("<u4"), *(
        np.packbits(bits, bitorder="little") for bits in (low, high)
    )
    return struct.pack(_HEADER, len(values), values[0], width) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Decoder for the output of ``encode``."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._first, self._width = struct.unpack_from(_HEADER, encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // SAMPLE_INTERVAL), _HEADER_BYTES
        )
        bits = np.frombuffer(encoded, np.uint8)[_HEADER_BYTES + self._samples.nbytes :]
        low, self._high_bytes = np.split(bits, [(self._count * self._width + 7) // 8])
        self._low, self._high = sliding_uint64_view(low), sliding_uint64_view(
            self._high_bytes
        )

    def __len__(self) -> int:
        return self._count

    def all(self) -> np.ndarray:
        """Decode all values in a single pass."""
        positions = np.flatnonzero(
            np.unpackbits(self._high_bytes, bitorder="little").view(bool)
        )
        return self._values(np.arange(self._count), positions)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode only the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"There are {self._count} values")
        return self._values(indices, self._select(indices))

    def _values(self, indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._first + (
            (positions - indices) << self._width
            | _read_bits(self._low, indices * self._width, self._width)
        )

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Locate the i-th set bit for each index, scanning from the preceding sample with halving strides."""
        positions = self._samples[indices // SAMPLE_INTERVAL].astype(np.int64)
        to_skip = indices % SAMPLE_INTERVAL
        for stride in (32, 16, 8, 4, 2, 1):
            active = np.arange(len(indices))
            while len(active):
                popcounts = np.bitwise_count(
                    _read_bits(self._high, positions[active], stride)
                )
                can_advance = popcounts <= to_skip[active]
                active = active[can_advance]
                positions[active] += stride
                to_skip[active] -= popcounts[can_advance]
        return positions


def _read_bits(
    uint64_view: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    return (
        uint64_view[positions >> 3] >> (positions & 7).astype(np.uint64)
        & np.uint64((1 << width) - 1)
    ).astype(np.int64)
