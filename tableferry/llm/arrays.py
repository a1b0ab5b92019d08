"""NumPy and Arrow building blocks for the work inside tasks.

Many variable-length rows are held as one flat array and its *bounds*: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    mixed = values + _GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The hash of each ordered pair of hashes."""
    return mix64(earlier * _GOLDEN + later)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """For each place in an array of bytes, and for its end, the little-endian number in the next eight bytes."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[bounds])


def count_occurrences_per_row(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each hash, how often its own row holds it."""
    _, inverse, counts = np.unique(
        combine_hashes(hashes, owners.astype(np.uint64)),
        return_inverse=True,
        return_counts=True,
    )
    return counts[inverse]


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The rows as an Arrow array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The flat values and the bounds of an Arrow array of lists; a null list is an empty one."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )
