"""Column expressions and vectorized hashing for words delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    sliding_uint64_view,
    offsets_to_row_indices,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Words up to this many bytes are hashed in vectorized 8-byte chunks; longer words are rare and hashed individually.
_LONG_WORD_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Columnar representation of the words in a batch of texts.

    ``data`` holds the concatenated, newline-terminated UTF-8 texts, and ``text_starts`` holds their byte offsets.
    ``starts``, ``ends``, ``hashes`` and ``owners`` (text indices) have one entry per word; ``bounds`` holds each
    text's offset into those arrays.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words, treating null as an empty string."""
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        text_starts = lengths_to_offsets(pc.binary_length(terminated_texts).to_numpy())
        data = np.frombuffer(terminated_texts.buffers()[2], np.uint8, text_starts[-1])
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        word_boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        word_offsets = np.searchsorted(starts, text_starts)
        return cls(
            data,
            text_starts,
            starts,
            ends,
            offsets_to_row_indices(word_offsets),
            word_offsets,
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(lengths.astype(np.uint64))
        chunks = sliding_uint64_view(self.data)
        pending = np.flatnonzero(lengths <= _LONG_WORD_BYTES)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                chunks[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine_hashes(hashes[pending], chunk)
            pending = pending[remaining_bytes > 8]
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram of ``size`` words within a single text."""
        hashes, current_size = self.hashes, 1
        while current_size < size:
            step = min(current_size, size - current_size)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            current_size = current_size + step
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[size - 1 :]
        )
        return start_indices, hashes[start_indices]

    def lines(self, line_feeds: int = 1) -> np.ndarray:
        """Return word offsets of spans separated by at least ``line_feeds`` newlines: 1 for lines, 2 for paragraphs."""
        newline_pos = np.flatnonzero(self.data == 0x0A)
        is_start = (
            np.bincount(
                np.searchsorted(self.starts, newline_pos),
                minlength=len(self.starts) + 1,
            )
            >= line_feeds
        )
        is_start[self.bounds] = True
        return np.flatnonzero(is_start)

    def digests(self, offsets: np.ndarray) -> np.ndarray:
        """Hash each span of words delimited by ``offsets``, which must cover all words."""
        positions = np.arange(len(self.hashes)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        prefix_sums = np.cumsum(
            combine_hashes(self.hashes, positions.astype(np.uint64))
        )
        return np.diff(np.concatenate([np.zeros(1, np.uint64), prefix_sums])[offsets])

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that are selected by a mask over ``data``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.text_starts))

    def continuations(self) -> np.ndarray:
        """Return a mask of the UTF-8 continuation bytes in ``data``."""
        return self.data & 0xC0 == 0x80
