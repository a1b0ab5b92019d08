"""Shingling, MinHash signatures, and exact Jaccard comparison of a bounded number of shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tableferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    combine_hashes,
    flatten_list_array,
    sum_per_row,
)
from tableferry.llm.corpus import Columns
from tableferry.llm.words import Words


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingles of ``shingle_words`` words have a Jaccard similarity of at least ``percent``.

    A signature has ``collections`` bands of ``hashes`` minhashes, each hashed to a *half-key*. Every pair of half-keys
    forms the key of an LSH table (Andoni and Indyk, "E2LSH", 2005). With the defaults, 84 minhashes serve 378 tables
    with six minhashes per key, whereas independent bands would need 2,268.
    """

    shingle_words: int = 5
    percent: int = 75
    collections: int = 28
    hashes: int = 3
    seed: int = 0

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share no LSH key, i.e. fewer than two half-keys match."""
        p_match = similarity**self.hashes
        return (1 - p_match) ** self.collections + self.collections * p_match * (
            1 - p_match
        ) ** (self.collections - 1)

    def links[T: (Column, np.ndarray)](
        self, intersection_size: T, size: T, other_size: T
    ) -> T:
        """Check whether two sets meet the Jaccard threshold, given their sizes and intersection size."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's hashed ``shingles``, ``n_shingles``, set ``digest`` and half-keys (``halves``)."""
        shingles, bounds = self._sets(texts)
        non_empty = np.diff(bounds) > 0
        starts = bounds[:-1][non_empty]
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 64, (self.collections, self.hashes), np.uint64
        )
        half_keys = np.zeros((self.collections, len(starts)), np.uint64)
        for column in (multipliers | np.uint64(1)).T:
            half_keys = combine_hashes(
                half_keys,
                np.stack(
                    [
                        np.minimum.reduceat(shingles * multiplier, starts)
                        for multiplier in column
                    ]
                ),
            )
        digests = np.zeros(len(texts), np.uint64)
        digests[non_empty] = np.add.reduceat(shingles, starts)
        return {
            "shingles": to_list_array(shingles.view(np.int64), bounds),
            "n_shingles": np.diff(bounds),
            "digest": digests.view(np.int64),
            "halves": to_list_array(
                half_keys.T.ravel().view(np.int64),
                lengths_to_offsets(non_empty * self.collections),
            ),
        }

    def connect(self, sketches: pa.Table, n_settled: int) -> np.ndarray:
        """Map each row (``shingles``, ``halves``, ``label``) to the first row index in its connected component.

        Rows with the same label are already connected, and the first ``n_settled`` rows are not compared with each
        other. All other pairs that share an LSH key are compared exactly, unless already in the same component.
        """
        shingles, bounds = flatten_list_array(sketches["shingles"].combine_chunks())
        half_keys = (
            pc.list_flatten(sketches["halves"]).to_numpy().reshape(len(sketches), -1)
        )
        _, shingle_ids, doc_freqs = np.unique(
            shingles.to_numpy(), return_inverse=True, return_counts=True
        )
        sizes = np.diff(bounds)
        max_overlap = sum_per_row(doc_freqs[shingle_ids] > 1, bounds)
        row_shingles = np.split(shingle_ids, bounds[1:-1])
        in_current_row = np.zeros(len(doc_freqs), bool)
        _, first_with_label, labels = np.unique(
            sketches["label"].to_numpy(), return_index=True, return_inverse=True
        )
        roots = first_with_label[labels]

        for row in range(n_settled, len(sketches)):
            can_match = self.links(
                np.minimum(max_overlap[:row], max_overlap[row]), sizes[:row], sizes[row]
            )
            candidates = np.flatnonzero(can_match & (roots[:row] != roots[row]))
            candidates = candidates[
                np.count_nonzero(half_keys[candidates] == half_keys[row], axis=1) >= 2
            ]
            in_current_row[row_shingles[row]] = True
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self.links(
                    np.count_nonzero(in_current_row[row_shingles[candidate]]),
                    sizes[candidate],
                    sizes[row],
                ):
                    min_root, max_root = sorted(roots[[candidate, row]])
                    roots[roots == max_root] = min_root
                    candidates = candidates[roots[candidates] != min_root]
            in_current_row[row_shingles[row]] = False
        return roots

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.ascii_lower(texts)
        words = Words.of(texts)
        starts, shingles = words.windows(self.shingle_words)
        bounds = np.searchsorted(starts, words.bounds)
        n_words = np.diff(words.bounds)
        is_short = (n_words > 0) & (n_words < self.shingle_words)
        if is_short.any():
            short_text_words = Words.of(texts.filter(is_short))
            shingles = np.insert(
                shingles,
                bounds[:-1][is_short],
                short_text_words.digests(short_text_words.bounds),
            )
            bounds += lengths_to_offsets(is_short)
        for start, end in pairwise(bounds):
            shingles[start:end].sort()
        is_distinct = np.append(shingles != np.roll(shingles, 1), True)
        is_distinct[bounds] = True
        return shingles[is_distinct[:-1]], lengths_to_offsets(
            sum_per_row(is_distinct[:-1], bounds)
        )
