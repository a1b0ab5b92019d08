"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence.

Each *unit* of text is normalised and hashed. Units are grouped by digest across the corpus, and all but the first
occurrence of each digest are removed.

A passage pasted into the middle of a line changes that line's digest and would go undetected, so selected word
n-grams (*stretches*) are also units. They are selected by content alone (Schleimer, Wilkerson and Aiken, "Winnowing",
2003), so every copy of a passage yields the same n-grams regardless of position. These may not cover the edges of
the passage (the *fringe*), so a second pass compares all windows of the same length around each shared n-gram.

Digests are never used as join keys. An aggregation finds the first occurrences, which are joined back to their
documents, and each document drops its other units. A line that appears in every text therefore causes no join skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    flatten_list_array,
    offsets_to_row_indices,
    sum_per_row,
)
from tableferry.llm.corpus import (
    Columns,
    document_key,
    map_batches,
    split_batch,
    with_computed_columns,
)
from tableferry.llm.words import Words

_RESULT_SCHEMA = "n_units long, n_repeats long, removed_chars long, removed array<struct<start: long, end: long>>, text string"


class _UnitBatch(NamedTuple):
    """The units of a batch, sorted by first word index. ``bounds`` holds the unit offsets of each text."""

    first_words: np.ndarray
    end_words: np.ndarray
    digests: np.ndarray
    is_stretch: np.ndarray
    bounds: np.ndarray
    words: Words

    def covered(self, unit_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by the selected units."""
        return _ranges_to_mask(
            self.first_words[unit_mask],
            self.end_words[unit_mask],
            len(self.words.starts),
        )


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into deduplication units. Case and whitespace are always normalised.

    Each non-blank line is a unit, or each block between blank lines if ``paragraphs`` is set. Lines or paragraphs
    shorter than ``min_bytes`` after normalisation are skipped.

    Duplicate passages of at least ``passage_words`` words are also removed in full. They are detected with n-grams
    of ``stretch_words`` words, so some shorter passages are removed too. Set ``passage_words=None`` to remove only
    whole lines or paragraphs.
    """

    paragraphs: bool = False
    min_bytes: int = 1
    passage_words: int | None = 50
    stretch_words: int = 32

    def __post_init__(self) -> None:
        if (
            self.passage_words is not None
            and not 2 <= self.stretch_words <= self.passage_words
        ):
            raise ValueError(
                "A stretch needs at least two words, and no more than a passage"
            )

    def of(self, texts: pa.Array) -> _UnitBatch:
        """Extract the units of each text."""
        words = Words.of(pc.utf8_lower(texts))
        lines = words.lines(line_feeds=2 if self.paragraphs else 1)
        long_enough = sum_per_row(words.ends - words.starts + 1, lines) > self.min_bytes
        starts = lines[:-1][long_enough]
        ends = lines[1:][long_enough]
        digests = words.digests(lines)[long_enough]
        if self.passage_words is not None:
            ngram_starts, hashes = _winnow(
                *words.windows(self.stretch_words),
                self.passage_words - self.stretch_words + 1,
            )
            starts = np.append(starts, ngram_starts)
            ends = np.append(ends, ngram_starts + self.stretch_words)
            digests = np.append(digests, hashes)
        order = np.argsort(starts, kind="stable")
        bounds = np.searchsorted(starts[order], words.bounds)
        return _UnitBatch(
            starts[order],
            ends[order],
            digests[order],
            order >= long_enough.sum(),
            bounds,
            words,
        )

    def around(self, units: _UnitBatch, unit_mask: np.ndarray) -> np.ndarray:
        """Return the start indices of windows near the selected n-grams. The radius covers every window of a passage."""
        words = units.words
        radius = self.passage_words - self.stretch_words
        starts = units.first_words[unit_mask & units.is_stretch]
        row_indices = words.owners[starts]
        min_starts = np.maximum(starts - radius, words.bounds[row_indices])
        max_starts = np.minimum(
            starts + radius, words.bounds[row_indices + 1] - self.stretch_words
        )
        return np.flatnonzero(
            _ranges_to_mask(min_starts, max_starts + 1, len(words.starts))
        )

    def fringe(self, units: _UnitBatch, is_duplicate: np.ndarray) -> np.ndarray:
        """Return the start indices of windows near duplicate n-grams that duplicate units do not fully cover."""
        starts = self.around(units, is_duplicate)
        covered_cumsum = lengths_to_offsets(units.covered(is_duplicate))
        return starts[
            covered_cumsum[starts + self.stretch_words] - covered_cumsum[starts]
            < self.stretch_words
        ]


def remove_duplicate_units(
    docs: DataFrame, config: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate units from ``docs`` (``doc_id``, ``text``), keeping the first by ``rank``, id and position.

    Returns ``doc_id``, ``n_units``, ``n_shared`` (units that occur more than once in the corpus), ``n_repeats`` (units
    removed), ``removed_chars``, the ``removed`` spans (code point offsets in the original text, end exclusive, including
    whitespace on one side) and the remaining ``text``. Passage edges are removed but not counted as units.

    Every row is returned, and null text stays null. Nulls sort first. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Other columns are ignored.
    """
    rank_cols = [] if rank is None else [rank.alias("rank")]
    texts = docs.select(*rank_cols, document_key().alias("document"), "text")
    order_cols = [
        *texts.columns[: len(rank_cols)],
        "document.doc_id",
        "document.variant",
    ]
    doc_key = F.struct("place.doc_id", "place.variant").alias("document")
    first_position = F.min(F.struct(*order_cols, "unit")).alias("place")
    has_duplicates = (F.count("*") > 1).alias("copied")
    first_occurrences = (
        _explode_units(texts, config)
        .groupBy("digest")
        .agg(first_position, has_duplicates)
    )
    # A partition rarely holds two units of the same document, so collect the lists only after the shuffle.
    retained_units = (
        first_occurrences.select(doc_key, "place.unit", "copied")
        .repartition("document")
        .groupBy("document")
        .agg(
            F.collect_list("unit").alias("own_units"),
            F.collect_list(F.when(F.col("copied"), F.col("unit"))).alias(
                "copied_units"
            ),
        )
    )
    texts = texts.join(retained_units, "document", "left")
    consumed_cols = ("text", "own_units")
    if config.passage_words is not None:
        retained_fringe = (
            _explode_shared_windows(texts, config)
            .groupBy("digest")
            .agg(F.min(F.struct(*order_cols, "word", "in_fringe")).alias("place"))
            .filter("place.in_fringe")
            .groupBy(doc_key)
            .agg(F.collect_list("place.word").alias("own_fringe"))
        )
        texts = texts.join(retained_fringe, "document", "left")
        consumed_cols = (*consumed_cols, "own_fringe")
    texts = texts.select(
        "document.doc_id",
        F.array_size("copied_units").alias("n_copied"),
        *consumed_cols,
    )
    deduplicated = with_computed_columns(
        texts.fillna(0, "n_copied"),
        lambda batch: _deduplicate_batch(batch, config),
        _RESULT_SCHEMA,
        consuming=consumed_cols,
    )
    n_shared = (F.col("n_copied") + F.col("n_repeats")).alias("n_shared")
    return deduplicated.select(
        "doc_id", "n_units", n_shared, "n_repeats", "removed_chars", "removed", "text"
    )


def _explode_units(texts: DataFrame, config: UnitConfig) -> DataFrame:
    """Explode ``text`` into one row per unit, with its index (``unit``) and ``digest``."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                units = config.of(chunk["text"])
                row_indices = offsets_to_row_indices(units.bounds)
                rows = chunk.drop_columns("text").take(row_indices)
                rows = rows.append_column(
                    "unit",
                    pa.array(
                        np.arange(len(row_indices)) - units.bounds[row_indices],
                        pa.int32(),
                    ),
                )
                yield rows.append_column(
                    "digest", pa.array(units.digests.view(np.int64))
                )

    return texts.mapInArrow(
        explode, texts.drop("text").schema.add("unit", "integer").add("digest", "long")
    )


def _explode_shared_windows(texts: DataFrame, config: UnitConfig) -> DataFrame:
    """Emit one row per window near a shared n-gram, dropping ``text`` and the unit lists.

    Only ``in_fringe`` windows still need a duplicate check, but any other window may be their first occurrence.
    """
    consumed_cols = ["text", "own_units", "copied_units"]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                units = config.of(chunk["text"])
                is_duplicate = ~_indices_to_mask(chunk["own_units"], units.bounds)
                starts = config.around(
                    units,
                    is_duplicate
                    | _indices_to_mask(chunk["copied_units"], units.bounds),
                )
                row_indices, (all_starts, hashes) = units.words.owners[
                    starts
                ], units.words.windows(config.stretch_words)
                rows = chunk.drop_columns(consumed_cols).take(row_indices)
                rows = rows.append_column(
                    "word",
                    pa.array(starts - units.words.bounds[row_indices], pa.int32()),
                )
                rows = rows.append_column(
                    "in_fringe",
                    pa.array(np.isin(starts, config.fringe(units, is_duplicate))),
                )
                yield rows.append_column(
                    "digest",
                    pa.array(
                        hashes[np.searchsorted(all_starts, starts)].view(np.int64)
                    ),
                )

    schema = (
        texts.drop(*consumed_cols)
        .schema.add("word", "integer")
        .add("in_fringe", "boolean")
        .add("digest", "long")
    )
    return map_batches(texts, explode, schema)


def _deduplicate_batch(batch: pa.RecordBatch, config: UnitConfig) -> Columns:
    texts = batch["text"]
    units, words = config.of(texts), Words.of(texts)
    is_duplicate = ~_indices_to_mask(batch["own_units"], units.bounds)
    removal_mask = units.covered(is_duplicate)
    if config.passage_words is not None:
        fringe_starts = config.fringe(units, is_duplicate)
        duplicate_starts = fringe_starts[
            ~_indices_to_mask(batch["own_fringe"], words.bounds)[fringe_starts]
        ]
        removal_mask |= _ranges_to_mask(
            duplicate_starts, duplicate_starts + config.stretch_words, len(removal_mask)
        )

    starts, ends, row_indices = _find_removal_spans(words, removal_mask)
    bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    cleaned = texts.to_pylist()
    for row in np.flatnonzero(np.diff(bounds)):
        spans = slice(bounds[row], bounds[row + 1])
        cleaned[row] = "".join(
            cleaned[row][a:b]
            for a, b in zip([0, *ends[spans]], [*starts[spans], None], strict=True)
        )
    return {
        "n_units": np.diff(units.bounds),
        "n_repeats": sum_per_row(is_duplicate, units.bounds),
        "removed_chars": sum_per_row(ends - starts, bounds),
        "removed": to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
        ),
        "text": cleaned,
    }


def _indices_to_mask(index_lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Convert lists of row-relative indices to a flat boolean mask."""
    indices, list_bounds = flatten_list_array(index_lists)
    mask = np.zeros(bounds[-1], bool)
    mask[bounds[offsets_to_row_indices(list_bounds)] + indices.to_numpy()] = True
    return mask


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas)[:-1] > 0


def _find_removal_spans(
    words: Words, removal_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and row of each run of masked words, including whitespace without merging lines."""
    is_text_start, is_line_start = np.zeros((2, len(removal_mask) + 1), bool)
    is_text_start[words.bounds], is_line_start[words.lines()] = True, True
    first_words = np.flatnonzero(
        removal_mask & (is_text_start[:-1] | ~np.roll(removal_mask, 1))
    )
    last_words = np.flatnonzero(
        removal_mask & (is_text_start[1:] | ~np.roll(removal_mask, -1))
    )
    include_leading = ~is_text_start[first_words] & (
        is_line_start[last_words + 1] | ~is_line_start[first_words]
    )
    include_trailing = ~include_leading & ~is_text_start[last_words + 1]
    starts = np.where(
        include_leading, words.ends[first_words - 1], words.starts[first_words]
    )
    ends = np.where(
        include_trailing,
        words.starts[last_words + include_trailing],
        words.ends[last_words],
    )

    row_indices = words.owners[first_words]
    continuations = np.flatnonzero(words.continuations())
    byte_offsets = words.text_starts[row_indices], starts, ends
    text_starts, starts, ends = (
        offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets
    )
    return starts - text_starts, ends - text_starts, row_indices


def _winnow(
    starts: np.ndarray, hashes: np.ndarray, run_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the windows with the minimum hash in any ``run_length`` consecutive windows of the same text."""
    if len(hashes) < run_length:
        return starts[:0], hashes[:0]
    minima = _sliding_reduce(np.minimum, hashes, run_length) * (
        starts[run_length - 1 :] - starts[: len(starts) - run_length + 1]
        == run_length - 1
    )
    selected = (
        _sliding_reduce(np.maximum, np.pad(minima, run_length - 1), run_length)
        == hashes
    )
    return starts[selected], hashes[selected]


def _sliding_reduce(
    reduce_fn: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reduce_fn(values[:-step], values[step:])
        covered = covered + step
    return values
