"""Classify document quality using two heuristic rules and boosted trees over text statistics.

The trees are trained on a bounded sample of labelled documents. Inference is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm import boosting
from tableferry.llm.arrays import (
    flatten_list_array,
    count_occurrences_per_row,
    offsets_to_row_indices,
    sum_per_row,
)
from tableferry.llm.corpus import (
    Columns,
    map_batches,
    split_batch,
    with_computed_columns,
)
from tableferry.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Ratio features as (numerator, denominator, monotonic constraint): -1 can only lower the score, 1 only raise it.
FEATURES = (
    ("word_chars", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_lines", "n_words", 0),
    ("n_single_words", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_closed_lines", "n_lines", 1),
)

_PREDICTION_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


@dataclass(frozen=True)
class QualityModel:
    """Keeps texts with at least ``min_words``, at most ``max_repeat_percent`` repeats and a score >= ``threshold``."""

    forest: boosting.TreeEnsemble
    threshold: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def verdicts(self, texts: pa.Array) -> Columns:
        """Return each text's statistics along with ``base_failed``, ``quality`` and ``kept``."""
        stats = compute_text_stats(texts)
        is_repetitive = (
            100 * stats["n_repeat_words"] > self.max_repeat_percent * stats["n_words"]
        )
        fails_rules = (stats["n_words"] < self.min_words) | is_repetitive
        scores = self.forest.probabilities(build_features(stats))
        return {
            **stats,
            "base_failed": fails_rules,
            "quality": scores,
            "kept": ~fails_rules & (scores >= self.threshold),
        }


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> QualityModel:
    """Train the trees on ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality``: 1 is good).

    At most ``max_examples`` labels are used, sampled by a hash of the id; the driver collects features, not texts.
    Labels with a null are ignored and rows are deduplicated. With no examples, only the heuristic rules apply.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels = (
        labels.select("doc_id", (F.col("quality").cast("int") > 0).alias("good"))
        .dropna()
        .distinct()
    )
    sample = docs.select("doc_id", "text").join(
        F.broadcast(valid_labels.orderBy(sample_key, "good").limit(max_examples)),
        "doc_id",
    )
    featurized = with_computed_columns(
        sample,
        lambda batch: {
            "features": build_features(compute_text_stats(batch["text"])).tolist()
        },
        "features array<double>",
    )
    examples = (
        featurized.distinct()
        .orderBy(sample_key, "good", "features")
        .limit(max_examples)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    monotonic_constraints = [constraint for *_, constraint in FEATURES]
    return QualityModel(
        boosting.fit(
            features, examples["good"].to_numpy(), monotonic_constraints, params
        )
    )


def predict_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, the first five ``compute_text_stats`` counts, ``base_failed``, ``kept`` and ``quality``.

    A null text has no words and so fails the rules. Each row is scored independently, so ids may be null or duplicated.
    """
    return with_computed_columns(
        docs.select("doc_id", "text"),
        lambda batch: model.verdicts(batch["text"]),
        _PREDICTION_SCHEMA,
    )


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that ``predict_quality`` keeps, with all columns unchanged."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield chunk.filter(model.verdicts(chunk["text"])["kept"])

    return map_batches(docs, filter_batches, docs.schema)


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word, line and character counts over each full text.

    Returns ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once in the text). The
    remaining counts are inputs to the trees: non-blank lines, lines with terminal punctuation, words of up to three
    bytes, words that occur only once, and ASCII uppercase letters, digits and exclamation marks.
    """
    words = Words.of(texts)
    data = words.data
    lengths = words.ends - words.starts
    line_end_words = words.lines()[1:] - 1
    ends_sentence = np.isin(data[words.ends[line_end_words] - 1], list(b'.?"'))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_per_row(lengths, words.bounds)
        - words.count_bytes(words.continuations()),
        "n_symbols": words.count_bytes(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": sum_per_row(_in_repeated_window(words), words.bounds),
        "n_lines": np.bincount(words.owners[line_end_words], minlength=len(texts)),
        "n_closed_lines": np.bincount(
            words.owners[line_end_words[ends_sentence]], minlength=len(texts)
        ),
        "n_short_words": sum_per_row(lengths <= 3, words.bounds),
        "n_single_words": sum_per_row(
            count_occurrences_per_row(words.hashes, words.owners) == 1, words.bounds
        ),
        "n_capitals": words.count_bytes((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": words.count_bytes((data >= ord("0")) & (data <= ord("9"))),
        "n_exclamations": words.count_bytes(data == ord("!")),
    }


def build_features(stats: Columns) -> np.ndarray:
    """Return one row of ``FEATURES`` per text; a ratio with a zero denominator is 0."""
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    repeated_starts = window_starts[
        count_occurrences_per_row(hashes, words.owners[window_starts]) > 1
    ]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, offsets = flatten_list_array(pc.split_pattern(texts, "\n"))
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    row_indices = offsets_to_row_indices(offsets)[is_non_blank]
    line_codes = lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    first_occurrences = np.unique(
        row_indices * len(lines) + line_codes, return_index=True
    )[1]
    return np.bincount(np.delete(row_indices, first_occurrences), minlength=len(texts))
