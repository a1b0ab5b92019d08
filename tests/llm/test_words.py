"""Test word hashing, batch splitting and Elias-Fano encoding against plain Python."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tableferry.llm import corpus, elias_fano
from tableferry.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, words_of

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text("ab é\n\t\x00", max_size=30)
    | st.text("ab", min_size=60, max_size=70),
    min_size=1,
)


def assert_one_to_one(hashes, values):
    assert (
        len(set(zip(hashes.tolist(), values, strict=True)))
        == len(set(hashes.tolist()))
        == len(set(values))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 7))
@example(EDGE_CASE_TEXTS, 3)
def test_ngram_and_line_hashes_are_consistent_and_collision_free(texts, size):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized_texts = list(map(words_of, texts))
    assert np.diff(words.bounds).tolist() == list(map(len, tokenized_texts))
    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in tokenized_texts
        for i in range(len(tokens) - size + 1)
    ]
    assert_one_to_one(words.windows(size)[1], ngrams)
    lines = [
        tuple(words_of(line))
        for text in texts
        for line in (text or "").split("\n")
        if words_of(line)
    ]
    assert_one_to_one(words.digests(words.lines()), lines)


def test_split_batch_splits_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(corpus, "BATCH_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", None, "x" * 50, "", "efghijkl", "m"]})
    assert [len(chunk) for chunk in corpus.split_batch(batch)] == [3, 2, 1]
    assert list(corpus.split_batch(batch.slice(0, 0))) == []


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**63 - 1), max_size=400))
@example([*range(300), 10**12, *[10**12] * 300])
def test_elias_fano_round_trip_and_random_access(values):
    values.sort()
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded.all().tolist() == values
    assert encoded.at(np.arange(len(encoded))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_close_to_entropy_bound():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 700, 20_000))
    assert 8 * len(elias_fano.encode(boundaries)) / len(boundaries) < 2.4 + math.log2(
        700
    )


def test_elias_fano_rejects_invalid_values_and_out_of_range_index():
    for values in pairwise([-1, 5, 4]):
        with pytest.raises(ValueError):
            elias_fano.encode(values)
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1, 2])).at([2])
