"""Shared tokenization utilities: vocabulary path resolution and token ID caching."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession

from tableferry.llm.arrays import to_list_array, lengths_to_offsets, flatten_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_CACHE_ENTRY_DTYPE = np.dtype(
    [("check", np.int64), ("start", np.int32), ("count", np.int32)]
)


def vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(directory, filename)


def cache_per_worker[T](spark: SparkSession, tokenizer: T) -> Callable[[], T]:
    """Return a getter for one shared tokenizer instance per Python worker, so its cache persists across tasks."""
    worker_cache = spark.sparkContext.broadcast({})
    return lambda: worker_cache.value.setdefault(None, tokenizer)


class TokenIdCache:
    """Direct-mapped cache from pre-tokens to token IDs, populated on a miss. Most pre-tokens in a corpus are repeats.

    One half of a pre-token's 128-bit hash selects its slot; the other is a fingerprint that detects slot collisions.
    """

    def __init__(
        self, encode: Callable[[Sequence[bytes]], Iterable[Sequence[int]]], slots: int
    ) -> None:
        """``encode`` returns the token IDs of each uncached UTF-8 pre-token. A slot uses at most about 24 bytes."""
        self._encode, self._size = encode, slots
        self._forget()

    def ids_of(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token IDs of each text, given as a list of pre-tokens."""
        pretokens, text_offsets = flatten_list_array(texts)
        dict_array = pretokens.cast(pa.binary()).dictionary_encode()
        entries = self._entries(
            dict_array.dictionary.to_numpy(zero_copy_only=False)
        ).take(dict_array.indices.to_numpy())
        id_offsets = lengths_to_offsets(entries["count"])
        gather_indices = np.arange(id_offsets[-1]) + np.repeat(
            entries["start"] - id_offsets[:-1], entries["count"]
        )
        return to_list_array(
            np.frombuffer(self._ids, np.int32)[gather_indices], id_offsets[text_offsets]
        )

    def _entries(self, pretokens: np.ndarray) -> np.ndarray:
        """Return the cache entries for distinct pre-tokens, encoding and caching any misses."""
        if len(self._ids) > 2 * self._size:
            self._forget()
        slot_hashes, fingerprints = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, pretokens)), np.int64)
            .reshape(-1, 2)
            .T
        )
        entries = self._slots.take(slot_hashes % self._size)
        misses = np.flatnonzero(entries["check"] != fingerprints)
        ids, offsets = flatten_list_array(
            pa.array(list(self._encode(pretokens[misses])), pa.list_(pa.int32()))
        )
        entries[misses] = np.rec.fromarrays(
            [fingerprints[misses], len(self._ids) + offsets[:-1], np.diff(offsets)],
            _CACHE_ENTRY_DTYPE,
        )
        self._slots[slot_hashes[misses] % self._size] = entries[misses]
        self._ids.frombytes(ids.to_numpy().tobytes())
        return entries

    def _forget(self) -> None:
        self._slots, self._ids = np.zeros(self._size, _CACHE_ENTRY_DTYPE), array("i")
