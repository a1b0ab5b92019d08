"""Write and read a corpus as a single token ID array with Elias-Fano encoded document boundaries.

The array is split at document boundaries into *segments* of a few hundred thousand tokens. The output directory
contains two Parquet tables:

``segments``
    ``part`` and ``offset`` (the partition ID and the segment's token offset within that partition), ``n_ids``,
    ``doc_ids`` with their ``lowest_doc_id`` and ``highest_doc_id``, ``id_bytes`` (2 or 4), the concatenated
    little-endian ``ids``, and their ``boundaries``, which take about 12 bits per document versus 64 for plain offsets.
``parts``
    ``part`` and ``part_start``, the token count of all preceding partitions. This table is written last, so it also
    serves as a completion marker.

Parquet is only a container format here; it lets Spark commit each task's output exactly once on any file system.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from tableferry.llm import elias_fano
from tableferry.llm.arrays import to_list_array, lengths_to_offsets, flatten_list_array
from tableferry.llm.corpus import (
    Columns,
    arrow_schema,
    broadcast_if_small,
    map_batches,
    split_batch,
)
from tableferry.llm.token_ids import TokenIdCache, cache_per_worker
from tableferry.llm.words import Words
from tableferry.operators.ordering import RunningSum, with_running_aggregates

_SEGMENTS_SCHEMA = (
    "part int, offset long, n_ids long, doc_ids array<long>, lowest_doc_id long, highest_doc_id long, "
    "id_bytes int, ids binary, boundaries binary"
)
_PARTS_SCHEMA = "part int, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids array<int>"

_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1 << 22

# Rows are large, so check the row group size after every row and keep each group small enough to fit in reader memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TextEncoder:
    """Wrapper around a Hugging Face tokenizer, built from its JSON ``definition``.

    ``by_word`` caches token IDs per distinct word. Enable it only if the tokenizer drops whitespace and encodes each
    word independently. ``uncased`` additionally lets "Word," and "word" share a cache entry. Enable it only if the
    tokenizer also lowercases, splits punctuation from letters, and passes a-z words to its model unchanged. Under
    these conditions, neither option changes the token IDs.
    """

    definition: str
    by_word: bool = False
    uncased: bool = False

    @classmethod
    def from_file(
        cls, path: Path | str, by_word: bool = False, uncased: bool = False
    ) -> TextEncoder:
        """Load the tokenizer definition on the driver so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), by_word, uncased)

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.by_word, self.uncased)

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, without truncation or added special tokens."""
        if self.by_word:
            return self._words.ids_of(
                pc.ascii_split_whitespace(
                    _normalize_texts(texts) if self.uncased else texts
                )
            )
        return pa.array(
            [self._encode(text or "").ids for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> TokenIdCache:
        return TokenIdCache(self._ids_of_words, _WORD_CACHE_SIZE)

    def _ids_of_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Encode words, skipping normalization and pre-tokenization where possible, as they cost more than merging."""
        normalized = {
            word for word in words if self.uncased and word.isalpha() and word.islower()
        }
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = self._ids_in_bulk(
            word for word in words if word not in normalized
        )
        return (
            (
                [token.id for token in tokenize(word.decode())]
                if word in normalized
                else next(fallback_ids)
            )
            for word in words
        )

    def _ids_in_bulk(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """Encode words in space-joined batches to amortize call overhead, then split the IDs by token offset."""
        for batch in batched(map(bytes.decode, words), _WORDS_PER_CALL):
            encoding = self._encode(" ".join(batch))
            ids, starts = encoding.ids, [start for start, _ in encoding.offsets]
            offsets = np.searchsorted(
                starts, lengths_to_offsets([len(word) + 1 for word in batch])
            ).tolist()
            yield from (ids[start:end] for start, end in pairwise(offsets))


def write_token_files(
    docs: DataFrame, output_dir: str, encoder: TextEncoder, eos_token_id: int
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the IDs to a new directory in ``doc_id`` order.

    Null text is treated as empty and yields only the EOS token. No rows are dropped: null document IDs sort first,
    and ties are broken by text. Other columns are ignored. Fails if the directory already contains segments.
    """
    output_schema = arrow_schema(_SEGMENTS_SCHEMA)
    get_encoder = cache_per_worker(docs.sparkSession, encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for chunk in split_batch(batch):
                segment = _encode_segment(
                    chunk["doc_id"], get_encoder().ids_of(chunk["text"]), eos_token_id
                )
                position = {"part": chunk["part"][0].as_py(), "offset": offset}
                yield pa.RecordBatch.from_pylist(
                    [{**position, **segment}], output_schema
                )
                offset += segment["n_ids"]

    # Sort before tokenizing, because range partitioning evaluates its input a second time to sample the bounds.
    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "text").withColumn(
        "part", F.spark_partition_id()
    )
    map_batches(sorted_docs, encode_partition, _SEGMENTS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{output_dir}/segments")

    part_sizes = (
        _read_segments(docs.sparkSession, output_dir)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    part_offsets = with_running_aggregates(
        part_sizes, [], ["part"], before={"part_start": RunningSum("n_ids")}
    )
    part_offsets.select("part", "part_start").write.parquet(f"{output_dir}/parts")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read tokenized documents, optionally filtering to ``doc_ids`` and pruning segments that cannot contain them.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, including the EOS token.
    """
    output_schema = arrow_schema(_DOCUMENTS_SCHEMA)
    requested_ids = None if doc_ids is None else pa.array(doc_ids, pa.int64())

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield pa.RecordBatch.from_pydict(
                    _decode_segment(batch.slice(i, 1).to_pylist()[0], requested_ids),
                    output_schema,
                )

    segments = _read_segments(spark, input_dir)
    if doc_ids is not None:
        min_id = F.col("lowest_doc_id")
        max_id = F.col("highest_doc_id")
        in_range = (max_id >= min(doc_ids, default=0)) & (
            min_id <= max(doc_ids, default=0)
        )
        doc_ids_col = F.lit(list(doc_ids)).cast("array<long>")
        segments = segments.filter(
            in_range
            & F.exists(doc_ids_col, lambda doc_id: doc_id.between(min_id, max_id))
        )
    part_offsets = broadcast_if_small(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{input_dir}/parts")
    )
    return map_batches(
        segments.join(part_offsets, "part"), decode_partition, _DOCUMENTS_SCHEMA
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial A-Z and insert a space between a-z and word-final punctuation."""
    words = Words.of(texts)
    data = words.data.copy()
    first_pos = words.starts
    last_pos = words.ends - 1
    # A following character above U+00FF may be a combining accent, which composes with only one case of some letters.
    should_lowercase = (
        (data[first_pos] >= ord("A"))
        & (data[first_pos] <= ord("Z"))
        & (data[first_pos + 1] <= "\xff".encode()[0])
    )
    data[first_pos[should_lowercase]] += ord("a") - ord("A")
    follows_letter = (data[last_pos - 1] >= ord("a")) & (data[last_pos - 1] <= ord("z"))
    punct_pos = last_pos[follows_letter & np.isin(data[last_pos], list(b".,;:!?"))]
    offsets = (
        words.text_starts + np.searchsorted(punct_pos, words.text_starts)
    ).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts),
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(data, punct_pos, ord(" "))),
    )


def _read_segments(spark: SparkSession, directory: str) -> DataFrame:
    return spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{directory}/segments")


def _encode_segment(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_token_id: int
) -> Columns:
    flat_ids, offsets = flatten_list_array(token_ids)
    ids = np.insert(flat_ids.to_numpy(), offsets[1:], eos_token_id)
    id_bytes = 2 if ids.max() < 1 << 16 else 4
    return {
        "n_ids": len(ids),
        "doc_ids": doc_ids.to_pylist(),
        "lowest_doc_id": pc.min(doc_ids).as_py(),
        "highest_doc_id": pc.max(doc_ids).as_py(),
        "id_bytes": id_bytes,
        "ids": ids.astype(f"<u{id_bytes}").tobytes(),
        "boundaries": elias_fano.encode(offsets + np.arange(len(offsets))),
    }


def _decode_segment(segment: Columns, requested_ids: pa.Array | None) -> Columns:
    doc_ids = pa.array(segment["doc_ids"], pa.int64())
    doc_indices = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(doc_ids, requested_ids))
    )
    boundaries = elias_fano.EliasFano(segment["boundaries"])
    starts = boundaries.at(doc_indices)
    lengths = boundaries.at(doc_indices + 1) - starts
    all_ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")
    ids = np.concatenate(
        [
            all_ids[:0],
            *(
                all_ids[start : start + n]
                for start, n in zip(starts, lengths, strict=True)
            ),
        ]
    )
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": segment["part_start"] + segment["offset"] + starts,
        "n_tokens": lengths,
        "ids": to_list_array(ids.astype(np.int32), lengths_to_offsets(lengths)),
    }
