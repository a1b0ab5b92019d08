"""Score documents using an n-gram model with stupid backoff (Brants et al., "Large language models in MT", 2007).

    S(word | context) = count(context word) / count(context)     if that n-gram was seen,
                        BACKOFF * S(word | shorter context)      otherwise.

No task loads the full model. Documents are exploded into n-grams, which are joined to a count table
partitioned by n-gram hash, and the log scores are summed per document.

One row per n-gram would make the shuffles many times larger than the corpus. Instead, documents are grouped into
*blocks*, and each block deduplicates its n-grams and emits one packed row per partition. This also avoids hot keys:
even the most frequent word has only one entry per block. A task processes one block or partition at a time, and
their number scales with the corpus, so task memory does not grow with corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm import elias_fano
from tableferry.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    offsets_to_row_indices,
)
from tableferry.llm.corpus import (
    Columns,
    arrow_schema,
    shuffle_partitions,
    split_batch,
    with_computed_columns,
)
from tableferry.llm.words import Words

BACKOFF = 0.4
BLOCK_BYTES = 8 << 20

# Spark tracks every mapper-reducer pair in a shuffle, so above this limit each task processes several blocks.
MOST_TASKS = 1 << 14

# N-grams are keyed by a hash of this many bits. In a table of 10^12, one in 70,000 collides and shares a count.
KEY_BITS = 56

_BEGIN, _END = 1, 2
_COUNTS = "partition int, keys binary, counts binary"
_EXPLODED = f"block int, {_COUNTS}"
_MATCHES = "block int, partition int, counts binary"


@dataclass(frozen=True)
class NgramCounts:
    """Corpus counts of all n-grams up to ``order``. ``table`` has one row per partition and can be saved."""

    table: DataFrame
    order: int
    partitions: int


def count_ngrams(corpus: DataFrame, order: int = 3) -> NgramCounts:
    """Count the n-grams of lower-cased words in ``text``, wrapping each text in begin and end markers.

    Null text is treated as empty, and duplicate rows are each counted.
    """
    n_partitions = _estimate_num_blocks(corpus)
    ngrams = _count_block_ngrams(
        _group_into_blocks(corpus, n_partitions), order, n_partitions
    )
    return NgramCounts(
        _merge_block_counts(
            _repartition_round_robin(ngrams, "partition", n_partitions), at_least=1
        ),
        order,
        n_partitions,
    )


def score(docs: DataFrame, model: NgramCounts) -> DataFrame:
    """Score each row (``doc_id``, ``text``) against the n-gram counts of another corpus.

    Returns ``doc_id``, ``n_tokens`` (words plus the end marker), ``n_unknown`` (out-of-vocabulary tokens, scored as
    if seen once), ``n_matched`` (tokens whose highest-order n-gram was seen), ``log10_score`` and ``perplexity``.
    Null or empty text is scored on its end marker alone. IDs are passed through, so they may be null or duplicated.
    """
    n_blocks = _estimate_num_blocks(docs)
    blocks = _group_into_blocks(docs, n_blocks)
    # Replicate a small model so that no partition serves more blocks than the model was built from.
    n_replicas = math.ceil(n_blocks / model.partitions)
    count_table = model.table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    ).select(
        (F.col("partition") + F.col("copy") * model.partitions).alias("partition"),
        "keys",
        "counts",
    )
    matches = _join_counts(
        _count_block_ngrams(blocks, model.order, model.partitions),
        count_table,
        n_replicas * model.partitions,
    )
    return _score_documents(
        blocks,
        _repartition_round_robin(matches, "block", n_blocks),
        model.order,
        leave_out=False,
    )


def score_leave_one_out(docs: DataFrame, order: int = 3) -> DataFrame:
    """Like ``score``, but score each row against all other rows. Duplicates and boilerplate score high, noise low."""
    n_blocks = _estimate_num_blocks(docs)
    blocks = _group_into_blocks(docs, n_blocks)
    ngrams = _repartition_round_robin(
        _count_block_ngrams(blocks, order, n_blocks), "partition", n_blocks
    )
    # A singleton n-gram is only looked up by its own document, so pruning it does not change any score.
    matches = _join_counts(ngrams, _merge_block_counts(ngrams, at_least=2), n_blocks)
    return _score_documents(
        blocks,
        _repartition_round_robin(matches, "block", n_blocks),
        order,
        leave_out=True,
    )


def _estimate_num_blocks(docs: DataFrame) -> int:
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    return max(math.ceil(total_bytes / BLOCK_BYTES), shuffle_partitions(docs))


def _repartition_round_robin(rows: DataFrame, id_column: str, count: int) -> DataFrame:
    """Assign ``count`` numbered blocks or partitions to tasks round-robin, which balances better than hashing."""
    return rows.repartitionById(
        min(count, max(MOST_TASKS, shuffle_partitions(rows))), id_column
    )


def _group_into_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Compress texts and partition by block. Both consumers reuse this shuffle; blocks are stable across retries."""

    def compress(batch: pa.RecordBatch) -> Columns:
        texts = pc.utf8_lower(batch["text"].fill_null("")).cast(pa.binary()).to_pylist()
        return {"body": list(map(zstandard.ZstdCompressor().compress, texts))}

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    docs_with_block = docs.select("doc_id", "text", block_id.alias("block"))
    return _repartition_round_robin(
        with_computed_columns(docs_with_block, compress, "body binary"),
        "block",
        n_blocks,
    )


def _count_block_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    """Count each distinct n-gram per block and split the counts into partitions by hash range."""
    if order < 1:
        raise ValueError("The order of a model is at least 1")
    schema = arrow_schema(_EXPLODED)

    def explode_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        keys, counts = _count_unique(list(_ngram_keys(*_tokens(block), order)))
        partition_ids = (
            keys // -(-(1 << KEY_BITS) // n_partitions)
            + block_id // n_partitions * n_partitions
        )
        rows = [
            {
                "block": block_id,
                **_build_counts_row(
                    partition_ids[start], keys[start:end], counts[start:end]
                ),
            }
            for start, end in pairwise(_run_offsets(partition_ids))
        ]
        return pa.Table.from_pylist(rows, schema)

    return blocks.groupBy("block").applyInArrow(explode_block, _EXPLODED)


def _merge_block_counts(ngrams: DataFrame, at_least: int) -> DataFrame:
    """Build the count table by summing each partition across blocks, dropping counts below ``at_least``."""
    schema = arrow_schema(_COUNTS)

    def sum_counts(rows: pa.Table) -> pa.Table:
        keys, counts = _entries(rows)
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        run_starts = _run_offsets(keys)[:-1]
        totals = np.add.reduceat(counts[sort_indices], run_starts)
        is_frequent = totals >= at_least
        return pa.Table.from_pylist(
            [
                _build_counts_row(
                    rows["partition"][0].as_py(),
                    keys[run_starts[is_frequent]],
                    totals[is_frequent],
                )
            ],
            schema,
        )

    return ngrams.groupBy("partition").applyInArrow(sum_counts, _COUNTS)


def _join_counts(
    ngrams: DataFrame, count_table: DataFrame, n_partitions: int
) -> DataFrame:
    """Left-join n-grams to the count table. Return counts without their keys, in key order, with 0 if unmatched."""
    schema = arrow_schema(_MATCHES)

    def join_partition(queries: pa.Table, count_rows: pa.Table) -> pa.Table:
        keys, counts = _entries(count_rows)
        keys = np.append(keys, 1 << KEY_BITS)
        counts = np.append(counts, 0)
        matched_counts = []
        for encoded in queries["keys"]:
            query_keys = elias_fano.EliasFano(encoded.as_py()).all()
            indices = np.searchsorted(keys, query_keys)
            matched_counts.append(
                _compress_counts(
                    np.where(keys[indices] == query_keys, counts[indices], 0)
                )
            )
        return pa.table(
            {
                "block": queries["block"],
                "partition": queries["partition"],
                "counts": matched_counts,
            },
            schema,
        )

    grouped_ngrams, grouped_counts = (
        _repartition_round_robin(df, "partition", n_partitions).groupBy("partition")
        for df in (ngrams, count_table)
    )
    return grouped_ngrams.cogroup(grouped_counts).applyInArrow(join_partition, _MATCHES)


def _score_documents(
    blocks: DataFrame, matches: DataFrame, order: int, leave_out: bool
) -> DataFrame:
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_unknown long, n_matched long, log10_score double"

    def score_block(block: pa.Table, block_matches: pa.Table) -> pa.Table:
        tokens, offsets = _tokens(block)
        keys_by_length = list(_ngram_keys(tokens, offsets, order))
        keys = _count_unique(keys_by_length)[0]
        counts = np.concatenate(
            [
                _decompress_counts(compressed.as_py())
                for compressed in block_matches.sort_by("partition")["counts"]
            ]
        )

        counts_by_length = (
            _lookup_counts(ngrams, keys, counts, offsets if leave_out else None)
            for ngrams in keys_by_length
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                **_compute_backoff_scores(counts_by_length, offsets),
            }
        )

    scores = (
        blocks.groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("log10_score") / F.col("n_tokens"))
    )


def _lookup_counts(
    ngrams: np.ndarray, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray | None
) -> np.ndarray:
    """Look up each n-gram's count. If document ``offsets`` are given, exclude occurrences in its own document."""
    sort_indices = np.argsort(ngrams)
    ngram_counts = np.empty_like(ngrams)
    key_indices = np.searchsorted(keys, ngrams[sort_indices])
    in_doc_counts = 0
    if offsets is not None:
        # Break ties by position so that equal n-grams from the same document are adjacent.
        sort_indices = np.sort(key_indices << 32 | sort_indices) & 0xFFFFFFFF
        run_lengths = np.diff(
            _run_offsets(
                key_indices << 32 | offsets_to_row_indices(offsets)[sort_indices]
            )
        )
        in_doc_counts = np.repeat(run_lengths, run_lengths)
    ngram_counts[sort_indices] = np.maximum(counts[key_indices] - in_doc_counts, 0)
    return ngram_counts


def _compute_backoff_scores(
    counts: Iterator[np.ndarray], offsets: np.ndarray
) -> Columns:
    """Sum log scores per document, given the counts of the n-grams of length 0, 1, ... ending at each token."""
    total = next(counts)
    lower_order_counts = next(counts)
    is_unknown = lower_order_counts == 0
    scores = np.maximum(lower_order_counts, 1) / np.maximum(total, 1)
    for ngram_counts in counts:
        context_counts = np.maximum(np.roll(lower_order_counts, 1), ngram_counts)
        scores = np.divide(
            ngram_counts, context_counts, out=scores * BACKOFF, where=ngram_counts > 0
        )
        lower_order_counts = ngram_counts

    def sum_excluding_begin_markers(values: np.ndarray) -> np.ndarray:
        values[offsets[:-1]] = 0
        return np.add.reduceat(values, offsets[:-1])

    return {
        "n_tokens": np.diff(offsets) - 1,
        "n_unknown": sum_excluding_begin_markers(is_unknown.astype(np.int64)),
        "n_matched": sum_excluding_begin_markers(
            (lower_order_counts > 0).astype(np.int64)
        ),
        "log10_score": sum_excluding_begin_markers(np.log10(scores)),
    }


def _tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes, with begin and end markers around each text, and the document offsets."""
    decompress = zstandard.ZstdDecompressor().decompress
    texts = pa.record_batch(
        {
            "text": pa.array(
                [decompress(body.as_py()) for body in block["body"]], pa.string()
            )
        }
    )
    tokens, lengths = [], []
    for batch in split_batch(texts):
        words = Words.of(batch["text"])
        tokens.append(
            np.insert(
                words.hashes,
                np.repeat(words.bounds, 2)[1:-1],
                np.tile([_BEGIN, _END], len(batch)),
            )
        )
        lengths.append(np.diff(words.bounds) + 2)
    return np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))


def _ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For each length from 0, yield the keys of the n-grams ending at each token, left-padded with begin markers.

    The empty n-gram ends at every token, so its count is the size of the corpus.
    """
    hashes = np.zeros_like(tokens)
    yield hashes.view(np.int64)
    for length in range(order):
        context_hashes = np.roll(hashes, 1)
        context_hashes[offsets[:-1]] = length
        hashes = combine_hashes(context_hashes, tokens)
        yield (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)


def _count_unique(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    merged = np.concatenate(keys)
    merged.sort()
    run_offsets = _run_offsets(merged)
    return merged[run_offsets[:-1]], np.diff(run_offsets)


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def _build_counts_row(partition: int, keys: np.ndarray, counts: np.ndarray) -> Columns:
    return {
        "partition": partition,
        "keys": elias_fano.encode(keys),
        "counts": _compress_counts(counts),
    }


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    empty = np.zeros(0, np.int64)
    keys = np.concatenate(
        [
            empty,
            *(elias_fano.EliasFano(encoded.as_py()).all() for encoded in rows["keys"]),
        ]
    )
    return keys, np.concatenate(
        [
            empty,
            *(_decompress_counts(compressed.as_py()) for compressed in rows["counts"]),
        ]
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    """Compress counts after grouping their bytes by position (byte shuffling), since most high bytes are zero."""
    return zstandard.compress(
        counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.tobytes(),
        "<i8",
    )
