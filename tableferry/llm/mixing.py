"""Mix sources according to target weights, using only DataFrame functions.

The words of each source are concatenated and split into fixed-length blocks. Each output shard samples its number of
blocks per source from a multinomial distribution. A source's draws are numbered across shards and mapped to block
indices by a per-source pseudorandom permutation, so no block repeats until every block has been used. Sampling needs
only word counts; the text is joined in on demand.

All randomness comes from hashing the seed and the data, so results are stable across reruns, retries and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import bind_once
from tableferry.functions.numbers import trunc_div
from tableferry.llm.corpus import (
    deduplicate_by_key,
    shuffle_partitions,
    unwrap_rows,
    wrap_rows,
)
from tableferry.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from tableferry.operators.ordering import (
    RunningSum,
    with_row_number,
    with_running_aggregates,
)
from tableferry.session import ScratchSpace, written

SHUFFLE_ROUNDS = 64
_TICKETS_PER_CELL = 256


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The target size is ``scale`` times the corpus, with at most ``max_epochs`` epochs per source."""

    scale: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of ``docs``.

    ``placed`` holds each document's ``size`` and ``offset`` within its source, in words. ``slots`` has one row per
    output block: ``shard``, ``slot``, ``stream`` (the source), ``epoch``, ``block`` and ``length``.
    """

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the word range, ``start`` to ``end`` (exclusive), that each slot reads from each ``document``."""
        offset, size = F.col("offset"), F.col("size")
        blocks = F.sequence(
            trunc_div(offset, self.block_words),
            trunc_div(offset + size - 1, self.block_words),
        )
        doc_blocks = self.placed.filter(size > 0).withColumn("block", F.explode(blocks))
        block_start = F.col("block") * self.block_words - offset
        bounds = {
            "start": F.greatest(block_start, F.lit(0)),
            "end": F.least(block_start + F.col("length"), size),
        }
        spans = (
            doc_blocks.join(self.slots, ["stream", "block"])
            .withColumns(bounds)
            .filter(F.col("start") < F.col("end"))
        )
        return spans.select(
            "shard", "slot", "epoch", "document", "size", "offset", "start", "end"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words sampled (``taken``), and its source's ``source_size`` and ``target``."""
        sampled_counts = (
            self.spans()
            .groupBy("document")
            .agg(F.sum(F.col("end") - F.col("start")).alias("taken"))
        )
        doc_usage = self.placed.join(sampled_counts, "document", "left").fillna(
            0, "taken"
        )
        return doc_usage.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "document.source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training blocks: ``shard``, ``slot``, ``source`` and ``words``."""
        doc_spans = (
            self.spans()
            .groupBy("document")
            .agg(F.collect_list(F.struct("*")).alias("spans"))
        )
        spans_with_words = _map_spans(
            F.col("text"),
            WORD_PATTERN,
            lambda span, words: span.withField("words", words),
        )
        segments = self._with_texts(doc_spans).select(F.inline(spans_with_words))
        ordered_words = F.sort_array(F.collect_list(F.struct("offset", "words")))[
            "words"
        ]
        return segments.groupBy("shard", "slot", "document.source").agg(
            F.flatten(ordered_words).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per contiguous document span per epoch.

        A fully sampled document keeps its exact text, and a document sampled twice appears twice.
        """
        starts, ends = (F.sort_array(F.collect_list(name)) for name in ("start", "end"))
        merged_spans = F.arrays_zip(
            F.array_except(starts, ends).alias("start"),
            F.array_except(ends, starts).alias("end"),
        )
        doc_spans = (
            self.spans()
            .groupBy("document", "size", "epoch")
            .agg(merged_spans.alias("spans"))
        )
        is_full_doc = F.col("spans")[0]["end"] - F.col("spans")[0]["start"] == F.col(
            "size"
        )
        excerpts = _map_spans(
            F.col("text"),
            f"{WORD_PATTERN}{WHITESPACE_PATTERN}*",
            lambda _, words: F.array_join(words, ""),
        )
        texts = F.explode(F.when(is_full_doc, F.array("text")).otherwise(excerpts))
        return unwrap_rows(
            self._with_texts(doc_spans).select("row", texts.alias("text"))
        )

    def _with_texts(self, doc_spans: DataFrame) -> DataFrame:
        # Cast the join key to its exact stored type to avoid shuffling the text a second time.
        key = (
            _document_identity()
            .cast(doc_spans.schema["document"].dataType)
            .alias("document")
        )
        return deduplicate_by_key(wrap_rows(self.docs, key)).join(doc_spans, "document")


def mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mixture:
    """Sample a mixture of ``docs`` (``doc_id``, ``text``, ``source``) using ``weights`` (``source``, ``weight``).

    Sources contribute in proportion to their weights. If one reaches ``max_epochs``, its shortfall is redistributed
    to the others by weight. Each source's last sampled block is truncated to match its rounded target exactly; the
    block at the end of a source may also be partial.

    Null is a valid source. Sources without a positive weight are excluded, and multiple weights for one are summed.
    Null or blank text has size 0 and is never sampled. Rows with the same id, source and text count as one document.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        word_counts = docs.select(
            _document_identity().alias("document"), word_count("text").alias("size")
        )
        sizes = _assign_shuffle_buckets(
            scratch.written(word_counts.distinct()), config.seed
        )
        buckets = scratch.written(
            sizes.groupBy("stream", "lane").agg(F.sum("size").alias("lane_size"))
        )
        sources = buckets.groupBy("stream").agg(F.sum("lane_size").alias("source_size"))
        sources = scratch.written(
            _allocate_source_targets(sources, weights, config, scratch)
        )
        doc_offsets = written(
            _assign_word_offsets(sizes, buckets.join(sources, "stream"))
        )
        slots = written(_slots(sources, config, scratch))
    return Mixture(docs, doc_offsets, slots, config.block_words)


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    numbered = with_row_number(sources, [], ["unnamed", "source"], "number")
    return numbered.select(
        "source",
        F.lit(list(weights))[(F.col("number") - 1) % len(weights)].alias("weight"),
    )


def permuted(index: Column, count: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``count`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any count.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), count) - position, count)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _document_identity() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("variant"))


def _assign_shuffle_buckets(sizes: DataFrame, seed: int) -> DataFrame:
    """Assign each document a pseudorandom sort key and range bucket, so no task has to sort an entire source."""
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document"), 32)
    bucket = F.shiftright(sort_key * shuffle_partitions(sizes), 32)
    # Wrap the source in a struct to make the join key null-safe.
    return sizes.withColumns(
        {"stream": F.struct("document.source"), "lot": sort_key, "lane": bucket}
    )


def _assign_word_offsets(sizes: DataFrame, buckets: DataFrame) -> DataFrame:
    def sum_preceding(
        column: str, partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - F.col(column)

    buckets = buckets.withColumn(
        "lane_offset", sum_preceding("lane_size", ["stream"], ["lane"])
    )
    offset = F.col("lane_offset") + sum_preceding(
        "size", ["stream", "lane"], ["lot", "document"]
    )
    return sizes.join(buckets, ["stream", "lane"]).select(
        "document", "stream", "size", offset.alias("offset"), "source_size", "target"
    )


def _allocate_source_targets(
    sources: DataFrame, weights: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Allocate target word counts by water-filling: equal words per unit weight, capped at each source's limit.

    Sources saturate in order of limit / weight. Each source gives a candidate level by assuming that all preceding
    sources are saturated, and the actual level is the maximum of these candidates.
    """
    weight = F.col("weight")
    limit = F.col("source_size") * config.max_epochs
    grouped_weights = weights.filter(weight > 0).groupBy(
        F.struct("source").alias("stream")
    )
    sources = scratch.written(
        sources.join(
            grouped_weights.agg(F.sum(weight.cast("double")).alias("weight")),
            "stream",
            "left",
        )
    )
    total = config.scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    ranked = with_running_aggregates(
        sources.filter(weight > 0).withColumn("full_at", limit / weight),
        [],
        ["full_at", "stream"],
        before={"filled": RunningSum(limit)},
        after={"other_weights": RunningSum(weight)},
    )
    level = (
        ranked.agg(
            F.max((total - F.col("filled")) / (weight + F.col("other_weights")))
        ).first()[0]
        or 0.0
    )
    target = F.least(limit.cast("double"), F.coalesce(weight, F.lit(0.0)) * level)
    return sources.select("stream", "source_size", target.alias("target"))


def _slots(sources: DataFrame, config: MixConfig, scratch: ScratchSpace) -> DataFrame:
    target_words = F.round("target").cast("long")
    size = F.col("source_size")
    block_size = config.block_words
    n_blocks = trunc_div(size + block_size - 1, block_size)
    n_full = trunc_div(size, block_size)
    quota = trunc_div(target_words, size) * n_blocks + trunc_div(
        target_words % size + block_size - 1, block_size
    )
    draws = _assign_draws_to_shards(
        sources.filter(target_words > 0).withColumn("quota", quota), config, scratch
    )

    # Keep a source's partial block last in every epoch, so that all draws before it are full length.
    epoch = trunc_div("draw", n_blocks)
    index = F.col("draw") % n_blocks
    permutation_key = F.xxhash64(F.lit(config.seed), "stream", epoch)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "draw", "stream"), "stream", "draw"
    )
    return draws.withColumn("order", permutation_key).select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        epoch.alias("epoch"),
        F.when(index < n_full, permuted(index, n_full, F.col("order")))
        .otherwise(index)
        .alias("block"),
        F.least(
            F.lit(block_size),
            F.least(size, target_words - epoch * size) - index * block_size,
        ).alias("length"),
    )


def _assign_draws_to_shards(
    sources: DataFrame, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Number each source's draws from 0 to ``quota`` - 1 and assign each draw to a ``shard``.

    Sampled counts deviate from a quota by about its square root, so excess draws are dropped and any shortfall is
    distributed round-robin across the shards.
    """
    n_slots = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(math.ceil(n_slots / config.shard_blocks), 1)
    remainders = sources.withColumns(
        {"shard": F.lit(n_shards), "count": F.col("quota")}
    )
    counts = scratch.written(
        _multinomial_counts(sources, n_slots, config).unionByName(remainders)
    )
    counts = with_running_aggregates(
        counts, ["stream"], ["shard"], before={"first": RunningSum("count")}
    )
    first_draw, shard = F.col("first"), F.col("shard")
    draw_indices = F.sequence(
        first_draw, F.least(first_draw + F.col("count"), F.col("quota")) - 1
    )
    draws = counts.filter(first_draw < F.col("quota")).withColumn(
        "draw", F.explode(draw_indices)
    )
    fallback_shard = (
        F.pmod(F.xxhash64(F.lit(config.seed), "stream"), F.lit(n_shards))
        + F.col("draw")
    ) % n_shards
    return draws.withColumn(
        "shard", F.when(shard < n_shards, shard).otherwise(fallback_shard)
    )


def _multinomial_counts(
    sources: DataFrame, n_slots: int, config: MixConfig
) -> DataFrame:
    """Sample a source for each slot with replacement, weighted by quota, and count draws per source and shard."""
    range_start = F.col("first_ticket")
    sample = F.col("ticket")
    range_end = range_start + F.col("quota") - 1
    bins = F.sequence(
        trunc_div(range_start, _TICKETS_PER_CELL),
        trunc_div(range_end, _TICKETS_PER_CELL),
    )
    source_ranges = with_running_aggregates(
        sources, [], ["stream"], before={"first_ticket": RunningSum("quota")}
    )
    samples = sources.sparkSession.range(n_slots).select(
        trunc_div("id", config.shard_blocks).alias("shard"),
        F.pmod(F.xxhash64(F.lit(config.seed), "id"), F.lit(n_slots)).alias("ticket"),
    )
    return (
        samples.withColumn("cell", trunc_div(sample, _TICKETS_PER_CELL))
        .join(source_ranges.withColumn("cell", F.explode(bins)), "cell")
        .filter(sample.between(range_start, range_end))
        .groupBy(*sources.columns, "shard")
        .count()
    )


def _map_spans(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(span, span_words)`` to each element of the row's ``spans``."""

    def transform_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: func(
                span, F.slice(words, span["start"] + 1, span["end"] - span["start"])
            ),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), transform_spans)
