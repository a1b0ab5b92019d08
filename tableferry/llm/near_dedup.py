"""Cluster near-duplicate documents using MinHash LSH with tensored banding, verifying each edge on full shingle sets.

Two documents are candidates if they share a *bucket*, the key of one LSH table. Buckets can be huge, so candidate
pairs are never materialized, but none is dropped:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each remaining candidate is assigned to the *pivot* that leads most of its buckets. A pivot's candidates are
   partitioned into *blocks* of bounded size, and one task resolves all candidates within a block. This connects most
   clusters, regardless of size.
3. Buckets that still span multiple blocks and clusters are unresolved. An exact count prunes most of their documents,
   such as those that only share boilerplate, for having too many unique shingles to match. The rest are replicated to
   the blocks in their unresolved buckets and compared there.
4. The resulting edges, a few per document, are merged into connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.numbers import trunc_div
from tableferry.llm.components import connected_components
from tableferry.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_key,
    unwrap_rows,
    with_computed_columns,
    wrap_rows,
)
from tableferry.llm.minhash import MinHash
from tableferry.operators.skew import (
    hot_key_join,
    two_sided_salted_join,
    with_group_aggregates,
)
from tableferry.session import ScratchSpace, written

# Target number of shingles per block. Each document counts as its shingles plus a fixed overhead.
BLOCK_SHINGLES = 1 << 19
_PER_DOCUMENT = 256


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document (``doc_id``, ``text``).

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. A pair at the
    threshold is missed with probability ``minhash.miss_rate``, by default 5 in a million; there are no false positives.

    ASCII letters are lowercased. A text shorter than a shingle yields one shingle. A null or blank text yields none
    and never matches. Rows with a null id are dropped, and for duplicate ids the text is chosen by the hash of its
    shingle set. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    doc_id = F.col("doc_id")
    representative_id = F.col("node")
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = _compute_sketches(texts, minhash, scratch)
        candidates = _find_candidates(
            sketches.filter(doc_id == representative_id), scratch
        )
        comparator = _BlockComparator(
            _sets(texts, candidates, minhash, scratch), minhash, scratch
        )

        assigned_docs = comparator.seated(
            candidates.withColumns({"host": F.col("pivot"), "label": doc_id})
        )
        pivots = assigned_docs.select(
            "block", F.col("pivot").alias("doc_id"), F.col("pivot").alias("label")
        ).distinct()
        edges = comparator.links(assigned_docs, pivots)
        edges = edges.union(
            _find_cross_block_edges(
                _assign_root_labels(assigned_docs, edges, scratch), comparator, scratch
            )
        )

        members = sketches.select("doc_id", "n_shingles", "node")
        clustered = hot_key_join(
            members, connected_components(edges, scratch), ["node"], ["doc_id"], "left"
        )
        component_id = F.coalesce("component_id", representative_id)
        result = clustered.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )
        return written(result.withColumn("kept", doc_id == F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all its columns, for each document that ``find_near_duplicates`` keeps."""
    duplicate_ids = broadcast_if_small(
        find_near_duplicates(docs, minhash).filter(~F.col("kept")).select("doc_id")
    )
    rows = wrap_rows(docs.filter(F.isnotnull("doc_id")), F.col("doc_id"))
    return unwrap_rows(
        deduplicate_by_key(rows.join(duplicate_ids, "doc_id", "left_anti"))
    )


class _BlockComparator:
    """Partitions documents into blocks and compares their shingle sets within each block."""

    def __init__(
        self, shingle_sets: DataFrame, minhash: MinHash, scratch: ScratchSpace
    ) -> None:
        self.sets = shingle_sets
        self.minhash = minhash
        self._scratch = scratch

    def seated(self, probe_docs: DataFrame) -> DataFrame:
        """Add ``block`` by hash-partitioning each ``host``'s documents into enough blocks for their shingles."""
        with_totals = with_group_aggregates(
            probe_docs, ["host"], crowd=F.sum(F.col("n_shingles") + _PER_DOCUMENT)
        )
        salt = F.pmod(F.xxhash64("doc_id"), trunc_div("crowd", BLOCK_SHINGLES) + 1)
        return self._scratch.written(
            with_totals.withColumn("block", F.xxhash64("host", salt)).drop("crowd")
        )

    def links(self, probe_docs: DataFrame, reference_docs: DataFrame) -> DataFrame:
        """Compare each block's probes with its references and each other; return (``doc_id``, ``root``) edges."""
        minhash = self.minhash

        def find_block_edges(block: pa.Table) -> pa.Table:
            block = block.sort_by([("visits", "ascending"), ("doc_id", "ascending")])
            ids = block["doc_id"].to_numpy()
            roots = ids[
                minhash.connect(
                    block, n_settled=np.count_nonzero(~block["visits"].to_numpy())
                )
            ]
            return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

        columns = "block", "doc_id", "label"
        assignments = probe_docs.select(*columns, F.lit(True).alias("visits")).union(
            reference_docs.select(*columns, F.lit(False))
        )
        blocks = self.sets.join(
            broadcast_if_small(self._scratch.written(assignments)), "doc_id"
        ).groupBy("block")
        return self._scratch.written(
            blocks.applyInArrow(find_block_edges, "doc_id long, root long")
        )


def _compute_sketches(
    texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return each document's sketch, with ``node`` set to the smallest id that has the same shingle set."""
    schema = "digest long, n_shingles long, halves array<long>"
    rows = with_computed_columns(
        texts, lambda batch: minhash.sketch(batch["text"]), schema
    )
    deduplicated = rows.groupBy("doc_id").agg(
        F.min(F.struct("digest", "n_shingles", "halves")).alias("sketch")
    )
    sketches = scratch.written(deduplicated.select("doc_id", "sketch.*"))
    with_nodes = with_group_aggregates(
        sketches, ["digest", "n_shingles"], node=F.min("doc_id")
    )
    node = F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id"))
    return scratch.written(with_nodes.withColumn("node", node))


def _find_candidates(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the documents that share a bucket, with their ``pivot``, ``rank`` and shared half-keys (``halves``).

    A half-key unique to one document cannot be part of a shared key, so most documents never generate a key. Documents
    with more frequent half-keys are closer to the centre of their cluster and are preferred as pivots.
    """
    doc_columns = ["doc_id", "digest", "n_shingles"]
    half_keys = with_group_aggregates(
        sketches.select(*doc_columns, F.explode("halves").alias("half")),
        ["half"],
        n=F.count("*"),
    )
    colliding_docs = half_keys.filter(F.col("n") > 1).groupBy(*doc_columns)
    colliding_docs = colliding_docs.agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        (-F.sum("n")).alias("rank"),
    )
    colliding_docs = scratch.written(colliding_docs.filter(F.size("halves") > 1))

    leader = F.min_by("doc_id", F.struct("rank", "doc_id"))
    buckets = with_group_aggregates(
        _explode_lsh_keys(colliding_docs, "doc_id", "rank"),
        ["key"],
        leader=leader,
        n=F.count("*"),
    )
    leader_counts = buckets.filter(F.col("n") > 1).groupBy("doc_id", "leader").count()
    pivots = leader_counts.groupBy("doc_id").agg(
        F.max(F.struct("count", "leader"))["leader"].alias("pivot")
    )
    return scratch.written(colliding_docs.join(pivots, "doc_id"))


def _explode_lsh_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per pair of a row's sorted ``halves``, with ``columns`` and the pair's LSH ``key``."""
    exploded = rows.select(
        *columns, "halves", F.posexplode("halves").alias("place", "first")
    )
    remaining_halves = F.slice("halves", F.col("place") + 2, F.size("halves"))
    pairs = exploded.select(
        *columns, "first", F.explode(remaining_halves).alias("second")
    )
    return pairs.select(*columns, F.xxhash64("first", "second").alias("key"))


def _sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Compute the candidates' full shingle sets in a second pass over their texts."""
    candidate_digests = broadcast_if_small(
        candidates.select("doc_id", F.col("digest").alias("wanted"))
    )
    schema = "digest long, halves array<long>, shingles array<long>"
    shingle_sets = with_computed_columns(
        texts.join(candidate_digests, "doc_id").distinct(),
        lambda batch: minhash.sketch(batch["text"]),
        schema,
    )
    return scratch.written(
        shingle_sets.filter(F.col("digest") == F.col("wanted")).select(
            "doc_id", "halves", "shingles"
        )
    )


def _assign_root_labels(
    assigned_docs: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Label each document with an id from its connected component: its root, or its root's root."""
    with_roots = (
        assigned_docs.join(edges, "doc_id", "left")
        .withColumn("label", F.coalesce("root", "doc_id"))
        .drop("root")
    )
    label_roots = edges.withColumnRenamed("doc_id", "label")
    labelled_docs = hot_key_join(
        scratch.written(with_roots), label_roots, ["label"], ["doc_id"], "left"
    )
    return scratch.written(
        labelled_docs.withColumn("label", F.coalesce("root", "label")).drop("root")
    )


def _find_cross_block_edges(
    labelled_docs: DataFrame, comparator: _BlockComparator, scratch: ScratchSpace
) -> DataFrame:
    """Return edges between candidates that are in different blocks and not yet known to be connected.

    In any such pair, at least one document's label differs from the bucket leader's, so only those documents need to
    be replicated to other blocks.
    """
    unresolved_buckets = with_group_aggregates(
        _explode_lsh_keys(
            labelled_docs, "doc_id", "n_shingles", "rank", "block", "label"
        ),
        ["key"],
        leading_label=F.min_by("label", F.struct("rank", "doc_id")),
        fewest_shingles=F.min("n_shingles"),
        **_block_and_label_bounds(),
    ).filter(_spans_blocks_and_labels())
    needs_replication = (F.col("label") != F.col("leading_label")).alias("travels")
    member_columns = "key", "doc_id", "n_shingles", "block", "label", "fewest_shingles"
    members = scratch.written(
        unresolved_buckets.select(*member_columns, needs_replication)
    )
    eligible_docs = scratch.written(
        _filter_by_shared_shingles(members, comparator, scratch)
    )

    docs_to_replicate = members.filter("travels").join(
        eligible_docs, "doc_id", "left_semi"
    )
    # Use an inner join: Spark would push a semi join below the distinct that reduces a large cluster to its blocks.
    target_blocks = (
        members.select("key", "block")
        .distinct()
        .join(eligible_docs.select("block").distinct(), "block")
    )
    target_blocks = target_blocks.withColumnRenamed("block", "host")
    replicas = two_sided_salted_join(
        scratch.written(docs_to_replicate),
        scratch.written(target_blocks),
        ["key"],
        "doc_id",
        "host",
    )
    replicas = (
        replicas.filter(F.col("block") != F.col("host"))
        .select("host", "doc_id", "n_shingles", "label")
        .distinct()
    )
    probe_docs = comparator.seated(scratch.written(replicas))
    reference_docs = eligible_docs.withColumnRenamed("block", "host").join(
        probe_docs.select("host", "block").distinct(), "host"
    )
    return comparator.links(probe_docs, reference_docs)


def _filter_by_shared_shingles(
    members: DataFrame, comparator: _BlockComparator, scratch: ScratchSpace
) -> DataFrame:
    """Keep the members of unresolved buckets that would match if one other document had all their shared shingles.

    A shingle can contribute to a new edge only if it occurs in more than one block and under more than one label.
    """
    doc_columns = ["doc_id", "block", "label", "n_shingles"]
    docs = scratch.written(
        members.groupBy(*doc_columns).agg(
            F.min("fewest_shingles").alias("fewest_shingles")
        )
    )
    shingle_sets = comparator.sets.join(broadcast_if_small(docs), "doc_id")
    shingles = shingle_sets.select(
        "doc_id", "block", "label", F.explode("shingles").alias("shingle")
    )
    shared_shingles = with_group_aggregates(
        shingles, ["shingle"], **_block_and_label_bounds()
    ).filter(_spans_blocks_and_labels())
    n_shared = F.col("count")
    can_match = comparator.minhash.links(
        n_shared, F.col("n_shingles"), F.greatest(n_shared, "fewest_shingles")
    )
    return (
        docs.join(shared_shingles.groupBy("doc_id").count(), "doc_id")
        .filter(can_match)
        .select(*doc_columns[:3])
    )


def _block_and_label_bounds() -> dict[str, Column]:
    """Return the min and max aggregates of ``block`` and ``label`` that ``_spans_blocks_and_labels`` requires."""
    agg_funcs = {"first": F.min, "last": F.max}
    return {
        f"{prefix}_{column}": agg_func(column)
        for prefix, agg_func in agg_funcs.items()
        for column in ("block", "label")
    }


def _spans_blocks_and_labels() -> Column:
    return (F.col("first_block") != F.col("last_block")) & (
        F.col("first_label") != F.col("last_label")
    )
