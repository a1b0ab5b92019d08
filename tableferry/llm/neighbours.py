"""Approximate nearest neighbour search by inner product, using one-bit quantization (Gao and Long, "RaBitQ", 2024).

A vector's code holds the sign bits of its unit vector after a random rotation. Two scalars are stored with it:
``scale`` turns the inner product of code and query into an unbiased estimate, and ``spread`` bounds the standard error
of that estimate. Only vectors whose upper bound reaches the current k-th best exact score are reranked exactly.

Queries and index are partitioned into blocks, and each pair of query block and index block is searched in its own task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.llm.corpus import arrow_schema, split_batch
from tableferry.session import written

VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 4096
_QUERIES_PER_PRODUCT = 256

_CODES = "code binary, scale double, spread double"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Rotation:
    """A random rotation into at least ``min_bits`` dimensions. Padding improves accuracy for low-dimensional input."""

    seed: int = 0
    min_bits: int = 256
    _matrices: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit vector and the L2 norm of each row."""
        n_dims = vectors.shape[1]
        if n_dims not in self._matrices:
            n_bits = -(-max(n_dims, self.min_bits) // 8) * 8
            q, r = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal((n_bits, n_dims))
            )
            self._matrices[n_dims] = (q * np.sign(np.diag(r))).T
        # Scale by the largest absolute component first so that the squares do not overflow or underflow a double.
        max_abs = np.abs(vectors).max(axis=1, keepdims=True)
        scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
        return (vectors / max_abs / scaled_norms) @ self._matrices[n_dims], (
            max_abs * scaled_norms
        ).ravel()


@dataclass(frozen=True)
class BitIndex:
    """Index ``rows`` (``vec_id``, ``vector``, ``code``, ``scale``, ``spread``) and the rotation used to encode them."""

    rows: DataFrame
    rotation: Rotation


def build_index(vectors: DataFrame, rotation: Rotation = Rotation()) -> BitIndex:
    """Quantize every row (``vec_id``, ``embedding``); no training is required.

    Rows are dropped if their id is null, or if their vector is null, zero or has a null or non-finite component.
    For duplicate ids, the lexicographically greatest vector is kept. Other columns are ignored.
    """
    valid_vectors = _clean_vectors(vectors)
    schema_ddl = f"{valid_vectors.schema.toNullable().toDDL()}, {_CODES}"
    output_schema = arrow_schema(schema_ddl)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, "vector")
        ):
            dimensions = pc.list_value_length(chunk["vector"])
            for rows in (
                chunk.filter(pc.equal(dimensions, n_dims))
                for n_dims in dimensions.unique()
            ):
                directions, norms = rotation.directions(_to_matrix(rows["vector"]))
                n_bits = directions.shape[1]
                l1_norms = np.abs(directions).sum(axis=1)
                codes = list(map(bytes, np.packbits(directions > 0, axis=1)))
                std_errors = norms * np.sqrt(
                    np.maximum(n_bits / l1_norms**2 - 1, 0) / (n_bits - 1)
                )
                yield pa.record_batch(
                    [
                        rows["vec_id"],
                        rows["vector"],
                        codes,
                        norms / l1_norms,
                        std_errors,
                    ],
                    output_schema,
                )

    return BitIndex(written(valid_vectors.mapInArrow(encode, schema_ddl)), rotation)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    sigmas: float = 3.0,
    exclude_self: bool = True,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query (``vec_id``, ``embedding``).

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``; ties go to the smaller
    ``vec_id``. A neighbour is missed only if it is underestimated by more than ``sigmas`` standard errors. With
    ``exclude_self``, the vector with the query's id is skipped. Queries are filtered and deduplicated as in
    ``build_index``, and are compared only with vectors of the same dimensionality.
    """
    output_schema = arrow_schema(_FOUND)
    rotation = index.rotation

    def search_block(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(index_block):
            return output_schema.empty_table()
        results = _search_block(
            query_block,
            index_block.sort_by("vec_id"),
            rotation,
            k,
            sigmas,
            exclude_self,
        )
        return pa.table(
            [np.concatenate(column) for column in zip(*results, strict=True)],
            output_schema,
        )

    queries = _clean_vectors(queries)
    n_index_blocks = max(math.ceil(index.rows.count() / VECTORS_PER_BLOCK), 1)
    # The index is replicated for every query block, so use smaller query blocks only to keep all cores busy.
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = math.ceil(
        max(queries.count() / QUERIES_PER_BLOCK, parallelism / n_index_blocks)
    )
    sides = (
        queries.withColumn("query_block", _assign_block(n_query_blocks)).withColumn(
            "index_block", _explode_block_ids(n_index_blocks)
        ),
        index.rows.withColumn("index_block", _assign_block(n_index_blocks)).withColumn(
            "query_block", _explode_block_ids(n_query_blocks)
        ),
    )
    grouped_queries, grouped_index = (
        side.groupBy("query_block", "index_block", F.size("vector")) for side in sides
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_queries.cogroup(grouped_index)
        .applyInArrow(search_block, _FOUND)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _search_block(
    query_block: pa.Table,
    index_block: pa.Table,
    rotation: Rotation,
    k: int,
    sigmas: float,
    exclude_self: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's repeated id, top-k vector ids and scores. ``index_block`` must be sorted by id."""
    ids, scale, std_errors = (
        index_block[name].to_numpy() for name in ("vec_id", "scale", "spread")
    )
    vectors = _to_matrix(index_block["vector"])
    queries = _to_matrix(query_block["vector"])
    codes = np.frombuffer(b"".join(index_block["code"].to_pylist()), np.uint8).reshape(
        len(ids), -1
    )
    directions, norms = rotation.directions(queries)
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    batches = np.array_split(
        directions.astype(np.float32), math.ceil(len(queries) / _QUERIES_PER_PRODUCT)
    )
    products = (product for batch in batches for product in batch @ signs.T)

    for query_id, query, norm, product in zip(
        query_block["vec_id"].to_numpy(), queries, norms, products, strict=True
    ):
        candidates = (
            np.flatnonzero(ids != query_id) if exclude_self else np.arange(len(ids))
        )
        if len(candidates) > k:
            estimates = (product * scale)[candidates]
            estimated_top_k = np.argpartition(-estimates, k)[:k]
            score_threshold = (
                (vectors[candidates[estimated_top_k]] * query).sum(axis=1).min()
            )
            rerank_mask = (
                estimates + sigmas * std_errors[candidates]
            ) * norm >= score_threshold
            rerank_mask[estimated_top_k] = True
            candidates = candidates[rerank_mask]
        # Sum row by row so equal vectors get equal scores at any position; a matrix product may round them differently.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.argsort(-scores, kind="stable")[:k]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Keep single precision until the computation, since it halves storage and shuffle size.
    is_float32 = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    valid_rows = vectors.filter(F.isnotnull("vec_id") & is_valid)
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
