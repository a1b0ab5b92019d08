"""Test nearest-neighbour search over binary-quantized vectors against brute force."""

import math

import numpy as np
import pytest

from tableferry.llm import neighbours, queries
from tests.llm.support import records, read_sample_rows, create_df_with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def compute_recall(result, vectors, query_ids, k):
    """Return recall@k, asserting that the returned neighbours have exact scores and are ranked correctly."""
    rows = sorted(tuple(row.values()) for row in records(result))
    hits = 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    for i, query_id in enumerate(query_ids):
        scores, query_rows = (vectors * vectors[query_id]).sum(axis=1), rows[
            i * k : (i + 1) * k
        ]
        assert [row[3] for row in query_rows] == [
            pytest.approx(scores[row[2]], rel=1e-12) for row in query_rows
        ]
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row[2] for row in query_rows}.intersection(true_neighbours))
    return hits / len(rows)


@pytest.fixture(scope="module")
def uneven():
    """Return clustered vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(12, 50))[rng.integers(12, size=3000)]
        + rng.normal(size=(3000, 50))
    ).astype(np.float32)
    vectors *= rng.lognormal(sigma=0.5, size=(3000, 1))
    vectors[::3] = 3 * vectors[0]
    return vectors.astype(np.float64)


@pytest.fixture(scope="module")
def uneven_table(spark, uneven):
    return create_df_with_clashing_columns(
        spark, enumerate(uneven.tolist()), VECTORS_SCHEMA
    )


@pytest.fixture(scope="module")
def index(uneven_table):
    return neighbours.build_index(uneven_table)


def test_recall_on_sample_embeddings(spark, data_root):
    rows = sorted(
        read_sample_rows(data_root / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    result = queries.nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        compute_recall(
            result,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.99
    )


def test_wider_error_bounds_improve_recall(index, uneven, uneven_table, monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_BLOCK", 1500)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 25)
    query_df = uneven_table.filter("vec_id % 50 = 0")
    narrow_recall, wide_recall = (
        compute_recall(
            neighbours.search(index, query_df, 10, n), uneven, range(0, 3000, 50), 10
        )
        for n in (0, 3)
    )
    assert narrow_recall < wide_recall and wide_recall >= 0.99


def test_estimates_are_unbiased_with_calibrated_error_bounds(index, uneven):
    rows = [row for row in records(index.rows) if row["vec_id"] % 3]
    assert {len(row["code"]) for row in rows} == {32}
    signs = np.array(
        [np.unpackbits(np.frombuffer(row["code"], np.uint8)) * 2.0 - 1 for row in rows]
    )
    scale, spread, ids = (
        np.array([row[name] for row in rows]) for name in ("scale", "spread", "vec_id")
    )
    query_vectors = np.random.default_rng(1).normal(size=(100, 50))
    directions, norms = index.rotation.directions(query_vectors)
    errors = (
        directions @ signs.T * scale - query_vectors @ uneven[ids].T / norms[:, None]
    ) / spread
    assert abs(errors.mean()) < 0.05 and 0.9 < errors.std() < 1.1


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -5.0]),
        (4, [-(2.0**127), 2.0**-140]),
        (5, [1.0, 0.0, 0.0]),
    ]
    duplicate_id_rows = [(1, [1.0, 0.0]), (2, [0.5, 9.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    vectors = create_df_with_clashing_columns(
        spark,
        [
            *valid_rows,
            *duplicate_id_rows,
            *enumerate(invalid_embeddings, 6),
            (None, [9.0, 9.0]),
        ],
        VECTORS_SCHEMA,
    )
    result = neighbours.search(
        neighbours.build_index(vectors),
        vectors.filter("vec_id NOT BETWEEN 2 AND 4"),
        k=20,
    )
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -(2.0**127)),
    ]


def test_empty_index_or_queries_return_no_rows(spark, index, uneven_table):
    empty_df = create_df_with_clashing_columns(spark, [], VECTORS_SCHEMA)
    assert records(neighbours.search(index, empty_df, k=3)) == []
    assert (
        records(neighbours.search(neighbours.build_index(empty_df), uneven_table, k=3))
        == []
    )
