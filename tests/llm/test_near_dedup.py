"""Test near-duplicate clustering against an exact comparison of all documents that share a shingle."""

import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import corpus, near_dedup, queries
from tableferry.llm.components import connected_components
from tableferry.llm.minhash import MinHash
from tableferry.session import ScratchSpace
from tableferry.sources.local_rows import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_long_text,
    generate_random_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
    words_of,
)
from tests.support import sort_rows, collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_shingles(text):
    words = words_of((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_expected_clusters(texts):
    shingles_by_id, inverted_index, cluster_ids = (
        {doc_id: extract_shingles(text) for doc_id, text in sorted(texts.items())},
        defaultdict(list),
        {},
    )
    for doc_id, shingles in shingles_by_id.items():
        overlap_counts = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        matched_clusters = {
            cluster_ids[other_id]
            for other_id, n in overlap_counts.items()
            if 4 * n >= 3 * (len(shingles) + len(shingles_by_id[other_id]) - n)
        }
        cluster_ids[doc_id] = min(matched_clusters, default=doc_id)
        if len(matched_clusters) > 1:
            cluster_ids = {
                member: (
                    cluster_ids[doc_id]
                    if cluster_id in matched_clusters
                    else cluster_id
                )
                for member, cluster_id in cluster_ids.items()
            }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sort_rows(
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            cluster_ids[doc_id],
            doc_id == cluster_ids[doc_id],
        )
        for doc_id in shingles_by_id
    )


def replace_random_words(rng, words, num_replacements):
    positions = rng.sample(range(len(words)), num_replacements)
    return [
        generate_random_text(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def test_clusters_match_reference_on_sample_documents(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == compute_expected_clusters(texts)


def test_finds_near_duplicates_across_blocks(spark, spread_out, monkeypatch):
    rng = random.Random(4)
    original = generate_random_text(rng, 120)
    boilerplate = generate_random_text(rng, 60)
    sliding_window_words = generate_random_text(rng, 500)
    threshold_words = generate_random_text(rng, 44)
    scenarios = [
        [replace_random_words(rng, original, rng.randrange(8)) for _ in range(250)],
        [
            [*boilerplate, *generate_random_text(rng, rng.randrange(5, 60))]
            for _ in range(150)
        ],
        [sliding_window_words[i : i + 100] for i in range(0, 400, 13)],
        # A Jaccard similarity of 30/40 meets the threshold; 30/41 does not.
        [threshold_words, threshold_words[:34], [*threshold_words[10:], "more"]],
        [generate_random_text(rng, 30) for _ in range(50)],
        [["One"], ["two", "words"], ["words", "two"], ["É"], ["é"]],
    ]
    texts = [
        *(" ".join(words) for scenario in scenarios for words in scenario),
        *EDGE_CASE_TEXTS * 2,
        generate_long_text(),
        generate_long_text(190_000),
    ]
    rng.shuffle(texts)
    texts_by_id = dict(enumerate(texts, -20))
    rows = [(doc_id, text, None) for doc_id, text in texts_by_id.items()]
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 8000)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    result = near_dedup.find_near_duplicates(
        create_df_with_clashing_columns(
            spark, [*rows, *rows[:40], (None, " ".join(threshold_words), None)]
        )
    )
    assert collect_sorted_rows(result) == compute_expected_clusters(texts_by_id)


def test_drop_near_duplicates_keeps_one_original_row_per_cluster(spark):
    rows = [
        (3, "a b", "x"),
        (1, "A  B", "y"),
        (1, "A  B", "y"),
        (2, None, None),
        (4, None, None),
        (None, "c", "x"),
    ]
    docs = create_df_with_clashing_columns(
        spark, [*rows, (5, "this", "x"), (5, "that", "x")]
    )
    deduplicated = near_dedup.drop_near_duplicates(docs)
    assert sorted(row["doc_id"] for row in records(deduplicated)) == [1, 2, 4, 5]
    assert deduplicated.columns == docs.columns and set(
        collect_sorted_rows(deduplicated)
    ) <= set(collect_sorted_rows(docs))


def test_half_band_collisions_match_binomial_mean_and_variance():
    rng, minhash = random.Random(6), MinHash()
    texts = [generate_random_text(rng, 84) for _ in range(2000)]
    full_hashes, prefix_hashes = (
        np.array(
            minhash.sketch(pa.array(" ".join(words[:length]) for words in texts))[
                "halves"
            ].to_pylist()
        )
        for length in (84, 64)
    )
    collision_counts = (full_hashes == prefix_hashes).sum(axis=1)
    collision_prob = 0.75**3
    assert collision_counts.mean() == pytest.approx(28 * collision_prob, rel=0.02)
    assert collision_counts.var() == pytest.approx(
        28 * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert collision_counts.min() >= 2 and minhash.miss_rate(0.75) < 5e-6


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(7).sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    with ScratchSpace(spark) as scratch:
        components = connected_components(
            create_local_dataframe(spark, edges * 2, "a long, b long"), scratch
        ).collect()
    assert sorted(components) == [
        *((n, 0) for n in range(1, 300)),
        *((n, 1000) for n in [*range(1001, 1500), 2000]),
    ]
