"""Test that source mixing is deterministic and meets its targets exactly using whole blocks."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableferry.llm import mixing, queries
from tableferry.sources.local_rows import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_long_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
    words_of,
)
from tests.support import planned_as_large, collect_sorted_rows

RECIPE = mixing.MixConfig(scale=1.2, block_words=8, shard_blocks=50)
WEIGHTS = {
    "hot": 1.0,
    "mid": 2.0,
    None: 9.0,
    "blank": 1.0,
    "absent": 3.0,
    "unwanted": 0.0,
}


def compute_expected_targets(sizes, weights, scale):
    """Allocate the budget by weight, capping each source at twice its size and iteratively redistributing the excess."""
    targets, remaining_budget = dict.fromkeys(sizes, 0), scale * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= {
            source: (
                2 * sizes[source]
                if source in capped
                else budget_per_weight * weights[source]
            )
            for source in uncapped
        }
        remaining_budget, uncapped = remaining_budget - sum(
            targets[source] for source in capped
        ), (uncapped - capped if capped else set())
    return targets


def assert_usage_matches_targets(usage, weights, scale):
    sizes, sampled_words = defaultdict(int), Counter()
    for row in usage:
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    targets = compute_expected_targets(sizes, weights, scale)
    for row in usage:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert abs(sampled_words[row["source"]] - row["target"]) <= 0.5
        epochs = sampled_words[row["source"]] / max(row["source_size"], 1)
        assert (
            np.floor(epochs) * row["size"]
            <= row["taken"]
            <= np.ceil(epochs) * row["size"]
        )


def create_weights_df(spark):
    return create_local_dataframe(
        spark, WEIGHTS.items(), "source string, weight double"
    )


@pytest.fixture(scope="module")
def rows():
    """Generate document rows in which each word encodes its document ID and position."""
    rng = random.Random(3)
    sources = ["hot"] * 400 + ["mid"] * 300 + [None] * 20 + ["unwanted", "unlisted"]
    texts = (
        " \n"[doc_id % 2].join(
            f"{doc_id}.{position}" for position in range(rng.randrange(60))
        )
        for doc_id in range(len(sources))
    )
    return [
        *zip(range(len(sources)), texts, sources, strict=True),
        (-1, None, "blank"),
        (-2, " ", "hot"),
    ]


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return mixing.mix(
        create_df_with_clashing_columns(spark, rows + rows[:30]),
        create_weights_df(spark),
        RECIPE,
    )


def test_sample_document_mix_meets_targets(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    result_df = queries.source_mix(spark, sample_dir)
    usage = index_by_id(result_df)
    assert {doc_id: row["size"] for doc_id, row in usage.items()} == {
        d["doc_id"]: len(words_of(d["text"])) for d in docs
    }
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted({doc["source"] for doc in docs}))
    }
    assert_usage_matches_targets(usage.values(), weights, 1.5)


def test_usage_blocks_and_documents_are_consistent(mixture, rows):
    usage = index_by_id(mixture.usage())
    blocks = records(mixture.blocks())
    documents = records(mixture.documents())
    assert len(usage) == len(rows)
    assert_usage_matches_targets(usage.values(), WEIGHTS, RECIPE.scale)

    word_counts = Counter(word for block in blocks for word in block["words"])
    assert max(word_counts.values()) == 2
    assert word_counts == Counter(
        word for document in documents for word in words_of(document["text"])
    )
    assert Counter(
        int(word.split(".")[0]) for word in word_counts.elements()
    ) == Counter({doc_id: row["taken"] for doc_id, row in usage.items()})
    for document in documents:
        assert (
            document["text"] in rows[document["doc_id"]][1]
            and document["source"] == rows[document["doc_id"]][2]
        )
        assert all(document[name] == "mine" for name in CONFLICTING_COLUMN_NAMES)
    partial_block_counts = Counter(
        block["source"] for block in blocks if len(block["words"]) != RECIPE.block_words
    )
    assert max(partial_block_counts.values()) <= RECIPE.max_epochs


def test_source_counts_per_shard_have_multinomial_variance(mixture):
    slots = mixture.slots.select("shard", "slot", "stream.source").collect()
    shard_sizes = Counter(row.shard for row in slots)
    hot_counts = Counter(row.shard for row in slots if row.source == "hot")
    assert sorted(row[:2] for row in slots) == [
        (shard, n)
        for shard in range(len(shard_sizes))
        for n in range(shard_sizes[shard])
    ]
    hot_fraction = hot_counts.total() / shard_sizes.total()
    squared_z_scores = [
        (hot_counts[shard] - hot_fraction * n) ** 2
        / (n * hot_fraction * (1 - hot_fraction))
        for shard, n in shard_sizes.items()
    ]
    assert 0.5 < np.mean(squared_z_scores) < 1.6


def test_mix_is_independent_of_partitioning(spark, mixture, rows):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        with planned_as_large(spark):
            repartitioned_mixture = mixing.mix(
                create_df_with_clashing_columns(spark, rows[::-1]),
                create_weights_df(spark),
                RECIPE,
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert collect_sorted_rows(repartitioned_mixture.spans()) == collect_sorted_rows(
        mixture.spans()
    )


def test_plans_have_no_python_udfs_or_cartesian_or_nested_loop_joins(mixture):
    for result_df in (mixture.usage(), mixture.blocks(), mixture.documents()):
        assert not re.search(
            "Python|Arrow|Pandas|Cartesian|NestedLoop",
            result_df._jdf.queryExecution().toString(),
        )


def test_handles_edge_case_texts_and_ids(spark):
    rows = [
        (doc_id, text, ["é", "z", "Z", None][doc_id % 4])
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_long_text()])
    ]
    rows += [(None, "no id", "z"), (3, "same id", None)]
    docs_df = create_df_with_clashing_columns(spark, rows)
    usage = records(
        mixing.mix(
            docs_df, mixing.cyclic_weights(docs_df, (5, 2, 1)), queries.MIX_CONFIG
        ).usage()
    )
    assert sorted(row["size"] for row in usage) == sorted(
        len(words_of(text)) for _, text, _ in rows
    )
    assert_usage_matches_targets(usage, {"Z": 5, "z": 2, "é": 1, None: 5}, 1.5)


def test_handles_empty_table(spark):
    assert (
        records(
            mixing.mix(
                create_df_with_clashing_columns(spark, []), create_weights_df(spark)
            ).usage()
        )
        == []
    )


def test_permuted_returns_valid_permutation_for_every_size(spark):
    indices_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("index")
    )
    permuted_rows = indices_df.select(
        "*", mixing.permuted(F.col("index"), F.col("id"), F.lit(7))
    ).collect()
    assert sorted((size, new_index) for size, _, new_index in permuted_rows) == sorted(
        (size, index) for size, index, _ in permuted_rows
    )
    assert sum(index == new_index for _, index, new_index in permuted_rows) < 2 * 70
