"""Test text statistics against a Python reference, and boosted trees for held-out accuracy and monotonicity."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import boosting, quality, queries
from tableferry.sources.tables import read_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_long_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
    words_of,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def counts_of(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def assert_quality_metrics(row, text):
    n_words, *_, n_repeat_words = counts = counts_of(text)
    assert [row[name] for name in COUNT_COLUMNS] == counts
    assert row["base_failed"] == (n_words < 50 or 2 * n_repeat_words > n_words)
    assert row["kept"] == (not row["base_failed"] and row["quality"] >= 0.5)


def test_quality_metrics_match_reference_on_sample_documents(spark, sample_dir):
    predictions = index_by_id(queries.quality_verdicts(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        assert_quality_metrics(predictions.pop(doc["doc_id"]), doc["text"])
    assert not predictions


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text("a#é🙂  \n\n\r\x1c", max_size=40), min_size=1))
def test_text_stats_match_reference_on_generated_texts(texts):
    counts = quality.compute_text_stats(pa.array(texts, pa.string()))
    assert np.column_stack([counts[name] for name in COUNT_COLUMNS]).tolist() == list(
        map(counts_of, texts)
    )


def test_model_predicts_held_out_labels(spark, data_root):
    docs, labels = read_tables(spark, str(data_root / "sf0.1"), "documents", "labels")
    model = quality.train(docs, labels.filter("doc_id % 2 = 0"), max_examples=1000)
    held_out = labels.filter("doc_id % 2 = 1").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    predictions = (
        quality.predict_quality(docs.join(held_out, "doc_id"), model)
        .join(held_out, "doc_id")
        .collect()
    )
    assert np.mean([(row.quality >= 0.5) == row.good for row in predictions]) > 0.97
    assert (
        np.mean([row.kept for row in predictions if row.good and not row.base_failed])
        > 0.99
    )
    assert (
        np.mean(
            [row.kept for row in predictions if not row.good and not row.base_failed]
        )
        < 0.05
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (999, 0)]]
)
def test_handles_edge_case_rows_with_few_or_no_labels(spark, labels):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[1:],
        [*unique_words[:25], *"x" * 25],
        [*unique_words[:24], *"x" * 26],
    ]
    texts = [*map(" ".join, boundary_cases), generate_long_text(), *EDGE_CASE_TEXTS]
    docs = create_df_with_clashing_columns(
        spark,
        [
            (doc_id if doc_id < 6 else None, text, None)
            for doc_id, text in enumerate(texts)
        ]
        * 2,
    )
    model = quality.train(
        docs, create_df_with_clashing_columns(spark, labels, LABELS_SCHEMA)
    )
    for row, text in zip(
        records(quality.predict_quality(docs, model)), texts * 2, strict=True
    ):
        assert_quality_metrics(row, text)
    assert records(quality.filter_by_quality(docs, model)) == records(
        docs.filter("doc_id IN (0, 2, 4)")
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        records(
            quality.predict_quality(
                empty_df,
                quality.train(
                    empty_df,
                    create_df_with_clashing_columns(spark, [(1, 1)], LABELS_SCHEMA),
                ),
            )
        )
        == []
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (4000, 3))
    non_monotonic = features + 0.5 * np.sin(9 * features)
    labels = (
        non_monotonic[:, 0] - non_monotonic[:, 1] + 2 * np.abs(features[:, 2]) - 1 > 0
    )

    def compute_deltas(model, feature_index):
        grid = np.repeat(features[:40, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(-1.5, 1.5, 100)
        return np.diff(model.probabilities(grid.reshape(-1, 3)).reshape(40, 100))

    constrained, unconstrained = (
        boosting.fit(features[:3000], labels[:3000], constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_deltas(constrained, 0).min()
        >= 0
        >= compute_deltas(constrained, 1).max()
    )
    assert (
        compute_deltas(unconstrained, 0).min()
        < 0
        < compute_deltas(unconstrained, 1).max()
        and compute_deltas(constrained, 2).min()
        < 0
        < compute_deltas(constrained, 2).max()
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (constrained, unconstrained)
    ]
    assert 0.85 < accuracy[0] < accuracy[1]
