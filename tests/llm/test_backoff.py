"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.llm import backoff, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_long_text,
    generate_random_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
    words_of,
)

BEGIN, END = 0, 1


def extract_ngrams(text, order):
    """Return the n-grams of length ``order`` ending at the BEGIN token, at each word and at the END token."""
    lowercased = "".join(character.lower()[0] for character in text or "")
    tokens = [*[BEGIN] * order, *words_of(lowercased), END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def count_ngrams(texts, order):
    return Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order + 1)
    )


def expected_scores(text, counts, order, leave_out=False):
    held_out_counts = count_ngrams([text] * leave_out, order)

    def count(ngram):
        return counts[ngram] - held_out_counts[ngram]

    def score(ngram):
        if len(ngram) == 1:
            return max(count(ngram), 1) / max(count(()), 1)
        return (
            count(ngram) / count(ngram[:-1]) if count(ngram) else 0.4 * score(ngram[1:])
        )

    ngrams = extract_ngrams(text, order)[1:]
    log10_score = math.fsum(math.log10(score(ngram)) for ngram in ngrams)
    n_unknown = sum(not count(ngram[-1:]) for ngram in ngrams)
    n_matched = sum(count(ngram) > 0 for ngram in ngrams)
    return pytest.approx(
        [
            len(ngrams),
            n_unknown,
            n_matched,
            log10_score,
            10 ** (-log10_score / len(ngrams)),
        ],
        rel=1e-9,
    )


def figures(row):
    return list(row.values())[1:]


def test_score_matches_hand_computed_example(spark):
    model = backoff.count_ngrams(create_documents_df(spark, ["a b", "a c"]), order=2)
    (row,) = records(backoff.score(create_documents_df(spark, ["A b a z"]), model))
    # Of eight tokens, two are 'a' and two are END; the out-of-vocabulary 'z' gets a count of 1.
    assert 10 ** row["log10_score"] == pytest.approx(
        2 / 2 * 1 / 2 * (0.4 * 2 / 8) * (0.4 * 1 / 8) * (0.4 * 2 / 8)
    )
    assert figures(row)[:3] == [5, 1, 2]


def test_leave_one_out_matches_reference_and_reuses_exchanges(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_root / "sf0.001", "documents")
    }
    result_df = queries.backoff_scores(spark, str(data_root / "sf0.001"))
    counts = count_ngrams(texts.values(), 3)
    scores = index_by_id(result_df)
    assert {doc_id: figures(row) for doc_id, row in scores.items()} == {
        doc_id: expected_scores(text, counts, 3, leave_out=True)
        for doc_id, text in texts.items()
    }
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


@pytest.mark.parametrize("order", [1, 4])
def test_handles_edge_case_and_duplicate_rows(spark, spread_out, order):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_long_text()]),
        (None, "two words"),
        (3, "one"),
        (3, "another one"),
    ]
    counts = count_ngrams([text for _, text in rows], order)
    scores = records(
        backoff.score_leave_one_out(
            create_df_with_clashing_columns(spark, rows, "doc_id long, text string"),
            order,
        )
    )
    scores.sort(key=lambda row: (str(row["doc_id"]), row["n_tokens"]))
    rows.sort(key=lambda row: (str(row[0]), len(words_of(row[1]))))
    assert list(map(figures, scores)) == [
        expected_scores(text, counts, order, leave_out=True) for _, text in rows
    ]


def test_scores_many_blocks_with_small_model(spark, monkeypatch):
    rng = random.Random(1)
    corpus, texts = (
        [" ".join(generate_random_text(rng, 40, 12)) for _ in range(n_docs)]
        for n_docs in (5, 60)
    )
    model = backoff.count_ngrams(create_documents_df(spark, corpus))
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 500)
    scores = index_by_id(backoff.score(create_documents_df(spark, texts), model))
    assert [figures(scores[doc_id]) for doc_id in range(60)] == [
        expected_scores(text, count_ngrams(corpus, 3), 3) for text in texts
    ]


def test_tasks_process_multiple_blocks_when_task_count_is_capped(spark, monkeypatch):
    rng = random.Random(2)
    texts = [" ".join(generate_random_text(rng, 40, 12)) for _ in range(60)]
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 500)
    monkeypatch.setattr(backoff, "MOST_TASKS", 5)
    result_df = backoff.score_leave_one_out(create_documents_df(spark, texts))
    scores = index_by_id(result_df.withColumn("task", F.spark_partition_id()))
    counts = count_ngrams(texts, 3)
    assert {row.pop("task") for row in scores.values()} == set(range(5))
    assert [figures(scores[doc_id]) for doc_id in range(60)] == [
        expected_scores(text, counts, 3, leave_out=True) for text in texts
    ]


def test_handles_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    assert records(backoff.score_leave_one_out(empty_df)) == []
    (row,) = records(
        backoff.score(create_documents_df(spark, ["a"]), backoff.count_ngrams(empty_df))
    )
    assert figures(row) == expected_scores("a", Counter(), 3)
