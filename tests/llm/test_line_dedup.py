"""Test that line deduplication keeps only first occurrences, matching a sequential scan of the corpus."""

import random

import pytest
from pyspark.sql import functions as F

from tableferry.llm import queries
from tableferry.llm.line_dedup import UnitConfig, remove_duplicate_units
from tableferry.sources.tables import read_table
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

LINE_DEDUP_UNITS = UnitConfig(min_bytes=1, passage_words=None)


def normalize_lines(text):
    return [" ".join(words_of(line)) for line in text.split("\n") if words_of(line)]


def assert_spans_consistent(row, original):
    boundaries = [
        0,
        *(offset for span in row["removed"] for offset in span.values()),
        len(original or ""),
    ]
    assert boundaries == sorted(boundaries)
    assert row["text"] == (
        original
        and "".join(
            original[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
    )
    assert row["removed_chars"] == len(original or "") - len(row["text"] or "")


def test_removes_only_duplicate_lines_from_sample_documents(spark, sample_dir):
    lines_only = index_by_id(
        remove_duplicate_units(
            read_table(spark, sample_dir, "documents"), UnitConfig(passage_words=None)
        )
    )
    with_passages = index_by_id(queries.repeated_lines(spark, sample_dir))
    seen = set()
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        expected_lines = []
        for line in normalize_lines(doc["text"]):
            expected_lines += [line] * (line.lower() not in seen)
            seen.add(line.lower())
        assert normalize_lines(lines_only[doc["doc_id"]]["text"]) == expected_lines
        assert_spans_consistent(with_passages[doc["doc_id"]], doc["text"])
        assert len(words_of(with_passages[doc["doc_id"]]["text"])) <= len(
            words_of(" ".join(expected_lines))
        )


def test_removes_duplicate_lines_regardless_of_length(spark):
    texts = [
        "first\nAll rights reserved.\n-",
        "second\nall rights reserved.",
        "-\nthird",
    ]
    result = index_by_id(remove_duplicate_units(create_documents_df(spark, texts)))
    assert [result[doc_id]["text"] for doc_id in range(3)] == [
        texts[0],
        "second",
        "third",
    ]
    assert [result[doc_id]["n_repeats"] for doc_id in range(3)] == [0, 1, 1]


def test_ignores_case_and_whitespace_and_reports_original_offsets(spark):
    texts = [
        "Ça va\nbye",
        "🙂İ\n  ÇA \t VA\r\n end\nbye",
        "ça va\n\nnew\nnew\nlast",
        "BYE",
    ]
    result = index_by_id(
        remove_duplicate_units(create_documents_df(spark, texts), LINE_DEDUP_UNITS)
    )
    assert [result[doc_id]["text"] for doc_id in range(4)] == [
        "Ça va\nbye",
        "🙂İ\r\n end",
        "new\nlast",
        "",
    ]
    assert result[1]["removed"] == [{"start": 2, "end": 12}, {"start": 18, "end": 22}]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    docs_df = create_documents_df(spark, ["a\nb\n\nc\nd", "a b\n \nc"])
    result = index_by_id(
        remove_duplicate_units(
            docs_df, UnitConfig(paragraphs=True, min_bytes=1), rank=-F.col("doc_id")
        )
    )
    assert [result[doc_id]["text"] for doc_id in range(2)] == ["c\nd", "a b\n \nc"]


def test_removes_all_duplicate_passages_embedded_in_lines(spark, spread_out):
    rng = random.Random(5)
    passages = [generate_random_text(rng, 50) for _ in range(60)]
    inserted_passages = [*passages, *passages, *passages[:1] * 200, *[[]] * 100]
    contexts = [
        (
            generate_random_text(rng, rng.randrange(80)),
            generate_random_text(rng, rng.randrange(1, 80)),
        )
        for _ in inserted_passages
    ]
    texts = [
        " ".join([*prefix, *passage, *suffix])
        for passage, (prefix, suffix) in zip(inserted_passages, contexts, strict=True)
    ]
    for doc_id, row in index_by_id(
        remove_duplicate_units(create_documents_df(spark, texts))
    ).items():
        prefix, suffix = contexts[doc_id]
        assert_spans_consistent(row, texts[doc_id])
        assert row["text"].startswith(" ".join(prefix)) and row["text"].endswith(
            " ".join(suffix)
        )
        n_removed_words = len(words_of(texts[doc_id])) - len(words_of(row["text"]))
        assert n_removed_words == (
            50 if doc_id >= 60 and inserted_passages[doc_id] else 0
        )
        assert bool(row["n_shared"]) == bool(inserted_passages[doc_id])


@pytest.mark.parametrize("step", [1, -1])
def test_removes_entire_duplicate_passage_when_substring_precedes_first_occurrence(
    spark, step
):
    rng, cases = random.Random(6), []
    for _ in range(20):
        passage = generate_random_text(rng, 70)
        repeated = generate_random_text(rng, 50)
        prefix = generate_random_text(rng, 30)
        suffix = generate_random_text(rng, 30)
        cases += [
            (passage[10:60], passage[10:60]),
            (passage, passage[:10] + passage[60:]),
        ]
        cases += [
            (prefix + passage + suffix, prefix + suffix),
            (repeated + suffix + repeated, repeated + suffix),
        ]
    texts, expected_texts = (
        [" ".join(words) for words in word_lists]
        for word_lists in zip(*cases[::step], strict=True)
    )
    result = index_by_id(
        remove_duplicate_units(
            create_documents_df(spark, texts), rank=F.col("doc_id") * step
        )
    )
    assert [result[doc_id]["text"] for doc_id in range(len(texts))] == expected_texts


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts * 2)]
    result = records(
        remove_duplicate_units(
            create_df_with_clashing_columns(
                spark, [*rows, rows[4], (None, "one", None)]
            ),
            UnitConfig(min_bytes=1),
        )
    )
    assert len(result) == len(rows) + 2
    for row in result:
        doc_id = row["doc_id"]
        assert_spans_consistent(row, "one" if doc_id is None else rows[doc_id][1])
        assert bool(words_of(row["text"])) == (
            doc_id is None or 3 < doc_id < len(texts)
        )
    assert records(remove_duplicate_units(create_documents_df(spark, []))) == []


def test_rejects_passage_length_shorter_than_match_window():
    with pytest.raises(ValueError):
        UnitConfig(passage_words=20)
