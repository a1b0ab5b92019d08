"""Test that token files round-trip the IDs the tokenizers library produces for each full text."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tableferry.llm import corpus, queries
from tableferry.llm.token_files import TextEncoder, read_token_files, write_token_files
from tableferry.llm.token_ids import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
    words_of,
)


def generate_expected_token_rows(rows, vocabulary, eos_token_id):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary)))
    offset = 0
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


def collect_sorted_by_offset(result):
    return sorted(
        (tuple(row.values()) for row in records(result)), key=lambda row: row[1]
    )


@pytest.fixture(scope="module")
def by_word():
    return TextEncoder.from_file(vocabulary_path(queries.WORD_VOCABULARY), by_word=True)


@pytest.fixture(scope="module")
def whole(by_word):
    return TextEncoder(by_word.definition)


def test_round_trips_sample_documents(spark, data_root, spread_out):
    docs = sorted(
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(data_root / "sf0.001", "documents")
    )
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in generate_expected_token_rows(docs, queries.WORD_VOCABULARY, 2)
    ]
    assert (
        collect_sorted_by_offset(
            queries.token_file_round_trip(spark, str(data_root / "sf0.001"))
        )
        == expected
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text(" \n\x0b\x1c\xa0'sΣe\u03011!", max_size=30)
)
def test_per_word_encoding_matches_full_text_encoding(by_word, whole, text):
    texts = pa.array([text, *words_of(text)])
    assert by_word.ids_of(texts) == whole.ids_of(texts)


@pytest.fixture(scope="module")
def uncased(by_word):
    return TextEncoder(by_word.definition, by_word=True, uncased=True)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.text(st.characters(exclude_categories=["Cs"])))
def test_uncased_encoding_matches_full_text_encoding(uncased, whole, text):
    texts = pa.array([text, None, f"A{text}a. J{text}", *words_of(text)])
    assert uncased.ids_of(texts) == whole.ids_of(texts)


def test_uncased_encoding_handles_mixed_case_punctuation_diacritics_and_special_tokens(
    uncased, whole
):
    fragments = [*"JIs'., 1é\u030c\u0307\u0591", "<|endoftext|>", "<|Endoftext|>"]
    texts = pa.array([*map("".join, product(fragments, repeat=4)), *EDGE_CASE_TEXTS])
    assert uncased.ids_of(texts) == whole.ids_of(texts)


def test_round_trips_edge_case_rows_and_token_ids_above_uint16(
    spark, tmp_path, spread_out
):
    rows = [
        (None, "no id"),
        (-5, "a"),
        (-5, "a"),
        (-5, "b"),
        *enumerate([*EDGE_CASE_TEXTS, generate_long_text()]),
        (2**62, "last"),
    ]
    encoder = TextEncoder.from_file(vocabulary_path("byte_bpe_50k.json"))
    output_dir = str(tmp_path)
    write_token_files(
        create_df_with_clashing_columns(spark, rows[::-1], "doc_id long, text string"),
        output_dir,
        encoder,
        70_000,
    )
    assert collect_sorted_by_offset(read_token_files(spark, output_dir)) == list(
        generate_expected_token_rows(rows, "byte_bpe_50k.json", 70_000)
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_token_files(create_documents_df(spark, []), output_dir, encoder, 2)


def test_reads_documents_by_id_across_segments(spark, tmp_path, by_word, monkeypatch):
    monkeypatch.setattr(corpus, "BATCH_BYTES", 9000)
    texts = ["word " * (i % 11) for i in range(2000)]
    write_token_files(create_documents_df(spark, texts), str(tmp_path), by_word, 2)
    expected = list(
        generate_expected_token_rows(enumerate(texts), queries.WORD_VOCABULARY, 2)
    )
    doc_ids = [0, 300, 301, 1999]
    assert collect_sorted_by_offset(
        read_token_files(spark, str(tmp_path), [*doc_ids, 5000])
    ) == [expected[doc_id] for doc_id in doc_ids]
    assert records(read_token_files(spark, str(tmp_path), [])) == []
    boundaries = [
        row.boundaries for row in spark.read.parquet(f"{tmp_path}/segments").collect()
    ]
    assert len(boundaries) > 4 and sum(map(len, boundaries)) < len(texts)


def test_round_trips_empty_input(spark, tmp_path, by_word):
    write_token_files(create_documents_df(spark, []), str(tmp_path), by_word, 2)
    assert records(read_token_files(spark, str(tmp_path))) == []
