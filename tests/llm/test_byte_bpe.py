"""Test that the SentencePiece model built from a rank file produces the same token IDs as tiktoken."""

import base64
from hashlib import sha256
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import byte_bpe, queries, token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_long_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.ByteBpe.from_rank_file(
        token_ids.vocabulary_path(queries.BYTE_VOCABULARY)
    )


@pytest.fixture(scope="module")
def expected_ids():
    lines = token_ids.vocabulary_path(queries.BYTE_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_sample_documents_match_tiktoken_and_round_trip(
    spark, sample_dir, expected_ids
):
    result = index_by_id(queries.byte_bpe_round_trip(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = expected_ids(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        assert tuple(result.pop(doc["doc_id"]).values()) == (
            doc["doc_id"],
            len(ids),
            *digests,
        )
    assert not result


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.text(st.characters(exclude_categories=["Cs"]))
    | st.text(" \n\t\x1c\x85\xa0'stlaé1!", max_size=40)
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, expected_ids, text):
    ids = tokenizer.ids_of(pa.array([text]))
    assert ids.to_pylist() == [expected_ids(text)]
    assert tokenizer.bytes_of(ids).to_pylist() == [text.encode()]


def test_pretokenization_matches_tiktoken_for_every_character():
    # Each probe byte merges with the next byte unless pre-tokenization splits them.
    pairs = [bytes([probe, byte]) for probe in b"a1!" for byte in range(256)]
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(pairs, 256)}
    encoding = tiktoken.Encoding(
        "probes",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    # Only the first four Unicode planes contain letters or digits.
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [
        "".join(f"a{char}1{char}!{char}" for char in batch)
        for batch in batched(characters, 256)
    ]
    actual_ids = byte_bpe.ByteBpe(ranks).ids_of(pa.array(texts))
    mismatches = [
        text[1]
        for text, ids in zip(texts, actual_ids, strict=True)
        if ids.as_py() != encoding.encode(text)
    ]
    assert mismatches == []


def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_long_text(), "one"]
    encoded_df = byte_bpe.encode(
        create_df_with_clashing_columns(spark, [(None, text, None) for text in texts]),
        tokenizer,
    )
    assert [(row["ids"], row["rank"]) for row in records(encoded_df)] == [
        (expected_ids(text), "mine") for text in texts
    ]
    assert [
        row["decoded"].decode()
        for row in records(byte_bpe.decode(encoded_df, tokenizer))
    ] == [t or "" for t in texts]
    assert records(byte_bpe.encode(create_documents_df(spark, []), tokenizer)) == []


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    tokenizer = byte_bpe.ByteBpe(
        SINGLE_BYTES | {b"ab": 301, b"bc": 300, b"aa": 302, b"xyz": 400}
    )
    ids = tokenizer.ids_of(pa.array(["abc", "aaa", "xyz", "xyzz"]))
    assert ids.to_pylist() == [[97, 300], [302, 97], [400], list(b"xyzz")]


def test_unknown_ids_decode_to_null():
    ids = pa.array(
        [[195], None, [], [97, 299], [97, None], [-1], [301]], pa.list_(pa.int32())
    )
    decoded = byte_bpe.ByteBpe(SINGLE_BYTES | {b"bc": 300}).bytes_of(ids)
    assert decoded.to_pylist() == [b"\xc3", b"", b"", None, None, None, None]


def test_rejects_invalid_vocabularies():
    for ranks in (
        {b"a": 0},
        SINGLE_BYTES | {b"ab": 7},
        SINGLE_BYTES | {b"ab": 1 << 24},
    ):
        with pytest.raises(ValueError):
            byte_bpe.ByteBpe(ranks)


def test_cache_reencodes_pieces_only_after_eviction():
    def count_cache_misses(slots):
        misses = []
        cache = token_ids.TokenIdCache(
            lambda pieces: misses.extend(pieces) or [[int(n)] * int(n) for n in pieces],
            slots,
        )
        for i in range(100):
            texts = [[str(i % 9), "7", "0", "7"], [], None]
            assert cache.ids_of(pa.array(texts)).to_pylist() == [
                [i % 9] * (i % 9) + [7] * 14,
                [],
                [],
            ]
        return len(misses)

    assert count_cache_misses(slots=1 << 20) == 9
    assert count_cache_misses(slots=2) > 50 and count_cache_misses(slots=10) > 50
