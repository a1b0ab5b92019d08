"""Byte-level BPE over a ranked vocabulary, implemented with SentencePiece.

SentencePiece merges the adjacent pair whose combined piece has the highest score, leftmost first. Mapping each byte
to one character and using the negated rank as the score reproduces a rank file's merges exactly. The model is
therefore built directly from the vocabulary, without training.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tableferry.llm.arrays import to_list_array, flatten_list_array
from tableferry.llm.corpus import Columns, with_computed_columns
from tableferry.llm.token_ids import TokenIdCache, cache_per_worker

# The pre-tokenisation pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. Tiktoken does not recognise them, so it splits them like symbols.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = "[{}]".format(
    regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)
)

# Map bytes to the letters starting at U+0100, none of which has special meaning in SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

_PRE_TOKEN_CACHE_SIZE = 1 << 20

# Field numbers and enum values from SentencePiece's model protobuf.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


class ByteBpe:
    """A tokenizer that uses token ``ranks`` as IDs. Only its vocabulary and split pattern are pickled for tasks."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            len(set(ranks.values())) < len(ranks)
            or not 0 <= min(ranks.values()) <= max(ranks.values()) < 1 << 24
        ):
            raise ValueError(
                "Ranks must be distinct and, to be exact as scores, between 0 and 2^24"
            )
        self._ranks, self._pattern = dict(ranks), pattern

    @classmethod
    def from_rank_file(cls, path: Path | str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a tokenizer from a file with a base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._ranks, self._pattern)

    def sentencepiece_model(self) -> bytes:
        """Serialise the model: tokens in vocabulary order, then the unknown piece required by the format."""
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _bytes_to_unicode(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
            for token, rank in self._ranks.items()
            if token
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer_spec = _encode_protobuf_field(
            _NORMALIZER_NAME, b"identity"
        ) + b"".join(_encode_protobuf_field(flag, 0) for flag in disabled_flags)
        settings = _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        ) + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer_spec)
        return (
            b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
            + settings
        )

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token IDs, processing each pre-token independently."""
        strings = texts.fill_null("").to_pylist()
        pre_tokens = list(map(self._splitter.findall, strings))
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _NEWER_CHARACTER).fill_null(False)
        ):
            masked_text = regex.sub(
                _NEWER_CHARACTER, "\N{REPLACEMENT CHARACTER}", strings[row]
            )
            pre_tokens[row] = [
                strings[row][match.start() : match.end()]
                for match in self._splitter.finditer(masked_text)
            ]
        return self._pieces.ids_of(pa.array(pre_tokens, pa.list_(pa.string())))

    def bytes_of(self, ids: pa.Array) -> pa.Array:
        """Decode lists of token IDs to bytes."""
        flat_ids, offsets = flatten_list_array(ids)
        token_ids = flat_ids.fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(self._tokens)))
        )
        return pc.binary_join(to_list_array(tokens, offsets), b"")

    @cached_property
    def _splitter(self) -> regex.Pattern:
        splitter = regex.compile(self._pattern)
        if splitter.groups:
            raise ValueError("The split pattern may have only non-capturing groups")
        return splitter

    @cached_property
    def _pieces(self) -> TokenIdCache:
        model = SentencePieceProcessor(model_proto=self.sentencepiece_model())
        ranks = self._ranks
        piece_ranks = [rank for token, rank in ranks.items() if token]

        def encode_pre_tokens(pre_tokens: list[bytes]) -> Iterator[list[int]]:
            encoded = model.encode(
                list(map(_bytes_to_unicode, pre_tokens)), num_threads=1
            )
            for pre_token, piece_ids in zip(pre_tokens, encoded, strict=True):
                # A pre-token in the vocabulary maps directly to its ID, even if no sequence of merges produces it.
                yield (
                    [ranks[pre_token]]
                    if pre_token in ranks
                    else [piece_ranks[piece_id] for piece_id in piece_ids]
                )

        return TokenIdCache(encode_pre_tokens, _PRE_TOKEN_CACHE_SIZE)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )


def encode(docs: DataFrame, tokenizer: ByteBpe, and_decode: bool = False) -> DataFrame:
    """Replace ``text`` with its token ``ids`` and their count ``n_tokens``, without special tokens or a shuffle.

    If ``and_decode`` is set, also add the ``decoded`` bytes in the same pass so the round trip can be verified.
    Null text is treated as empty. Rows are encoded independently; other columns are kept unless their names conflict.
    """
    get_tokenizer = cache_per_worker(docs.sparkSession, tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = get_tokenizer().ids_of(batch["text"])
        columns = {"ids": ids, "n_tokens": pc.list_value_length(ids).cast(pa.int64())}
        return (
            {**columns, "decoded": get_tokenizer().bytes_of(ids)}
            if and_decode
            else columns
        )

    return with_computed_columns(
        docs,
        encode_batch,
        "ids array<int>, n_tokens long" + ", decoded binary" * and_decode,
    )


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace ``ids`` with their ``decoded`` bytes, which may contain incomplete UTF-8 characters.

    Null lists are treated as empty. A list containing a null or unknown ID decodes to null.
    """
    return with_computed_columns(
        df,
        lambda batch: {"decoded": tokenizer.bytes_of(batch["ids"])},
        "decoded binary",
        ("ids",),
    )


def _bytes_to_unicode(raw: bytes) -> str:
    return raw.decode("latin-1").translate(_BYTE_ALPHABET)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
