"""Queries that apply the LLM operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import (
    backoff,
    byte_bpe,
    chat,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    quality,
    secret_scan,
)
from tableferry.llm.arrays import flatten_list_array
from tableferry.llm.corpus import Columns, with_computed_columns
from tableferry.llm.token_files import TextEncoder, read_token_files, write_token_files
from tableferry.llm.token_ids import vocabulary_path
from tableferry.session import new_scratch_path
from tableferry.sources.tables import read_table, read_tables

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(scale=1.5, max_epochs=2)
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's leave-one-out trigram score and perplexity."""
    return backoff.score_leave_one_out(read_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with the spans to train on."""
    return chat.render_perspectives(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    ).usage()


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.from_rank_file(vocabulary_path(BYTE_VOCABULARY))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, tokenizer, and_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's location, length and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    encoder = TextEncoder.from_file(
        vocabulary_path(WORD_VOCABULARY), by_word=True, uncased=True
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, encoder, EOS_TOKEN_ID
    )
    return with_computed_columns(
        read_token_files(spark, output_dir),
        _compute_checksums,
        "ids_crc32 long",
        consuming=("ids",),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels; return each document's statistics and whether it passes the filter."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return quality.predict_quality(docs, quality.train(docs, labels))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus; return each document with its removed spans."""
    return line_dedup.remove_duplicate_units(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential counts by kind, their spans, and the live and example counts."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    return secret_scan.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(
            format_spans(filter_findings("kind", *secret_scan.BASE_KINDS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return near_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def _compute_checksums(batch: pa.RecordBatch) -> Columns:
    flat_ids, offsets = flatten_list_array(batch["ids"])
    ids = flat_ids.to_numpy().astype("<u4")
    return {
        "ids_crc32": [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)]
    }
