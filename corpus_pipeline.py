"""Corpus preprocessing pipeline: quality filtering, deduplication, secret redaction, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.llm import byte_bpe, mixing, near_dedup, quality, secret_scan
from tableferry.llm.queries import BYTE_VOCABULARY, MIX_CONFIG, SOURCE_WEIGHTS
from tableferry.llm.token_ids import vocabulary_path
from tableferry.session import ScratchSpace, written
from tableferry.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules and a tree model trained on the ``labels`` table. Null and empty texts are dropped."""
    return quality.filter_by_quality(
        docs, quality.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are dropped."""
    return near_dedup.drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except example values that appear in many sources. No rows are dropped."""
    return _with_char_count(secret_scan.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target word count. Texts with no words are dropped."""
    return _with_char_count(
        mixing.mix(
            docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
        ).documents()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its byte-level BPE token ``ids`` and ``n_tokens``. Null text yields no tokens."""
    return byte_bpe.encode(
        docs, byte_bpe.ByteBpe.from_rank_file(vocabulary_path(BYTE_VOCABULARY))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results as Parquet to shared storage."""
    *cleaning_stages, (_, mix), (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.written(stage(spark, docs, sf_dir))
        docs = written(mix(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
