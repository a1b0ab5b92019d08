"""Helpers for building synthetic test documents from random and edge-case text."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tableferry.sources.local_rows import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "  Two  WORDS\n",
        "a\xa0b\x1cc\x85d\u2028e \x00 \x1f",
    ),
    *(
        "É é e\u0301 İ ǅ ΟΔΟΣ ß \u212a",
        "𠮷🙂 倉庫の番人 \uffff \ufeffx",
        "it's they'LL 12345 ３ ½ <unk> ▁ Ā <|endoftext|>",
    ),
    *(
        "x" * 5000,
        "again " * 3000,
        "same line\nsame line\n same line\n\n\n \n \nsame line\r\nsame line",
    ),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block bucket count digest document ids kept key label n_tokens node offset part rank row score size spans stream
    taken unit vector weight _salt _group _slice
""".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_text(rng, n_words, vocab_size=10**6):
    """Return a list of alphabetic words sampled uniformly from a vocabulary of ``vocab_size`` words."""
    digits_to_letters = str.maketrans("0123456789", "ghiklmnopu")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def generate_long_text(n_words=200_000):
    """Generate a text larger than one batch."""
    return " ".join(generate_random_text(random.Random(0), n_words, 5000))


def create_documents_df(spark, texts):
    """Create a single-source documents DataFrame with IDs starting at 0 and conflicting column names."""
    return create_df_with_clashing_columns(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def create_df_with_clashing_columns(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_local_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(result):
    return result.toArrow().to_pylist()


def index_by_id(result):
    rows = records(result)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
