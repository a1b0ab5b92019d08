"""Test that each stage's output propagates through the pipeline. The documents and credential are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tableferry.llm.byte_bpe import ByteBpe, decode
from tableferry.llm.queries import BYTE_VOCABULARY
from tableferry.llm.token_ids import vocabulary_path
from tableferry.session import written
from tableferry.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_text, records, words_of

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def write_tables(data_dir, texts, labels):
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ["a", "b", None][doc_id % 3],
            "n_chars": len(text or ""),
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:2], DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": range(len(labels)), "quality": labels}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = [" ".join(generate_random_text(rng, 100)) for _ in range(90)]
    clean_texts[0] += " token=q7Zk2pXw9s"
    low_quality_texts = ["$$$ ".join(generate_random_text(rng, 100)) for _ in range(30)]
    data_dir = write_tables(
        tmp_path,
        [
            *clean_texts,
            *low_quality_texts,
            clean_texts[1],
            f"{clean_texts[2]} more",
            *EDGE_CASE_TEXTS,
        ],
        [1] * 90 + [0] * 20,
    )

    docs = original = read_table(spark, data_dir, "documents")
    results = [
        docs := written(stage(spark, docs, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == original.dtypes for result in results[:-1])
    filtered, deduplicated, redacted, mixed, _ = map(records, results)

    assert sorted(row["doc_id"] for row in filtered) == sorted(
        [0, 1, *range(90), 120, 121]
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(range(90))
    assert sorted(row["text"] for row in redacted) == sorted(
        text.replace("q7Zk2pXw9s", "<SECRET>") for text in clean_texts
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted + mixed)
    words_per_source = Counter(
        row["source"] for row in mixed for _ in words_of(row["text"])
    )
    assert words_per_source == pytest.approx(
        {"a": 6002, "b": 4999.7, None: 2499.8}, abs=0.5
    )
    decoded = records(
        decode(docs, ByteBpe.from_rank_file(vocabulary_path(BYTE_VOCABULARY)))
    )
    assert sorted(row["decoded"].decode() for row in decoded) == sorted(
        row["text"] for row in mixed
    )


def test_empty_input_returns_no_rows_with_expected_columns(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, [], [1]))
    assert (
        result.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
        and result.isEmpty()
    )
