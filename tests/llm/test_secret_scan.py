"""Test secret scanning against reference regexes. All credentials here are fake and grant no access."""

import random
import re
import string
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.llm import queries
from tableferry.llm.secret_scan import ExampleCriteria, redact, scan
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    generate_long_text,
    records,
    read_sample_rows,
    create_df_with_clashing_columns,
)

BASE = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def generate_fake_secret(seed, length, alphabet=string.ascii_letters + string.digits):
    return "7" + "".join(random.Random(seed).choices(alphabet, k=length - 1))


def assert_base_spans_detected(row, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    expected_spans = [span for *_, span in spans]
    assert [row[f"n_{kind}"] for kind in BASE] == [
        sum(span.startswith(kind) for span in expected_spans) for kind in BASE
    ]
    assert row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
    assert [
        span for span in row["spans"].split(",") if span.split(":")[0] in BASE
    ] == expected_spans


def test_findings_match_reference_on_sample_documents(spark, sample_dir):
    result = index_by_id(queries.secret_findings(spark, sample_dir))
    assert any(row["n_live"] for row in result.values())
    for doc in read_sample_rows(sample_dir, "documents"):
        assert_base_spans_detected(result.pop(doc["doc_id"]), doc["text"])
    assert not result


def test_findings_match_reference_on_fuzzed_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(2)
    fragments = "token PassWd API_key ſecret to\u212aen = = : ' \" 🙂 AKIA 0A1B2C 0123456789abcdef0 e".split()
    fragments += [" ", "\n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_long_text()} token: secret: abcdefgh é token='{'a' * 32}' {'b' * 31} AKIA{'7' * 11}",
    ]
    columns = {
        "doc_id": range(len(texts)),
        "text": texts,
        "source": pa.nulls(len(texts), pa.string()),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    result = index_by_id(queries.secret_findings(spark, str(tmp_path)))
    assert all(sum(row[f"n_{kind}"] for row in result.values()) > 10 for kind in BASE)
    for doc_id, text in enumerate(texts):
        assert_base_spans_detected(result[doc_id], text)


@pytest.fixture(scope="module")
def held(spark):
    """Return documents with a documentation example, a secret reused by one owner, a leak in duplicated text, and a placeholder."""
    example_secret = generate_fake_secret(1, 12)
    reused_secret = generate_fake_secret(2, 12)
    leaked_secret = generate_fake_secret(3, 12)
    opaque_secret = generate_fake_secret(4, 40)
    rows = [
        (n, f"{n} token={example_secret} {opaque_secret}", f"owner{n % 3}")
        for n in range(100)
    ]
    rows += [(n, f"{n} token={reused_secret}", "owner0") for n in range(100, 110)]
    rows += [(n, f"🙂 token={leaked_secret}", f"owner{n}") for n in range(110, 120)]
    return create_df_with_clashing_columns(
        spark, [*rows, (120, "password: changeme1", None), (121, None, None)]
    )


def test_classifies_findings_by_owner_and_repository_counts(held, spread_out):
    def collect_verdicts(criteria):
        result = index_by_id(scan(held, criteria))
        fields = "kind", "n_repositories", "n_owners", "verdict"
        findings = (
            finding
            for doc_id in (0, 100, 110, 120, 121)
            for finding in result[doc_id]["findings"]
        )
        return [tuple(map(finding.get, fields)) for finding in findings]

    assert collect_verdicts(ExampleCriteria()) == [
        ("assign", 100, 3, "example"),
        ("assign", 10, 1, "live"),
        ("assign", 1, 10, "live"),
        ("assign", 1, 1, "doubtful"),
    ]
    assert collect_verdicts(ExampleCriteria(repository="doc_id", min_owners=4))[:4] == [
        ("assign", 100, 3, "live"),
        ("opaque", 100, 3, "live"),
        ("assign", 10, 1, "live"),
        ("assign", 10, 10, "example"),
    ]


def test_redacts_all_findings_except_examples(held):
    before = index_by_id(held)
    after = index_by_id(redact(held))
    assert (
        after[0] == before[0]
        and after[121] == before[121]
        and len(after) == len(before)
    )
    redacted_texts = [after[doc_id]["text"] for doc_id in (100, 110, 120)]
    assert redacted_texts == [
        "100 token=<SECRET>",
        "🙂 token=<SECRET>",
        "password: <SECRET>",
    ]


def test_redact_handles_additional_formats_overlapping_spans_and_null_ids(spark):
    secrets_by_template = {
        "use {} here": "ghp_" + generate_fake_secret(5, 30),
        "db://admin:{}@host/x": generate_fake_secret(6, 10),
        "Bearer {}": generate_fake_secret(7, 20),
        "-----BEGIN PRIVATE KEY-----\n{}-----END PRIVATE KEY-----": f"{generate_fake_secret(8, 64)}\n{generate_fake_secret(9, 64)}\n",
        'secret = "{}"': generate_fake_secret(10, 40, "0123456789abcdef") + ".tail",
        "Donaudampfschifffahrtsgesellschaft": "",
    }
    rows = [
        (None, template.format(secret), None)
        for template, secret in secrets_by_template.items()
    ] * 2
    result = records(redact(create_df_with_clashing_columns(spark, rows), mask="*"))
    assert sorted(row["text"] for row in result) == sorted(
        [template.format("*") for template in secrets_by_template] * 2
    )
    assert all(
        row[name] == "mine" for row in result for name in CONFLICTING_COLUMN_NAMES
    )


def test_empty_input_returns_no_rows(spark):
    assert records(scan(create_documents_df(spark, []))) == []
