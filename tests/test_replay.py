"""Test SQL dump loading against a character-level reference parser. All dumps, including corrupt ones, are synthetic."""

import gzip
from collections import defaultdict
from datetime import datetime

import pytest
from tableferry.queries import dumps
from tableferry.schemas import DUMP_LINES_SCHEMA
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.pooled import DATABASE_COLUMN, PooledTable
from tableferry.sources.stored import VersionedTable
from tests.support import connect_duckdb, sort_rows, collect_sorted_rows

INSERT = "INSERT INTO `message_body` VALUES "
DUMP_COMPLETED_MARKER = "-- Dump completed on 2025-01-01"
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "Z": "\x1a"}


def parse_statement(line):
    """Parse an INSERT statement into typed tuples. Raise ValueError or IndexError if it is malformed."""
    if not line.startswith(INSERT + "("):
        raise ValueError(line)
    pos, rows, literals = len(INSERT) + 1, [], []
    while True:
        quoted, text = line[pos] == "'", ""
        pos += quoted
        while line[pos] not in ("'" if quoted else ",)"):
            escaped = quoted and line[pos] == "\\"
            text += ESCAPES.get(line[pos + 1], line[pos + 1]) if escaped else line[pos]
            pos += 1 + escaped
        pos += quoted
        literals.append((quoted, text))
        if line[pos] == ",":
            pos += 1
            continue
        rows.append(
            tuple(
                parse_value(*literal, index)
                for literal, index in zip(literals, range(5), strict=True)
            )
        )
        if line[pos:] == ");":
            return rows
        if line[pos : pos + 3] != "),(":
            raise ValueError(line)
        pos, literals = pos + 3, []


def parse_value(quoted, text, column_index):
    match quoted, column_index:
        case False, _ if text == "NULL":
            return None
        case False, 0 | 1 if -(2**63) <= int(text) < 2**63:
            return int(text)
        case True, 2 if (
            "".join("0" if c.isdigit() else c for c in text) == "0000-00-00 00:00:00"
        ):
            try:
                return datetime.fromisoformat(text)
            except ValueError:
                return None
        case True, 3:
            return text
        case _, 4 if (
            text == ""
            and quoted
            or text.startswith("0x")
            and len(text) > 2
            and not quoted
        ):
            return bytes.fromhex(text[2:])
    raise ValueError(text)


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    """Map each sample dump path to its parsed rows, or to None if the dump must be rejected."""
    lines_by_path = defaultdict(dict)
    rows_by_path = {}
    for path, line_number, line in (
        connect_duckdb(sample_dir).sql("FROM dump_lines").fetchall()
    ):
        lines_by_path[path][line_number] = line
    for path, lines in lines_by_path.items():
        rows_by_path[path] = None
        if sorted(lines) == list(range(1, len(lines) + 1)) and lines[
            len(lines)
        ].startswith("-- Dump completed"):
            try:
                inserts = [
                    line for line in lines.values() if line.startswith("INSERT INTO")
                ]
                rows_by_path[path] = [
                    row for line in inserts for row in parse_statement(line)
                ]
            except (ValueError, IndexError):
                continue
    return rows_by_path


@pytest.fixture
def target(spark, tmp_path):
    return PooledTable(spark, str(tmp_path), "message_body")


@pytest.fixture
def quarantine(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "quarantine")


def create_duplicated_lines_df(spark, files):
    rows = [
        (path, number, line)
        for path, lines in files.items()
        for number, line in enumerate(lines, 1)
        if line
    ]
    return create_local_dataframe(spark, rows * 2, DUMP_LINES_SCHEMA)


def read_messages(target):
    return collect_sorted_rows(
        target.read(if_absent=dumps.MESSAGE_BODY).select(
            DATABASE_COLUMN, *dumps.MESSAGE_BODY.names
        )
    )


def test_sample_dump_import_matches_reference_parser(spark, sample_dir, sample_files):
    expected = [
        (path.split("/")[0], *row)
        for path, rows in sample_files.items()
        for row in rows or []
    ]
    assert None in sample_files.values()
    assert collect_sorted_rows(
        dumps.import_sql_dump_files(spark, sample_dir)
    ) == sort_rows(expected)


def test_sample_dump_replay_uses_embedded_schema(spark, sample_dir, sample_files):
    result = (
        dumps.replay_any_sql_dump(spark, sample_dir)
        .filter("path LIKE '%/message_body.sql.gz'")
        .collect()
    )
    expected_counts = {
        path: None if rows is None else len(rows) for path, rows in sample_files.items()
    }
    assert {row.path: row.loaded_rows for row in result} == expected_counts
    assert {row.columns for row in result if not row.reason} == {
        "message_id bigint, sender_id bigint, sent timestamp_ntz, subject string, payload binary"
    }
