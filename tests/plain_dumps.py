"""Line-by-line reference parser for the sample dumps, used to test the distributed parser."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal

import numpy as np

from tests.support import connect_duckdb

QUOTED_STRING_PATTERN = r"'(?:[^'\\]|\\.)*'"
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\0", "Z": "\x1a"}
INTEGER_BIT_WIDTHS = {
    "tinyint": 8,
    "smallint": 16,
    "mediumint": 24,
    "int": 32,
    "bigint": 64,
}
CONSTRAINT_TYPES = {
    "PRIMARY": "primary_key",
    "UNIQUE": "unique",
    "CONSTRAINT": "foreign_key",
}


@dataclass
class Dump:
    """A parsed table dump.

    ``columns`` maps names to (type, NOT NULL, default, AUTO_INCREMENT). ``rows`` is None if any row fails to parse.
    """

    table: str
    columns: dict = field(default_factory=dict)
    keys: list = field(default_factory=list)
    rows: list | None = None


def load_valid_dumps(data_dir):
    """Return the complete dumps that contain exactly one CREATE TABLE, keyed by path."""
    lines_by_path, dumps = defaultdict(dict), {}
    for path, line_no, line in (
        connect_duckdb(data_dir).sql("FROM mixed_dump_lines").fetchall()
    ):
        lines_by_path[path][line_no] = line
    for path, lines_by_number in sorted(lines_by_path.items()):
        lines = [
            lines_by_number.get(line_no)
            for line_no in range(1, len(lines_by_number) + 1)
        ]
        if None not in lines and lines[-1].startswith("-- Dump completed"):
            ddl_starts = [
                line_no
                for line_no, line in enumerate(lines)
                if line.startswith("CREATE TABLE")
            ]
            if len(ddl_starts) == 1:
                ddl_end = next(
                    line_no
                    for line_no, line in enumerate(lines)
                    if line.startswith(")")
                )
                dumps[path] = dump = parse_table_definition(
                    lines[ddl_starts[0] : ddl_end]
                )
                try:
                    dump.rows = list(parse_rows(lines[ddl_end + 1 :], dump))
                except (ValueError, ArithmeticError):
                    continue
    return dumps


def names_in(text):
    return re.findall("`([^`]+)`", text)


def parse_table_definition(lines):
    dump = Dump(names_in(lines[0])[0])
    for line in (
        line.strip().removesuffix(",").partition(" COMMENT ")[0] for line in lines[1:]
    ):
        if line.startswith("`"):
            name, column_type, options = re.fullmatch(
                r"`(.+)` (enum\(.*'\)|\S+(?: unsigned)?)(.*)", line
            ).groups()
            default = (
                options.partition(" DEFAULT ")[2].partition(" ON UPDATE")[0] or "NULL"
            )
            default = (
                None
                if default == "NULL"
                else default[1:-1].replace("''", "'") if default[0] == "'" else default
            )
            dump.columns[name] = (
                column_type,
                "NOT NULL" in options,
                default,
                "AUTO_INCREMENT" in options,
            )
        elif column_type := CONSTRAINT_TYPES.get(line.split()[0]):
            key_clause, _, references_clause = line.partition("(")[2].partition(
                "REFERENCES"
            )
            dump.keys.append(
                (column_type, names_in(key_clause), names_in(references_clause))
            )
    return dump


def parse_rows(lines, dump):
    defaults = {
        name: default and cast_value(default, column_type)
        for name, (column_type, _, default, _) in dump.columns.items()
    }
    for line in lines:
        if insert_match := re.match(
            r"(?:INSERT|INSERT +IGNORE|REPLACE) INTO (.*?) VALUES ?", line
        ):
            (table, *insert_columns), line = (
                names_in(insert_match[1]),
                line[insert_match.end() :],
            )
            if table != dump.table:
                raise ValueError(table)
        elif line.startswith(("--", "/*!", "LOCK", "UNLOCK")):
            continue
        row_pattern = rf"\(((?:{QUOTED_STRING_PATTERN}|[^'()])*)\)[,;]"
        if re.sub(row_pattern, "", line):
            raise ValueError(line)
        for row_text in re.findall(row_pattern, line):
            column_literals = zip(
                insert_columns or dump.columns,
                re.findall(rf"{QUOTED_STRING_PATTERN}|[^,]+", row_text),
                strict=True,
            )
            yield defaults | {
                name: parse_literal(literal, dump.columns[name][0])
                for name, literal in column_literals
            }


def parse_literal(literal, column_type):
    if literal.startswith("'"):
        return cast_value(
            re.sub(
                r"\\(.)",
                lambda escape: ESCAPES.get(escape[1], escape[1]),
                literal[1:-1],
            ),
            column_type,
        )
    return None if literal == "NULL" else cast_value(literal, column_type)


def cast_value(text, column_type):
    base_type = re.match("[a-z]+", column_type)[0]
    if base_type in INTEGER_BIT_WIDTHS:
        if (
            not 0
            <= int(text)
            + (
                0
                if "unsigned" in column_type
                else 2 ** (INTEGER_BIT_WIDTHS[base_type] - 1)
            )
            < 2 ** INTEGER_BIT_WIDTHS[base_type]
        ):
            raise ValueError(text)
        return int(text)
    if base_type == "decimal":
        precision, scale = map(int, re.findall(r"\d+", column_type))
        if Decimal(text).copy_abs() >= 10 ** (precision - scale):
            raise ValueError(text)
        return f"{Decimal(text):.{scale}f}" if precision > 38 else Decimal(text)
    if base_type in ("date", "datetime", "timestamp"):
        try:
            return (date if base_type == "date" else datetime).fromisoformat(text)
        except ValueError:
            return None
    if base_type in ("float", "double"):
        return float(np.float32(text) if base_type == "float" else text)
    return bytes.fromhex(text[2:]) if base_type in ("varbinary", "longblob") else text
