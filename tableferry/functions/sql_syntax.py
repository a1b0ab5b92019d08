"""Parse MySQL dump statements with column expressions.

A *definition* is a struct of ``schema_name``, ``table_name``, ``columns``, ``keys`` and ``table_options``. Unparsed
clauses are preserved verbatim, so the statement can be reconstructed losslessly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import bind_once, first_label
from tableferry.functions.text_values import unescape

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
INDEX = "index"

# Statement types returned by classify_statement.
ROWS = "rows"
TABLE = "table"
VIEW = "view"
HOUSEKEEPING = "housekeeping"

STRING_LITERAL = r"'(?:[^'\\]++|\\.|'')*+'"
_IDENTIFIER = "`(?:[^`]++|``)++`"
_BALANCED_PARENS = reduce(
    lambda inner, _: rf"\((?:[^()'`]++|{STRING_LITERAL}|{_IDENTIFIER}|{inner})*+\)",
    range(10),
    r"\(\)",
)
_LIST_ITEM = rf"(?s)(?:[^,()'`]++|{STRING_LITERAL}|{_IDENTIFIER}|{_BALANCED_PARENS})++"

# MySQL versioned comments (/*!NNNNN ... */) contain executable SQL, so their contents must be parsed.
_STATEMENT_START = r"(?is)\A\s*+(?:/\*![0-9]*+\s*+)?+"
_COMMENTS = (
    rf"(?s)({STRING_LITERAL}|{_IDENTIFIER})|/\*![0-9]*+|/\*.*?\*/|\*/|(?:--\s|#)[^\n]*+"
)
_BLANK_OR_COMMENT = r"(?s)\A\s*+(?:(?:--|#).*+|/\*(?!!)(?>.*?\*/)\s*+;?+\s*+)?+\z"

_INSERT_HEAD = (
    rf"(?i)\A\s*+(?:INSERT(?:\s++IGNORE)?+|REPLACE)\s++INTO\s++({_IDENTIFIER})\s*+"
    rf"(\((?:\s*+{_IDENTIFIER}\s*+,?+)++\))?+\s*+VALUES\b"
)
_TABLE_HEAD = rf"{_STATEMENT_START}CREATE\s++TABLE\s++(?:IF\s++NOT\s++EXISTS\s++)?+"
_CREATE_TABLE = rf"{_TABLE_HEAD}(?:({_IDENTIFIER})\.)?({_IDENTIFIER})\s*+({_BALANCED_PARENS})((?:(?!\bSELECT\b)[^;']|{STRING_LITERAL})*+);\s*+\z"
_VIEW_HEAD = rf"{_STATEMENT_START}CREATE\s++(?:OR\s++REPLACE\s++)?+(?=VIEW\b|ALGORITHM\b|DEFINER\b|SQL\s++SECURITY\b)"
_CREATE_VIEW = rf"{_VIEW_HEAD}.*?\bVIEW\s++({_IDENTIFIER})\s++AS\s++(.*?)\s*+;\s*+\z"

# Statements that neither define nor modify any data in the dump.
_HOUSEKEEPING = (
    rf"{_STATEMENT_START}(?:SET|USE|(?:UN)?LOCK\s++TABLES|DROP\s++(?:TABLE|VIEW)|CREATE\s++DATABASE|START\s++TRANSACTION|BEGIN"
    rf"|COMMIT|ALTER\s++TABLE\s++{_IDENTIFIER}\s++(?:DIS|EN)ABLE\s++KEYS)\b(?:[^;'`]++|{STRING_LITERAL}|{_IDENTIFIER})*+;\s*+\z"
)

_COLUMN = rf"(?is)\A({_IDENTIFIER})\s++([a-z]++(?:\s*+{_BALANCED_PARENS})?+(?:\s++(?:unsigned|zerofill)\b)*+)\s*+(.*+)"
_DEFAULT = rf"(?is)\A(?:{STRING_LITERAL}|(?!\bDEFAULT\b)[^'])*+DEFAULT\s*+({STRING_LITERAL}|[^\s(]*+(?:{_BALANCED_PARENS})?+)"
_KEY_HEAD = rf"(?is)\A(?:CONSTRAINT\s++(?:{_IDENTIFIER}\s++)?+)?+"
_KEY = rf"(?is)\A(?:[^(`]++|{_IDENTIFIER})*+({_BALANCED_PARENS})(?:\s*+REFERENCES\s++(?:{_IDENTIFIER}\.)?({_IDENTIFIER})\s*+({_BALANCED_PARENS}))?"

_LITERAL = rf"{STRING_LITERAL}|[^\s,();'`]++"
_TUPLE = rf"\(\s*+(?:{_LITERAL})\s*+(?:,\s*+(?:{_LITERAL})\s*+)*+\)"


def is_blank_or_comment(line: Column) -> Column:
    """Return true if the line is blank or contains only a comment."""
    return line.rlike(_BLANK_OR_COMMENT)


def classify_statement(line: Column) -> Column:
    """Return the type of statement that the line starts, or null if it does not start a recognized one."""
    patterns = {
        ROWS: _INSERT_HEAD,
        TABLE: _TABLE_HEAD,
        VIEW: _VIEW_HEAD,
        HOUSEKEEPING: _HOUSEKEEPING,
    }
    return first_label(
        {
            statement_type: line.rlike(pattern)
            for statement_type, pattern in patterns.items()
        }
    )


def parse_insert_header(line: Column) -> Column:
    """Parse an INSERT or REPLACE header into its target table (``into``) and optional column list (``listed``)."""
    column_names = _extract_identifiers(F.regexp_extract(line, _INSERT_HEAD, 2))
    return F.struct(
        _extract_identifier(line, _INSERT_HEAD, 1).alias("into"),
        column_names.alias("listed"),
    )


def begins_with_tuple(line: Column) -> Column:
    """Return true if the line continues the VALUES list of an INSERT or REPLACE."""
    return line.rlike(rf"(?s)\A\s*+{_TUPLE}\s*+[,;]")


def extract_tuples(line: Column) -> Column:
    """Extract the tuples from one line of an INSERT or REPLACE.

    Returns null unless every tuple is complete and followed by a comma or the terminating semicolon.
    """

    def split_tuples(values: Column) -> Column:
        is_well_formed = values.rlike(
            rf"(?s)\A\s*+(?:{_TUPLE}\s*+(?:,\s*+|;\s*+\z))*+\z"
        )
        return F.when(
            is_well_formed, F.regexp_extract_all(values, F.lit(f"(?s){_TUPLE}"), 0)
        )

    return bind_once(F.regexp_replace(line, _INSERT_HEAD, ""), split_tuples)


def extract_literals(row: Column) -> Column:
    """Extract the literals of a tuple as an array of strings."""
    return F.regexp_extract_all(row, F.lit(f"(?s){_LITERAL}"), 0)


def unquote_literal(literal: Column) -> Column:
    """Unquote and unescape a literal. An unquoted NULL becomes null."""
    content = F.substr(literal, F.lit(2), F.length(literal) - 2)
    escaped = F.when(
        content.contains("''"), F.regexp_replace(content, r"(?s)(\\.)|(')'", "$1$2")
    ).otherwise(content)
    return F.when(literal.startswith("'"), bind_once(escaped, unescape)).when(
        F.upper(literal) != "NULL", literal
    )


def parse_create_table(statement: Column) -> Column:
    """Parse a CREATE TABLE statement into a definition; null if it is malformed or has no columns."""

    def parse_statement(text: Column) -> Column:
        items = F.regexp_extract_all(
            F.substr(F.regexp_extract(text, _CREATE_TABLE, 3), F.lit(2)),
            F.lit(_LIST_ITEM),
            0,
        )
        return bind_once(
            F.transform(items, _trim_whitespace),
            lambda entries: _parse_definition(text, entries),
        )

    return bind_once(F.regexp_replace(statement, _COMMENTS, "$1"), parse_statement)


def parse_create_view(statement: Column) -> Column:
    """Parse a CREATE VIEW statement into ``table_name`` and ``query``; null if it is malformed."""
    text = F.regexp_replace(statement, _COMMENTS, "$1")
    view = F.struct(
        _extract_identifier(text, _CREATE_VIEW, 1).alias("table_name"),
        F.regexp_extract(text, _CREATE_VIEW, 2).alias("query"),
    )
    return F.when(text.rlike(_CREATE_VIEW), view)


def format_create_table(definition: Column) -> Column:
    """Format a definition as a single-line CREATE TABLE statement."""
    columns = F.transform(
        definition["columns"],
        lambda c: F.rtrim(
            F.concat_ws(" ", _quote_identifier(c["name"]), c["type"], c["options"])
        ),
    )
    table = F.concat_ws(
        ".",
        _quote_identifier(definition["schema_name"]),
        _quote_identifier(definition["table_name"]),
    )
    items = F.array_join(F.concat(columns, definition["keys"]["text"]), ", ")
    statement = F.format_string(
        "CREATE TABLE %s (%s) %s;", table, items, definition["table_options"]
    )
    # Replace newlines between tokens with spaces, then escape the remaining ones inside quoted strings.
    flattened = F.regexp_replace(
        statement, rf"(?s)\G((?:[^'`\n]++|{STRING_LITERAL}|{_IDENTIFIER})*+)\n", "$1 "
    )
    return F.replace(flattened, F.lit("\n"), F.lit(r"\n"))


def _parse_definition(text: Column, items: Column) -> Column:
    def build_definition(columns: Column) -> Column:
        keys = F.transform(
            F.filter(items, lambda item: ~item.rlike(_COLUMN)), _parse_key
        )
        inline_keys = (
            _extract_inline_keys(columns, *spec)
            for spec in ((PRIMARY_KEY, r"PRIMARY\s+KEY"), (UNIQUE, "UNIQUE"))
        )
        definition = F.struct(
            _extract_identifier(text, _CREATE_TABLE, 1).alias("schema_name"),
            _extract_identifier(text, _CREATE_TABLE, 2).alias("table_name"),
            columns.alias("columns"),
            F.concat(keys, *inline_keys).alias("keys"),
            _trim_whitespace(F.regexp_extract(text, _CREATE_TABLE, 4)).alias(
                "table_options"
            ),
        )
        return F.when(F.size(columns) > 0, definition)

    return bind_once(
        F.transform(F.filter(items, lambda item: item.rlike(_COLUMN)), _parse_column),
        build_definition,
    )


def _parse_column(item: Column) -> Column:
    options = F.regexp_extract(item, _COLUMN, 3)
    return F.struct(
        _extract_identifier(item, _COLUMN, 1).alias("name"),
        F.regexp_extract(item, _COLUMN, 2).alias("type"),
        options.alias("options"),
        _has_keywords(options, r"NOT\s+NULL").alias("not_null"),
        _has_keywords(options, "AUTO_INCREMENT").alias("auto_increment"),
        _extract_or_null(options, _DEFAULT, 1).alias("default"),
    )


def _parse_key(item: Column) -> Column:
    patterns = {
        PRIMARY_KEY: r"PRIMARY\s+KEY",
        UNIQUE: "UNIQUE",
        FOREIGN_KEY: r"FOREIGN\s+KEY",
    }
    return F.struct(
        first_label(
            {
                key_type: item.rlike(rf"{_KEY_HEAD}{pattern}\b")
                for key_type, pattern in patterns.items()
            },
            INDEX,
        ).alias("kind"),
        _extract_identifiers(F.regexp_extract(item, _KEY, 1)).alias("columns"),
        _extract_identifier(item, _KEY, 2).alias("parent_table"),
        _extract_identifiers(F.regexp_extract(item, _KEY, 3)).alias("parent_columns"),
        item.alias("text"),
    )


def _extract_inline_keys(columns: Column, key_type: str, pattern: str) -> Column:
    """Extract column-level key constraints. Their ``text`` is null because the column options already contain it."""
    null_string = F.lit(None).cast("string")
    return F.transform(
        F.filter(columns, lambda column: _has_keywords(column["options"], pattern)),
        lambda column: F.struct(
            F.lit(key_type).alias("kind"),
            F.array(column["name"]).alias("columns"),
            null_string.alias("parent_table"),
            F.array().cast("array<string>").alias("parent_columns"),
            null_string.alias("text"),
        ),
    )


def _has_keywords(options: Column, pattern: str) -> Column:
    return F.regexp_replace(
        options, f"(?s){STRING_LITERAL}|{_IDENTIFIER}|{_BALANCED_PARENS}", "?"
    ).rlike(rf"(?i)\b{pattern}\b")


def _extract_or_null(text: Column, pattern: str, group: int) -> Column:
    return bind_once(
        F.regexp_extract(text, pattern, group), lambda match: F.when(match != "", match)
    )


def _extract_identifier(text: Column, pattern: str, group: int) -> Column:
    return bind_once(_extract_or_null(text, pattern, group), _unquote_identifier)


def _extract_identifiers(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_IDENTIFIER), 0), _unquote_identifier
    )


def _unquote_identifier(name: Column) -> Column:
    return F.replace(
        F.substr(name, F.lit(2), F.length(name) - 2), F.lit("``"), F.lit("`")
    )


def _quote_identifier(name: Column) -> Column:
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))
