"""Format and parse the literals in MySQL INSERT statements.

All patterns use possessive quantifiers to avoid backtracking and stack overflows, so lines of any length are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.columns import any_of, as_column, backticked, bind_once
from tableferry.functions.text_values import decode, encode, needs_encoding
from tableferry.functions.times import epoch_micros, from_epoch_micros, micros_text

INSERT_KEYWORDS = "INSERT INTO"
DUMP_TRAILER = "-- Dump completed"
ROW_COUNT_PREFIX = "-- Rows dumped: "

# Field metadata marking a timestamp column whose literals have no fractional seconds.
WHOLE_SECONDS_METADATA = {"whole_seconds": True}

QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|\\.)*+'"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
FLOAT_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+|'NaN'|'-?Infinity'"
HEX_PATTERN = r"0x(?:\p{XDigit}\p{XDigit})++|''"

_NULL = "NULL"

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}


def insert_prefix(table: str) -> str:
    """Return the prefix shared by all INSERT statements for ``table``."""
    return f"{INSERT_KEYWORDS} {backticked(table)} VALUES "


def tuple_text(schema: StructType) -> Column:
    """Format a row as an INSERT value tuple, such as ``(1,'it\\'s',NULL)``."""
    literals = [
        F.coalesce(_format_literal(as_column(field.name), field.dataType), F.lit(_NULL))
        for field in schema
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *literals), F.lit(")"))


def extract_insert_tuples(line: Column, table: str) -> Column:
    """Extract the tuples of a valid INSERT statement as an array of strings."""
    return F.regexp_extract_all(
        _strip_insert_prefix(line, table),
        F.lit(rf"(?s)\((?:{QUOTED_STRING_PATTERN}|[^'()]++)*+\)"),
        0,
    )


def extract_insert_literals(line: Column, table: str, num_columns: int) -> Column:
    """Extract the literals of a valid INSERT statement as one array of ``num_columns`` strings per tuple."""

    def split_into_rows(literals: Column) -> Column:
        row_starts = F.sequence(F.lit(1), F.size(literals), F.lit(num_columns))
        return F.transform(
            row_starts, lambda start: F.slice(literals, start, num_columns)
        )

    return bind_once(
        F.regexp_extract_all(
            _strip_insert_prefix(line, table),
            F.lit(rf"(?s){QUOTED_STRING_PATTERN}|[^,();']++"),
            0,
        ),
        split_into_rows,
    )


def is_valid_insert(line: Column, table: str, schema: StructType) -> Column:
    """Return true if the line is a single complete INSERT into ``table`` whose literals all conform to ``schema``."""

    def matches_pattern(limit_digits: bool) -> Column:
        row_pattern = (
            r"\("
            + ",".join(
                f"(?:{_NULL}|{_pattern(field, limit_digits)})" for field in schema
            )
            + r"\)"
        )
        return _strip_insert_prefix(line, table).rlike(
            rf"(?s)\A{row_pattern}(?:,{row_pattern})*+;\z"
        )

    def has_overflow(literals: Column) -> Column:
        return any_of(
            (literals[index] != _NULL)
            & literals[index].try_cast(field.dataType).isNull()
            for index, field in enumerate(schema)
            if isinstance(field.dataType, (IntegralType, DecimalType))
        )

    # Literals are extracted only for the rare lines with a number long enough to risk overflow.
    numbers_in_range = ~F.exists(
        extract_insert_literals(line, table, len(schema)), has_overflow
    )
    has_valid_values = matches_pattern(limit_digits=True) | (
        matches_pattern(limit_digits=False) & numbers_in_range
    )
    return line.startswith(insert_prefix(table)) & has_valid_values


def parse_literal(literal: Column, data_type: DataType) -> Column:
    """Parse a literal from a valid INSERT as ``data_type``. Invalid dates, such as 0000-00-00, become null."""
    unquoted = F.substr(literal, F.lit(2), F.length(literal) - 2)
    if isinstance(data_type, BinaryType):
        # Both the prefix 0x and the empty value '' are two characters long.
        value = decode(F.substr(literal, F.lit(3)), data_type)
    elif needs_encoding(data_type):
        value = decode(unquoted, data_type)
    elif isinstance(data_type, TimestampType):
        value = F.timestamp_micros(
            epoch_micros(parse_literal(literal, TimestampNTZType()))
        )
    elif isinstance(data_type, (DateType, TimestampNTZType)):
        value = F.when(~unquoted.startswith("0000"), unquoted.try_cast(data_type))
    else:
        value = F.btrim(literal, F.lit("'")).try_cast(data_type)
    return F.when(literal != _NULL, value)


def _format_literal(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return F.when(F.length(value) == 0, "''").otherwise(
            F.concat(F.lit("0x"), encode(value, data_type))
        )
    if needs_encoding(data_type):
        return _quote_string(encode(value, data_type, also="'\""))
    if isinstance(data_type, TimestampType):
        return _quote_string(micros_text(from_epoch_micros(F.unix_micros(value))))
    if isinstance(data_type, TimestampNTZType):
        return _quote_string(micros_text(value))
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    text = value.cast("string")
    if isinstance(data_type, DateType):
        return _quote_string(text)
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(
            text.isin("NaN", "Infinity", "-Infinity"), _quote_string(text)
        ).otherwise(text)
    if isinstance(data_type, DecimalType):
        # With ANSI mode off, the cast renders very small decimals in scientific notation.
        return F.when(
            text.contains("E"), F.format_number(value, data_type.scale)
        ).otherwise(text)
    return text


def _pattern(field: StructField, limit_digits: bool) -> str:
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        return f"-?[0-9]{{1,{_SAFE_DIGITS[data_type.simpleString()] if limit_digits else ''}}}+"
    if isinstance(data_type, DecimalType):
        integer_part = (
            f"(?=[0-9])0*+[0-9]{{0,{data_type.precision - data_type.scale}}}+"
            if limit_digits
            else "[0-9]++"
        )
        return f"-?{integer_part}" + (
            rf"(?:\.[0-9]{{1,{data_type.scale}}}+)?+" if data_type.scale else ""
        )
    if isinstance(data_type, (FloatType, DoubleType)):
        return FLOAT_PATTERN
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        fraction = (
            "" if field.metadata == WHOLE_SECONDS_METADATA else r"(?:\.[0-9]{1,6}+)?+"
        )
        return f"'{DATE_PATTERN} {TIME_PATTERN}{fraction}'"
    if isinstance(data_type, DateType):
        return f"'{DATE_PATTERN}'"
    if isinstance(data_type, BooleanType):
        return "[01]"
    if isinstance(data_type, BinaryType):
        return HEX_PATTERN
    return QUOTED_STRING_PATTERN


def _strip_insert_prefix(line: Column, table: str) -> Column:
    return F.substr(line, F.lit(len(insert_prefix(table)) + 1))


def _quote_string(text: Column) -> Column:
    return F.concat(F.lit("'"), text, F.lit("'"))
