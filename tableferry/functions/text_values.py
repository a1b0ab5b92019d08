"""Reversible text encodings of values, shared by the CSV and SQL dump formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tableferry.functions.columns import as_column

# Control characters and the letter that follows the backslash in their MySQL escape sequence.
CONTROL_ESCAPES = {"\n": "n", "\r": "r", "\t": "t", "\x00": "0", "\x1a": "Z"}

# Spark's defaults would truncate JSON timestamps to milliseconds and reject very long strings.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}

NESTED_TYPES = (ArrayType, MapType, StructType)
_BACKSLASH = "\\"


def escape(text: Column, also: str = "") -> Column:
    """Backslash-escape text so it fits on one line, escaping the characters in ``also`` too. Tabs are not escaped."""
    escapes = {
        character: character for character in _BACKSLASH + also
    } | CONTROL_ESCAPES
    for character, letter in escapes.items():
        if character != "\t":
            text = F.replace(text, F.lit(character), F.lit(_BACKSLASH + letter))
    return text


def unescape(text: Column) -> Column:
    """Decode backslash escapes. An unrecognised escape yields the character after the backslash."""

    def unescape_segment(segment: Column) -> Column:
        for character, letter in CONTROL_ESCAPES.items():
            segment = F.replace(segment, F.lit(_BACKSLASH + letter), F.lit(character))
        return F.replace(segment, F.lit(_BACKSLASH))

    # After splitting on escaped backslashes, every remaining backslash starts an escape sequence.
    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )
    return F.when(text.contains(_BACKSLASH), unescaped).otherwise(text)


def needs_encoding(kind: DataType) -> bool:
    """Return whether values of this type use ``encode`` rather than Spark's own string representation."""
    return isinstance(kind, (StringType, BinaryType, *NESTED_TYPES))


def encode(value: Column, kind: DataType, also: str = "") -> Column:
    """Encode a string (escaped), binary value (hex) or nested value (escaped JSON) as one line of text."""
    if isinstance(kind, BinaryType):
        return F.hex(value)
    return escape(
        F.to_json(value, JSON_OPTIONS) if isinstance(kind, NESTED_TYPES) else value,
        also,
    )


def decode(text: Column, kind: DataType) -> Column:
    """Decode ``text`` produced by ``encode`` back to its original value."""
    if isinstance(kind, BinaryType):
        return F.to_binary(text, F.lit("hex"))
    return (
        F.from_json(unescape(text), kind, JSON_OPTIONS)
        if isinstance(kind, NESTED_TYPES)
        else unescape(text)
    )


def hashable(field: StructField) -> Column:
    """Prepare a column for hashing. Nested values become JSON, since Spark rejects maps and skips nested nulls."""
    value = as_column(field.name)
    return (
        F.to_json(value, JSON_OPTIONS)
        if isinstance(field.dataType, NESTED_TYPES)
        else value
    )
