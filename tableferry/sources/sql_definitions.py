"""Generate table DDL from a Spark schema, and store table constraints in the schema metadata."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tableferry.functions.columns import as_column, backticked
from tableferry.functions.text_values import needs_encoding

# Use the four-byte character set, since plain utf8 cannot store characters above U+FFFF.
TABLE_CHARSET = "utf8mb4"

_METADATA_KEY = "table_constraints"


class UnsupportedDefinition(ValueError):
    """Raised when columns cannot be mapped to target types without data loss."""


@dataclass(frozen=True)
class Constraints:
    """Table constraints that Spark types do not capture, by column name.

    They are stored in the first column's metadata, which every dump persists with its schema.
    """

    lengths: Mapping[str, int] = field(default_factory=dict)
    not_null: Sequence[str] = field(default_factory=list)
    primary_key: Sequence[str] = field(default_factory=list)
    unique_keys: Sequence[Sequence[str]] = field(default_factory=list)

    @classmethod
    def of(cls, schema: StructType) -> Constraints:
        """Read the constraints, if any, from the schema metadata."""
        return cls(**json.loads(schema[0].metadata.get(_METADATA_KEY, "{}")))

    def on(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with these constraints attached to its schema metadata."""
        if self == Constraints():
            return df
        first_col, *other_cols = df.columns
        metadata = {**df.schema[0].metadata, _METADATA_KEY: json.dumps(asdict(self))}
        return df.select(
            as_column(first_col).alias(first_col, metadata=metadata),
            *map(as_column, other_cols),
        )

    def key_clauses(self, quote: Callable[[str], str]) -> list[str]:
        """Build the PRIMARY KEY and UNIQUE clauses."""
        keys = [
            ("PRIMARY KEY", self.primary_key),
            *(("UNIQUE", key) for key in self.unique_keys),
        ]
        return [
            f"{key_type} ({', '.join(map(quote, columns))})"
            for key_type, columns in keys
            if columns
        ]


def sql_type(kind: DataType) -> str:
    """Map a Spark type to a MySQL type. Zoned timestamps are stored as UTC and nested values as JSON text."""
    if isinstance(kind, BinaryType):
        return "longblob"
    if needs_encoding(kind):
        return "longtext"
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return "datetime(6)"
    if isinstance(kind, (NumericType, BooleanType, DateType)):
        return kind.simpleString()
    raise UnsupportedDefinition(f"A SQL dump cannot hold {kind.simpleString()}")


def column_clauses(
    schema: StructType, quote: Callable[[str], str], map_type: Callable[[DataType], str]
) -> list[str]:
    """Build the SQL column definitions, including length and NOT NULL constraints from the schema metadata."""
    constraints = Constraints.of(schema)
    types = {column.name: map_type(column.dataType) for column in schema}
    types |= {
        name: f"varchar({length})" for name, length in constraints.lengths.items()
    }
    return [
        f"{quote(name)} {types[name]}{' NOT NULL' * (name in constraints.not_null)}"
        for name in schema.names
    ]


def create_statements(table_name: str, schema: StructType) -> list[str]:
    """Build the MySQL statements that drop and recreate a table."""
    quoted_name = backticked(table_name)
    clauses = ", ".join(
        column_clauses(schema, backticked, sql_type)
        + Constraints.of(schema).key_clauses(backticked)
    )
    return [
        f"DROP TABLE IF EXISTS {quoted_name};",
        f"CREATE TABLE {quoted_name} ({clauses}) DEFAULT CHARSET={TABLE_CHARSET};",
    ]
