"""File formats for dumping and storing tables. Every format round-trips values losslessly."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tableferry.functions.columns import as_column
from tableferry.functions.text_values import (
    JSON_OPTIONS,
    decode,
    encode,
    needs_encoding,
)
from tableferry.sources import sql_dumps

PARQUET = "parquet"
PARQUET_GZIP = "parquet.gz"
JSON_GZIP = "json.gz"
CSV_GZIP = "csv.gz"
SQL_GZIP = "sql.gz"

# Schema-only format: a catalog of table definitions, stored as CREATE TABLE statements.
DEFINITIONS_GZIP = "definitions.sql.gz"

_GZIP_OPTIONS = {"compression": "gzip"}

# Verify page checksums on read to detect data corrupted in transit.
_PARQUET_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

# Parquet encoding already provides most of the savings; higher levels gain a few percent but take a third longer.
_FAST_GZIP_OPTIONS = {**_GZIP_OPTIONS, "zlib.compress.level": "BEST_SPEED"}

# Comma-separated, quoted where needed with inner quotes doubled, null as \N. Backslashes are escaped so that
# no string collides with the null marker, and line breaks are escaped so that every record is one line.
_CSV_OPTIONS = {
    **JSON_OPTIONS,
    **_GZIP_OPTIONS,
    "escape": '"',
    "nullValue": r"\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


class FileFormat(Protocol):
    """Interface for writing table rows to files and reading them back."""

    def write(
        self, rows: DataFrame, folder: str, table_name: str, rows_per_file: int
    ) -> None:
        """Write to a new folder, with at most ``rows_per_file`` rows per file where supported; 0 means no limit."""

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        table_name: str,
    ) -> DataFrame:
        """Read the rows in ``folders``, failing on any unreadable data."""


@dataclass(frozen=True)
class _BuiltInFormat:
    source: str
    options: Mapping[str, str]

    def write(
        self, rows: DataFrame, folder: str, table_name: str, rows_per_file: int
    ) -> None:
        rows.write.options(maxRecordsPerFile=rows_per_file, **self.options).save(
            folder, self.source
        )

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        table_name: str,
    ) -> DataFrame:
        return spark.read.load(list(folders), self.source, schema, **self.options)


class _CsvFormat:
    def write(
        self, rows: DataFrame, folder: str, table_name: str, rows_per_file: int
    ) -> None:
        # With a single column, an unquoted value containing only spaces would be skipped as a blank line.
        options = {**_CSV_OPTIONS, "quoteAll": str(len(rows.columns) == 1)}
        # Escape the byte order mark, which readers would otherwise strip at the start of a file.
        encoded_df = _convert_encoded_columns(
            rows, rows.schema, partial(encode, also="\ufeff")
        )
        _BuiltInFormat("csv", options).write(
            encoded_df, folder, table_name, rows_per_file
        )

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        table_name: str,
    ) -> DataFrame:
        return _convert_encoded_columns(
            read_csv_fields(spark, folders, schema), schema, decode
        )


class _SqlFormat:
    def write(
        self, rows: DataFrame, folder: str, table_name: str, rows_per_file: int
    ) -> None:
        sql_dumps.write(rows, folder, table_name)

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        table_name: str,
    ) -> DataFrame:
        return sql_dumps.parse_insert_rows(
            sql_dumps.read_inserts(spark, folders, schema, table_name),
            schema,
            table_name,
        )


class _DefinitionsFormat:
    def write(
        self, rows: DataFrame, folder: str, table_name: str, rows_per_file: int
    ) -> None:
        sql_dumps.write_definitions(rows, folder)

    def read(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        schema: StructType,
        table_name: str,
    ) -> DataFrame:
        return sql_dumps.read_definitions(spark, folders)


FORMATS: dict[str, FileFormat] = {
    PARQUET: _BuiltInFormat("parquet", _PARQUET_OPTIONS),
    PARQUET_GZIP: _BuiltInFormat("parquet", _PARQUET_OPTIONS | _FAST_GZIP_OPTIONS),
    JSON_GZIP: _BuiltInFormat("json", JSON_OPTIONS | _GZIP_OPTIONS),
    CSV_GZIP: _CsvFormat(),
    SQL_GZIP: _SqlFormat(),
}


def get_file_format(name: str) -> FileFormat:
    """Return the format for ``name``, which is a key of ``FORMATS`` or ``DEFINITIONS_GZIP``."""
    return _DefinitionsFormat() if name == DEFINITIONS_GZIP else FORMATS[name]


def read_csv_fields(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read a CSV dump without decoding it: strings stay escaped and binary values stay hex-encoded."""
    fields = [
        (
            StructField(field.name, StringType())
            if needs_encoding(field.dataType)
            else field
        )
        for field in schema
    ]
    return spark.read.load(list(folders), "csv", StructType(fields), **_CSV_OPTIONS)


def _convert_encoded_columns(
    rows: DataFrame, schema: StructType, convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    encoded_fields = (field for field in schema if needs_encoding(field.dataType))
    return rows.withColumns(
        {
            field.name: convert(as_column(field.name), field.dataType)
            for field in encoded_fields
        }
    )
