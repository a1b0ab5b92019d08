"""Write and read MySQL-compatible SQL dumps with one statement per line."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.names import DUMP_SUFFIX
from tableferry.functions.sql_literals import (
    DUMP_TRAILER,
    INSERT_KEYWORDS,
    ROW_COUNT_PREFIX,
    insert_prefix,
    is_valid_insert,
    extract_insert_literals,
    tuple_text,
    parse_literal,
)
from tableferry.functions.sql_syntax import parse_create_table, format_create_table
from tableferry.sources.file_copy import arrow_uri, can_copy
from tableferry.sources.files import HadoopFiles
from tableferry.sources.sql_definitions import TABLE_CHARSET, create_statements

# Approximate maximum statement size, well below the default server packet limit.
STATEMENT_BYTES = 1 << 19

_FILE_HEADER = f"SET NAMES {TABLE_CHARSET};"
DEFINITION_FILE = f"definition{DUMP_SUFFIX}"

# Matches, under a database folder, a single-file dump or a part file in a version folder written by the dump job.
_DUMP_FILE_PATTERN = r"\A(?:([^/]+/[^/]+\.sql\.gz)|([^/]+/[^/]+)/([0-9]+-[^/]+)/([^/]+\.(?:sql|txt)\.gz))\z"
_LINES_SCHEMA = "path string, part string, line_no long, line string"
_BYTES_PER_BATCH = 1 << 22


def write(rows: DataFrame, folder: str, table_name: str) -> None:
    """Write a dump without a shuffle. The first file by name recreates the table; the rest load in any order.

    That definition file is written last and records the row count, so completeness can be verified from the dump alone.
    """
    observation = Observation()
    tuples_df = rows.observe(observation, F.count("*").alias("rows")).select(
        tuple_text(rows.schema).alias("text")
    )
    _write_with_header_and_trailer(tuples_df, folder, insert_prefix(table_name))
    lines = [
        _FILE_HEADER,
        *create_statements(table_name, rows.schema),
        f"{ROW_COUNT_PREFIX}{observation.get['rows']}",
        DUMP_TRAILER,
        "",
    ]
    HadoopFiles(rows.sparkSession).write_bytes(
        f"{folder}/{DEFINITION_FILE}", gzip.compress("\n".join(lines).encode())
    )


def write_definitions(catalog_df: DataFrame, folder: str) -> None:
    """Write a schema-only dump with one database-qualified CREATE TABLE statement per table."""
    _write_with_header_and_trailer(
        catalog_df.select(format_create_table(F.struct("*")).alias("text")),
        folder,
        prefix=None,
    )


def read_definitions(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the table definitions written by ``write_definitions``, failing on a malformed statement."""
    statements_df = spark.read.text(list(folders), lineSep="\n").filter(
        ~F.col("value").isin(_FILE_HEADER, DUMP_TRAILER)
    )
    parse_error = F.raise_error(F.lit("The dump has a damaged CREATE TABLE statement"))
    return statements_df.select(
        F.inline(F.array(F.coalesce(parse_create_table(F.col("value")), parse_error)))
    )


def read_inserts(
    spark: SparkSession, folders: Sequence[str], schema: StructType, table_name: str
) -> DataFrame:
    """Read each INSERT ``line`` of a dump created by ``write``, failing on a malformed statement."""
    line = F.col("value")
    parse_error = F.raise_error(
        F.lit(f"The dump of {table_name} has a damaged INSERT statement")
    )
    inserts_df = spark.read.text(list(folders), lineSep="\n").filter(
        line.startswith(INSERT_KEYWORDS)
    )
    return inserts_df.select(
        F.when(is_valid_insert(line, table_name, schema), line)
        .otherwise(parse_error)
        .alias("line")
    )


def parse_insert_rows(
    inserts_df: DataFrame, schema: StructType, table_name: str, *extra_cols: Column
) -> DataFrame:
    """Parse each valid INSERT ``line`` into rows, with ``extra_cols`` followed by the columns of ``schema``."""
    exploded_df = inserts_df.withColumn(
        "_literals",
        F.explode(extract_insert_literals(F.col("line"), table_name, len(schema))),
    )
    literals = F.col("_literals")
    return exploded_df.select(
        *extra_cols,
        *(
            parse_literal(literals[i], f.dataType).alias(f.name)
            for i, f in enumerate(schema)
        ),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the numbered lines (path, part, line_no, line) of the SQL dumps in every ``<root>/<database>`` folder.

    A dump is either a ``<table>.sql.gz`` file or a ``<table>`` folder written by the dump job, in which case the latest
    complete version is read. A file that cannot be fully decompressed gets an empty last line, marking it as
    truncated. Storage errors are not treated as truncation: they fail the task, which is then retried.
    """
    return _read_decompressed_lines(spark, root, is_database=False)


def read_database_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but for a single database folder."""
    return _read_decompressed_lines(spark, folder, is_database=True)


def _read_decompressed_lines(
    spark: SparkSession, folder: str, is_database: bool
) -> DataFrame:
    """Stream files on the executors if Arrow can access them; otherwise Spark loads each file whole, up to 2 GB."""
    uri = arrow_uri(spark, folder)
    can_stream = can_copy(spark, folder)

    def decompress_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_line_batches(stream: BinaryIO) -> Iterator[list[str]]:
            try:
                with gzip.open(stream) as reader:
                    if not reader.peek(1):
                        raise EOFError
                    while lines := reader.readlines(batch_bytes):
                        yield [
                            line.decode().removesuffix("\n").removesuffix("\r")
                            for line in lines
                        ]
            except (EOFError, gzip.BadGzipFile, zlib.error, UnicodeDecodeError):
                yield [""]

        filesystem, root = fs.FileSystem.from_uri(uri) if can_stream else (None, None)
        for file in (file for batch in batches for file in batch.to_pylist()):
            lines_read, source = 0, file["source"]
            stream = (
                filesystem.open_input_stream(f"{root}/{source}", compression=None)
                if can_stream
                else io.BytesIO(source)
            )
            with stream:
                for lines in read_line_batches(stream):
                    file_cols = {
                        name: [file[name]] * len(lines) for name in ("path", "part")
                    }
                    yield pa.record_batch(
                        {
                            **file_cols,
                            "line_no": np.arange(len(lines)) + lines_read + 1,
                            "line": lines,
                        }
                    )
                    lines_read += len(lines)

    def get_relative_path(depth: int) -> Column:
        segments = F.split(
            F.regexp_replace("_metadata.file_path", r"\A[^:]*:/*", ""), "/"
        )
        encoded_path = F.array_join(F.slice(segments, depth + 1, F.size(segments)), "/")
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

    batch_bytes = _BYTES_PER_BATCH
    depth = uri.partition(":")[2].strip("/").count("/") + 1
    single_file, table_dir, version, part = (
        F.regexp_extract(get_relative_path(depth - is_database), _DUMP_FILE_PATTERN, i)
        for i in range(1, 5)
    )
    files_df = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.gz")
        .load(folder)
    )
    path_cols = {
        "path": F.concat(single_file, table_dir),
        "version": version,
        "part": part,
    }
    files_df = files_df.select(
        *(col.alias(name) for name, col in path_cols.items()),
        get_relative_path(depth) if can_stream else "content",
    )
    rank = F.struct(F.col("part") == DEFINITION_FILE, "version")
    dumps_df = files_df.toDF(*path_cols, "source").filter(F.col("path") != "")
    dumps_df = dumps_df.withColumn(
        "last", F.max(rank).over(Window.partitionBy("path"))
    ).filter("version = last.version")
    return dumps_df.repartition(
        spark.sparkContext.defaultParallelism, "path", "part"
    ).mapInArrow(decompress_files, _LINES_SCHEMA)


def _write_with_header_and_trailer(
    text_df: DataFrame, folder: str, prefix: str | None
) -> None:
    """Write each partition with a header and a trailer, which Spark's built-in writers do not support.

    If ``prefix`` is given, each row is a SQL value tuple, and consecutive tuples are batched into statements.
    """
    header = _FILE_HEADER
    trailer = DUMP_TRAILER
    statement_bytes = STATEMENT_BYTES

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"line": [header]})
        for batch in batches:
            lines = batch.column(0).cast(pa.string())
            if prefix:
                statement_ids = (
                    np.cumsum(pc.binary_length(lines).to_numpy() + 1) // statement_bytes
                )
                offsets = np.append(
                    np.flatnonzero(np.diff(statement_ids, prepend=-1)), len(lines)
                )
                value_lists = pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines), ","
                )
                lines = pc.binary_join_element_wise(prefix, value_lists, ";", "")
            yield pa.record_batch({"line": lines})
        yield pa.record_batch({"line": [trailer]})

    # Write one file per partition, so that every file ends with a trailer.
    writer = text_df.mapInArrow(format_partition, "line string").write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(folder, compression="gzip", lineSep="\n")
