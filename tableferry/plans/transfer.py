"""The three steps of a table migration: dump the table, upload the dump, and load it into the target.

Each step is an idempotent, distributed job that validates its output before committing it.
A committed dump records ``rows`` and ``bytes`` in its metadata.
"""

from __future__ import annotations

import gzip
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.errors import MigrationError, require_count
from tableferry.functions.columns import backticked
from tableferry.functions.sql_literals import DUMP_TRAILER
from tableferry.sources.databases import Source, StoredDatabase, Target
from tableferry.sources.file_copy import can_copy, copy_files
from tableferry.sources.formats import DEFINITIONS_GZIP, PARQUET_GZIP, SQL_GZIP
from tableferry.sources.sql_definitions import Constraints
from tableferry.sources.sql_dumps import DEFINITION_FILE
from tableferry.sources.stored import VersionedTable, TableVersion
from tableferry.sources.views import View

# Name of the table in which a file-based database stores its catalog of table definitions.
DEFINITIONS = "table_definitions"

_FEWEST_ROWS_PER_FILE = 100_000


def dump_table(
    rows: DataFrame,
    dumps: VersionedTable,
    file_format: str = PARQUET_GZIP,
    expected_rows: int | None = None,
) -> TableVersion:
    """Write a compressed dump along with its schema, counting the rows as they are written."""
    observation = Observation()
    dump = dumps.draft(rows.schema, file_format)
    dump.write(
        rows.observe(observation, F.count("*").alias("rows")),
        _rows_per_file(dumps.spark, expected_rows),
    )
    dumped_rows = observation.get["rows"]
    if expected_rows is not None:
        require_count(f"Rows dumped from {dumps.name}", dumped_rows, expected_rows)
    return dump.commit(rows=dumped_rows, bytes=dumps.files.bytes_in(dump.folder))


def dump_view(view: View, dumps: VersionedTable, rows: int) -> TableVersion:
    """Dump a view's definition without its data, recording ``rows`` as its current row count."""
    quoted_name = backticked(dumps.name)
    dump = dumps.draft(StructType(), SQL_GZIP)
    ddl = f"DROP VIEW IF EXISTS {quoted_name};\nCREATE VIEW {quoted_name} AS {view.query}\n;\n{DUMP_TRAILER}\n"
    dumps.files.write_bytes(
        f"{dump.folder}/{DEFINITION_FILE}", gzip.compress(ddl.encode())
    )
    return dump.commit(
        rows=rows, bytes=dumps.files.bytes_in(dump.folder), view=asdict(view)
    )


def upload_dump(dump: TableVersion, bucket: VersionedTable) -> TableVersion:
    """Copy a dump to the bucket without decompressing it, or rewrite it if only Spark can access the storage."""
    if view := View.noted_in(dump.notes):
        return dump_view(view, bucket, dump.notes["rows"])
    staged = bucket.draft(dump.schema, dump.file_format)
    bucket.files.make_folder(bucket.folder)
    if can_copy(bucket.spark, dump.folder, bucket.folder):
        copy_files(bucket.spark, dump.folder, staged.folder)
        size_bytes = bucket.files.bytes_in(staged.folder)
        require_count(
            f"Bytes uploaded of {bucket.name}", size_bytes, dump.notes["bytes"]
        )
    else:
        require_count(
            f"Rows uploaded of {bucket.name}",
            staged.write(dump.read()).read().count(),
            dump.notes["rows"],
        )
        size_bytes = bucket.files.bytes_in(staged.folder)
    return staged.commit(rows=dump.notes["rows"], bytes=size_bytes)


def get_latest_dump(dumps: VersionedTable) -> TableVersion:
    """Return a table's latest committed dump. Raises ``FileNotFoundError`` if there is none."""
    return dumps.versions()[-1]


def load_dump(dumps: VersionedTable, target: Target, expected_rows: int) -> None:
    """Replace the target table or view with its latest committed dump. The target is unchanged if there is none."""
    dump = get_latest_dump(dumps)
    if view := View.noted_in(dump.notes):
        target.replace_view(dumps.name, view)
    else:
        target.replace(
            dumps.name, Constraints.of(dump.schema).on(dump.read()), expected_rows
        )


def require_distinct_databases(source: Source, target: Target) -> None:
    """Raise ``MigrationError`` if the migration would overwrite the source's own tables."""
    if source == target:
        raise MigrationError("Source and target are the same database")


def migrate_table(
    source: Source,
    target: Target,
    dumps: VersionedTable,
    bucket: VersionedTable | None = None,
    file_format: str = PARQUET_GZIP,
) -> int:
    """Migrate the table ``dumps.name`` without updating the status or log, and return its row count.

    Source and target must both be reachable before any data is read. Without a ``bucket``, the dump is loaded
    directly from ``dumps``.
    """
    require_distinct_databases(source, target)
    if dumps.name not in source.table_names():
        raise MigrationError(f"The source has no table {dumps.name}")
    target.create()
    source_rows = source.count(dumps.name)
    dump = dump_table(source.read(dumps.name), dumps, file_format, source_rows)
    if bucket is not None:
        upload_dump(dump, bucket)
    load_dump(bucket or dumps, target, source_rows)
    return source_rows


def migrate_definitions(
    source: StoredDatabase, target: StoredDatabase, dump_folder: str, bucket: str
) -> int:
    """Migrate the source's catalog of table definitions as schema-only SQL and return the number of definitions.

    The target is loaded solely from the SQL text in the bucket. Rerunning replaces the definitions.
    """
    dump_stores = (
        VersionedTable(source.spark, folder, DEFINITIONS)
        for folder in (dump_folder, bucket)
    )
    return migrate_table(source, target, *dump_stores, file_format=DEFINITIONS_GZIP)


def _rows_per_file(spark: SparkSession, rows: int | None) -> int:
    """Target one file per core, so uploads and loads use all cores even if the table was read over few connections."""
    return (
        max(_FEWEST_ROWS_PER_FILE, rows // spark.sparkContext.defaultParallelism + 1)
        if rows
        else 0
    )
