"""Schemas and constants for the migration metadata tables.

Timestamps are timezone-naive and represent UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TABLE_KEY = ["schema_name", "table_name"]
OPERATION_KEY = [*TABLE_KEY, "category"]

# Maps each in-progress flag to its completion flag, in pipeline stage order.
DONE_FLAG_BY_RUNNING_FLAG = {
    "dumping": "dumped",
    "compressing": "compressed",
    "uploading": "uploaded",
    "importing": "imported",
}
FLAGS = [
    *(flag for pair in DONE_FLAG_BY_RUNNING_FLAG.items() for flag in pair),
    "error",
]
STATUS_VALUE_COLUMNS = [*FLAGS, "row_count"]

# Log actions.
START, END, FAIL = "START", "END", "FAIL"

# Log categories for database-level runs, followed by table-level operations.
DUMP, UPLOAD, IMPORT = "DUMP", "UPLOAD", "IMPORT"
DUMP_COUNT = "DUMP_COUNT"
DUMP_DATA = "DUMP_DATA"
UPLOAD_DATA = "UPLOAD_DATA"
IMPORT_DATA = "IMPORT_DATA"

# Dump storage locations.
LOCAL, BUCKET = "local", "bucket"

# Maximum lengths of names and log messages, in characters.
MAX_NAME_LENGTH = 255
MAX_MESSAGE_LENGTH = 1000

# Character set and collation for new target databases.
TARGET_CHARSET = "utf8"
TARGET_COLLATION = "utf8_general_ci"

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STATUS_SCHEMA = _schema(
    id=_LONG,
    schema_name=_TEXT,
    table_name=_TEXT,
    **dict.fromkeys(FLAGS, _TEXT),
    row_count=_LONG,
)
STATUS_UPDATES_SCHEMA = _schema(
    seq=_LONG,
    schema_name=_TEXT,
    table_name=_TEXT,
    **dict.fromkeys(FLAGS, _TEXT),
    row_count=_LONG,
)
LOG_SCHEMA = _schema(
    id=_LONG,
    created=_TIME,
    schema_name=_TEXT,
    table_name=_TEXT,
    category=_TEXT,
    action=_TEXT,
    message=_TEXT,
)
COMMAND_EXITS_SCHEMA = _schema(
    exit_id=_LONG,
    finished=_TIME,
    schema_name=_TEXT,
    table_name=_TEXT,
    command=_TEXT,
    exit_code=IntegerType(),
    error_text=_TEXT,
)
SOURCE_CATALOG_SCHEMA = _schema(
    table_schema=_TEXT,
    table_name=_TEXT,
    table_type=_TEXT,
    engine=_TEXT,
    table_rows=_LONG,
    data_length=_LONG,
    table_collation=_TEXT,
    create_time=_TIME,
    refers_to=ArrayType(_TEXT),
)
TARGET_DATABASES_SCHEMA = _schema(
    database_name=_TEXT, charset_name=_TEXT, collation_name=_TEXT
)
DUMP_FILES_SCHEMA = _schema(
    path=_TEXT, store=_TEXT, size_bytes=_LONG, checksum=_TEXT, modified=_TIME
)
DUMP_LINES_SCHEMA = _schema(path=_TEXT, line_no=_LONG, line=_TEXT)
MANIFEST_SCHEMA = _schema(
    schema_name=_TEXT, table_name=_TEXT, path=_TEXT, rows=_LONG, bytes=_LONG
)

RECORD_TABLE_SCHEMAS = {
    "migration_status": STATUS_SCHEMA,
    "migration_log": LOG_SCHEMA,
    "status_updates": STATUS_UPDATES_SCHEMA,
    "command_exits": COMMAND_EXITS_SCHEMA,
    "source_catalog": SOURCE_CATALOG_SCHEMA,
    "target_databases": TARGET_DATABASES_SCHEMA,
    "dump_files": DUMP_FILES_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
    "mixed_dump_lines": DUMP_LINES_SCHEMA,
}
