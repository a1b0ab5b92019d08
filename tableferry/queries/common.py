"""Input readers and SQL fragments shared by several query groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.pairing import operations
from tableferry.operators.reports import finished_imports
from tableferry.schemas import FLAGS, IMPORT_DATA
from tableferry.sources.tables import read_table


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the status table from a data folder."""
    return read_table(spark, data_dir, "migration_status")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the operation log from a data folder."""
    return read_table(spark, data_dir, "migration_log")


def read_operations(spark: SparkSession, data_dir: str, *categories: str) -> DataFrame:
    """Read the completed table operations from a data folder's log, optionally filtered by category."""
    return operations(read_log(spark, data_dir), *categories)


def read_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the completed imports of a data folder's registered tables."""
    return finished_imports(
        read_operations(spark, data_dir, IMPORT_DATA), read_status(spark, data_dir)
    )


def format_duration_sql(seconds: str) -> str:
    """Return a SQL expression that formats whole seconds as HH:MM:SS."""
    whole_seconds = f"({seconds})::BIGINT"
    return f"printf('%02d:%02d:%02d', {whole_seconds} // 3600, {whole_seconds} // 60 % 60, {whole_seconds} % 60)"


BLANK_SQL = "trim(table_name, ' ') = ''"
DUMP_PATH_SQL = "schema_name || '/' || table_name || '.sql.gz'"
FLAGS_SQL = ", ".join(FLAGS)
VALID_UPDATE_SQL = " AND ".join(
    f"coalesce({flag}, '') IN ('Y', 'N', '')" for flag in FLAGS
)

# The log with blank table names normalized to ''.
LOG_SQL = f"(SELECT * REPLACE (if({BLANK_SQL}, '', table_name) AS table_name) FROM migration_log)"

CATALOG_SQL = (
    "(SELECT table_schema AS schema_name, * EXCLUDE (table_schema) FROM source_catalog)"
)

SPANS_SQL = f"""(
    SELECT schema_name, table_name, category, start_time, min(created) AS end_time,
           epoch_us(end_time) - epoch_us(start_time) AS micros, micros // 1000000 AS seconds_taken
    FROM (SELECT schema_name, table_name, category, min(created) AS start_time
          FROM {LOG_SQL} WHERE action = 'START' GROUP BY ALL)
    JOIN {LOG_SQL} USING (schema_name, table_name, category)
    WHERE action = 'END' AND created >= start_time
    GROUP BY schema_name, table_name, category, start_time)"""

OPERATIONS_SQL = f"(SELECT * FROM {SPANS_SQL} WHERE table_name <> '')"

IMPORTS_SQL = f"""(
    SELECT id, schema_name, table_name, row_count, end_time, seconds_taken
    FROM {OPERATIONS_SQL} JOIN migration_status USING (schema_name, table_name)
    WHERE category = 'IMPORT_DATA')"""
