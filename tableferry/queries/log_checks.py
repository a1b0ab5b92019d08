"""Queries that append, list and validate migration log records and audit command exits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import commands, log_audit
from tableferry.plans.bookkeeping import MetadataStore
from tableferry.plans.maintenance import log_failures
from tableferry.queries.common import BLANK_SQL, LOG_SQL, read_log, read_status
from tableferry.session import new_scratch_path
from tableferry.sources.tables import read_table, read_tables


def append_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a FAIL record to the stored log for each command that failed or was killed."""
    metadata_store = MetadataStore(spark, new_scratch_path(spark, "bookkeeping"))
    metadata_store.create(read_status(spark, data_dir), read_log(spark, data_dir))
    return log_failures(metadata_store, read_table(spark, data_dir, "command_exits"))


APPEND_LOG_RECORDS_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM migration_log) + row_number() OVER (ORDER BY exit_id) AS id,
       date_trunc('second', finished) AS created, schema_name, table_name, upper(command) AS category,
       'FAIL' AS action, error_text AS message
FROM (SELECT DISTINCT * FROM command_exits)
WHERE exit_code IS DISTINCT FROM 0 AND schema_name IN (SELECT schema_name FROM migration_status)
  AND coalesce(length(error_text), 0) <= 1000
  AND greatest(length(schema_name), length(table_name), length(command)) <= 255"""


def database_log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database-level log records of all migrations, each with a formatted display line."""
    return log_audit.database_listing(read_log(spark, data_dir))


DATABASE_LOG_LISTING_SQL = f"""
SELECT * EXCLUDE (table_name), concat(strftime(created, '%Y-%m-%dT%H:%M:%S'), '+00:00 | ', message) AS line
FROM migration_log WHERE {BLANK_SQL}"""


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log records that are duplicated, are unpaired, or have an unknown table, database or action."""
    return log_audit.find_log_problems(
        read_log(spark, data_dir), read_status(spark, data_dir)
    )


VALIDATE_LOG_SQL = f"""
WITH log AS {LOG_SQL},
checked AS (
    SELECT id, schema_name, table_name, category, [
        if(table_name <> '' AND NOT EXISTS (FROM migration_status s
           WHERE s.schema_name = l.schema_name AND s.table_name = l.table_name), 'unknown_table', NULL),
        if(schema_name NOT IN (SELECT schema_name FROM migration_status), 'unknown_database', NULL),
        if(action NOT IN ('START', 'END'), 'unknown_action', NULL),
        if(id > min(id) OVER (PARTITION BY created, schema_name, table_name, category, action, message),
           'repeat', NULL),
        if(action = 'START' AND NOT bool_or(action = 'END') OVER (operation ORDER BY created DESC), 'no_end', NULL),
        if(action = 'END' AND NOT bool_or(action = 'START') OVER (operation ORDER BY created), 'no_start', NULL)
    ] AS problems
    FROM log l WINDOW operation AS (PARTITION BY schema_name, table_name, category))
SELECT * FROM (SELECT id, unnest(problems) AS problem, schema_name, table_name, category FROM checked)
WHERE problem IS NOT NULL"""


def rebuild_status_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each table's stage flags from the log and compare them with the status table."""
    return log_audit.flags_from_log(
        read_log(spark, data_dir), read_status(spark, data_dir)
    )


REBUILD_STATUS_FROM_LOG_SQL = f"""
SELECT l.*, [l.dumping, l.dumped, l.uploading, l.uploaded, l.importing, l.imported]
            = if(id IS NULL, NULL, [s.dumping, s.dumped, s.uploading, s.uploaded, s.importing, s.imported]) AS agrees
FROM (SELECT schema_name, table_name, if(d = 'START', 'Y', 'N') AS dumping, if(d = 'END', 'Y', 'N') AS dumped,
             if(u = 'START', 'Y', 'N') AS uploading, if(u = 'END', 'Y', 'N') AS uploaded,
             if(i = 'START', 'Y', 'N') AS importing, if(i = 'END', 'Y', 'N') AS imported
      FROM (SELECT schema_name, table_name,
                   last(action ORDER BY created, id) FILTER (category = 'DUMP_DATA') AS d,
                   last(action ORDER BY created, id) FILTER (category = 'UPLOAD_DATA') AS u,
                   last(action ORDER BY created, id) FILTER (category = 'IMPORT_DATA') AS i
            FROM migration_log WHERE NOT {BLANK_SQL} AND action IN ('START', 'END') GROUP BY ALL)) l
LEFT JOIN migration_status s USING (schema_name, table_name)"""


def logged_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose row count in the status table differs from the latest logged count."""
    return log_audit.count_mismatches(
        read_log(spark, data_dir), read_status(spark, data_dir)
    )


LOGGED_COUNT_MISMATCHES_SQL = """
SELECT schema_name, table_name, row_count AS status_rows, logged_rows, created AS counted_at
FROM migration_status
JOIN (SELECT schema_name, table_name, created, try_cast(regexp_extract(message, '[0-9]+$') AS BIGINT) AS logged_rows
      FROM migration_log
      WHERE category = 'DUMP_COUNT' AND action = 'END' AND regexp_matches(message, ' - [0-9]{1,18}$')
      QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY created DESC, id DESC) = 1)
USING (schema_name, table_name)
WHERE row_count <> logged_rows"""


def false_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads and imports marked as complete whose latest command failed."""
    return commands.false_completions(
        *read_tables(spark, data_dir, "migration_status", "command_exits")
    )


FALSE_COMPLETIONS_SQL = """
SELECT schema_name, table_name, command AS stage, exit_code, finished, tries, error, row_count
FROM migration_status
JOIN (SELECT *, count(*) OVER stage AS tries FROM (SELECT DISTINCT * FROM command_exits)
      WINDOW stage AS (PARTITION BY schema_name, table_name, command)
      QUALIFY row_number() OVER (stage ORDER BY finished DESC, exit_id DESC) = 1) USING (schema_name, table_name)
WHERE exit_code IS DISTINCT FROM 0
  AND (command = 'upload' AND uploaded = 'Y' OR command = 'import' AND imported = 'Y')"""


def command_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily failure rate and most frequent error for each command type."""
    return commands.failure_rates(read_table(spark, data_dir, "command_exits"))


COMMAND_FAILURE_RATES_SQL = """
WITH exits AS (SELECT DISTINCT *, finished::DATE AS exit_date FROM command_exits)
SELECT exit_date, command, runs, failures, killed, (failures + killed) / runs AS failure_rate, top_error
FROM (SELECT exit_date, command, count(*) AS runs, count(*) FILTER (exit_code <> 0) AS failures,
             count(*) FILTER (exit_code IS NULL) AS killed FROM exits GROUP BY ALL)
LEFT JOIN (SELECT exit_date, command, split_part(error_text, chr(10), 1) AS top_error
           FROM exits WHERE exit_code <> 0 AND error_text IS NOT NULL GROUP BY exit_date, command, top_error
           QUALIFY row_number() OVER (PARTITION BY exit_date, command ORDER BY count(*) DESC, top_error) = 1)
USING (exit_date, command)"""
