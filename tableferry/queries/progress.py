"""Progress report queries over the status and log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import reports
from tableferry.plans.reporting import publish_reports
from tableferry.queries.common import (
    IMPORTS_SQL,
    OPERATIONS_SQL,
    format_duration_sql,
    read_imports,
    read_log,
    read_operations,
    read_status,
)
from tableferry.session import new_scratch_path

_UNDER_WAY_SQL = f"""(
    SELECT * FROM (SELECT schema_name, count(*) AS tables_left, sum(row_count) AS rows_left
                   FROM migration_status WHERE imported = 'N' GROUP BY ALL)
    JOIN (SELECT schema_name, count(*) AS tables_done, sum(row_count) AS rows_done, sum(seconds_taken) AS spent
          FROM {IMPORTS_SQL} GROUP BY ALL) USING (schema_name))"""


def totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total duration of table operations per database and category."""
    return reports.totals_by_category(read_operations(spark, data_dir))


TOTALS_BY_CATEGORY_SQL = f"""
SELECT schema_name, category, count(*) AS table_count, sum(seconds_taken)::BIGINT AS total_seconds,
       {format_duration_sql("total_seconds")} AS total_time
FROM {OPERATIONS_SQL} GROUP BY schema_name, category"""


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of rows to import per database."""
    return reports.total_rows(read_status(spark, data_dir))


TOTAL_ROWS_SQL = "SELECT schema_name, sum(row_count)::BIGINT AS total_rows FROM migration_status GROUP BY ALL"


def rows_imported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows imported per database, according to the log."""
    return reports.rows_imported(read_imports(spark, data_dir))


ROWS_IMPORTED_SQL = f"SELECT schema_name, sum(row_count)::BIGINT AS rows_imported FROM {IMPORTS_SQL} GROUP BY ALL"


def import_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and throughput of each table import, shortest first."""
    return reports.import_times(read_imports(spark, data_dir))


IMPORT_TIMES_SQL = f"""
SELECT schema_name, table_name, seconds_taken, row_count, row_count / nullif(seconds_taken, 0) AS rows_per_second
FROM {IMPORTS_SQL} ORDER BY seconds_taken"""


def imported_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, duration and average throughput of completed imports per database."""
    return reports.imported_summary(read_imports(spark, data_dir))


IMPORTED_SUMMARY_SQL = f"""
SELECT schema_name, sum(row_count)::BIGINT AS rows_imported, sum(seconds_taken)::BIGINT AS imported_seconds,
       {format_duration_sql("imported_seconds")} AS imported_time, avg(seconds_taken) AS avg_seconds,
       rows_imported / nullif(imported_seconds, 0) AS avg_rows_per_second
FROM {IMPORTS_SQL} GROUP BY schema_name"""


def eta_by_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted report of remaining work, with an ETA based on the average seconds per table."""
    return reports.eta_by_tables(
        read_imports(spark, data_dir), read_status(spark, data_dir)
    )


ETA_BY_TABLES_SQL = f"""
SELECT schema_name, tables_left AS remaining_tables,
       format('{{:,}}', rows_left::BIGINT) AS remaining_rows, format('{{:,}}', rows_done::BIGINT) AS imported_rows,
       format('{{:,}}', ((2 * tables_left * spent + tables_done) // (2 * tables_done))::BIGINT) AS seconds_remaining,
       {format_duration_sql("ticks // 10000")} || if(ticks % 10000 = 0, '', printf('.%04d', ticks % 10000)) AS time_remaining,
       {format_duration_sql("spent")} AS imported_time,
       format('{{:,}}.{{:02d}}', pace // 100, pace % 100) AS avg_seconds_per_table,
       if(rows_done < 0 AND speed > 0, '-', '') || format('{{:,}}.{{:02d}}', speed // 100, speed % 100)
           AS avg_rows_per_second,
       (SELECT arg_min(table_name, id) FROM migration_status s WHERE s.schema_name = u.schema_name AND importing = 'Y')
           AS currently_importing
FROM (SELECT *, ((20000 * tables_left * spent + tables_done) // (2 * tables_done))::BIGINT AS ticks,
             ((200 * spent + tables_done) // (2 * tables_done))::BIGINT AS pace,
             ((200 * abs(rows_done) + spent) // nullif(2 * spent, 0))::BIGINT AS speed
      FROM {_UNDER_WAY_SQL}) u"""


def eta_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each database's remaining import time from its observed rows per second."""
    return reports.eta_by_rows(
        read_imports(spark, data_dir), read_status(spark, data_dir)
    )


ETA_BY_ROWS_SQL = f"""
SELECT schema_name, tables_left AS remaining_tables, rows_left::BIGINT AS remaining_rows,
       rows_done::BIGINT AS imported_rows, spent::BIGINT AS imported_seconds,
       rows_done / nullif(spent, 0) AS rows_per_second, rows_left / nullif(rows_per_second, 0) AS seconds_remaining
FROM {_UNDER_WAY_SQL}"""


def slowest_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten imports by duration."""
    return reports.top_imports(read_imports(spark, data_dir), "seconds_taken")


def largest_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten imports by row count, with their durations."""
    return reports.top_imports(read_imports(spark, data_dir), "row_count")


_TOP_TEN_SQL = f"""
SELECT (row_number() OVER (ORDER BY {{by}} DESC, table_name, schema_name))::INT AS place,
       schema_name, table_name, seconds_taken, row_count
FROM {IMPORTS_SQL} QUALIFY place <= 10"""
SLOWEST_IMPORTS_SQL = _TOP_TEN_SQL.format(by="seconds_taken")
LARGEST_IMPORTS_SQL = _TOP_TEN_SQL.format(by="row_count")


def import_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly import progress per database, with remaining table and row counts."""
    return reports.burndown(read_imports(spark, data_dir), read_status(spark, data_dir))


IMPORT_BURNDOWN_SQL = f"""
SELECT schema_name, hour_start, tables_done, rows_done,
       (all_tables - sum(tables_done) OVER so_far)::BIGINT AS tables_left,
       (all_rows - sum(rows_done) OVER so_far)::BIGINT AS rows_left
FROM (SELECT schema_name, date_trunc('hour', end_time) AS hour_start, count(*) AS tables_done,
             sum(row_count)::BIGINT AS rows_done FROM {IMPORTS_SQL} GROUP BY ALL)
JOIN (SELECT schema_name, count(*) AS all_tables, sum(row_count) AS all_rows FROM migration_status GROUP BY ALL)
USING (schema_name)
WINDOW so_far AS (PARTITION BY schema_name ORDER BY hour_start)"""


def publish_progress_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both duration summaries and all progress reports, and return the persisted overview."""
    return publish_reports(
        read_log(spark, data_dir),
        read_status(spark, data_dir),
        new_scratch_path(spark, "reports"),
    )


PUBLISH_PROGRESS_REPORTS_SQL = f"""
SELECT schema_name, table_count, total_rows, coalesce(COLUMNS('.*_seconds|imported_.*'), 0)::BIGINT,
       remaining_tables, error_tables
FROM (SELECT schema_name, count(*) AS table_count, sum(row_count)::BIGINT AS total_rows,
             count(*) FILTER (imported = 'N') AS remaining_tables, count(*) FILTER (error = 'Y') AS error_tables
      FROM migration_status GROUP BY ALL)
LEFT JOIN (SELECT schema_name, sum(seconds_taken) FILTER (category = 'DUMP_DATA') AS dump_seconds,
                  sum(seconds_taken) FILTER (category = 'UPLOAD_DATA') AS upload_seconds,
                  sum(seconds_taken) FILTER (category = 'IMPORT_DATA') AS import_seconds
           FROM {OPERATIONS_SQL} GROUP BY ALL) USING (schema_name)
LEFT JOIN (SELECT schema_name, count(*) AS imported_tables, sum(row_count) AS imported_rows
           FROM {IMPORTS_SQL} GROUP BY ALL) USING (schema_name)"""
