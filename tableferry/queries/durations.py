"""Queries for operation durations and migration time breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import pairing, timing
from tableferry.queries.common import (
    IMPORTS_SQL,
    LOG_SQL,
    OPERATIONS_SQL,
    SPANS_SQL,
    format_duration_sql,
    read_imports,
    read_log,
    read_operations,
)
from tableferry.schemas import IMPORT_DATA

_TIME_TAKEN_SQL = f"{format_duration_sql('seconds_taken')} || printf('.%06d', micros % 1000000) AS time_taken"


def raw_start_end_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each START event to every END event of the same operation with an equal or later timestamp."""
    return pairing.all_event_pairs(read_log(spark, data_dir))


RAW_START_END_PAIRS_SQL = f"""
SELECT s.id AS start_id, e.id AS end_id, schema_name, table_name, category,
       datesub('second', s.created, e.created) AS seconds_taken
FROM {LOG_SQL} s JOIN {LOG_SQL} e USING (schema_name, table_name, category)
WHERE s.action = 'START' AND e.action = 'END' AND e.created >= s.created"""


def table_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and duration of each table's count, dump, upload and import stages."""
    return pairing.table_summary(read_log(spark, data_dir))


TABLE_STAGE_SUMMARY_SQL = (
    f"SELECT * EXCLUDE (micros), {_TIME_TAKEN_SQL} FROM {OPERATIONS_SQL}"
)


def database_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time and wall-clock duration of each database's dump, upload and import runs."""
    return pairing.database_summary(read_log(spark, data_dir))


DATABASE_STAGE_SUMMARY_SQL = f"""
SELECT * EXCLUDE (table_name, micros), {_TIME_TAKEN_SQL} FROM {SPANS_SQL} WHERE table_name = ''"""


def table_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt at a table operation with its outcome: finished, aborted or open."""
    return pairing.attempts(read_log(spark, data_dir))


TABLE_ATTEMPTS_SQL = f"""
SELECT id AS start_id, schema_name, table_name, category,
       count(*) FILTER (action = 'START') OVER marks AS attempt, created AS start_time,
       min(created) FILTER (action = 'END') OVER (marks ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS end_time,
       datesub('second', start_time, end_time) AS seconds_taken,
       CASE lead(action) OVER marks WHEN 'END' THEN 'finished' WHEN 'START' THEN 'aborted' ELSE 'open' END AS outcome
FROM {LOG_SQL} WHERE table_name <> '' AND action IN ('START', 'END')
WINDOW marks AS (PARTITION BY schema_name, table_name, category ORDER BY created, id)
QUALIFY action = 'START'"""


def retry_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each database spent on retries, which the first-attempt reports exclude."""
    return timing.retry_overhead(read_log(spark, data_dir))


RETRY_OVERHEAD_SQL = f"""
WITH once AS (SELECT min(id) AS id, * EXCLUDE (id) FROM main.migration_log GROUP BY ALL), migration_log AS (FROM once)
SELECT schema_name, category, count(DISTINCT table_name) FILTER (attempt > 1) AS retried_tables,
       count(*) - count(DISTINCT table_name) AS retries, max(attempt) AS most_attempts,
       coalesce(sum(seconds_taken) FILTER (outcome = 'finished' AND start_time >= first_end), 0)::BIGINT
           AS retry_seconds,
       coalesce(sum(seconds_taken) FILTER (outcome = 'finished'), 0)::BIGINT AS all_seconds
FROM ({TABLE_ATTEMPTS_SQL})
NATURAL LEFT JOIN (SELECT schema_name, table_name, category, end_time AS first_end FROM {SPANS_SQL})
GROUP BY schema_name, category HAVING max(attempt) > 1"""


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration percentiles for each operation category."""
    return timing.duration_percentiles(read_operations(spark, data_dir))


def rows_time_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress import time on row count per database, returning correlation, fixed overhead and seconds per row."""
    return timing.fit_import_time_regression(read_imports(spark, data_dir))


ROWS_TIME_FIT_SQL = f"""
SELECT schema_name, count(*) AS imports,
       if(count(DISTINCT row_count) > 1 AND count(DISTINCT seconds_taken) > 1, corr(seconds_taken, row_count), NULL)
           AS correlation,
       if(count(DISTINCT row_count) > 1, regr_slope(seconds_taken, row_count), NULL) AS seconds_per_row,
       if(count(DISTINCT row_count) > 1, regr_intercept(seconds_taken, row_count), NULL) AS fixed_seconds
FROM {IMPORTS_SQL} GROUP BY schema_name"""


def slow_small_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find small tables that took over a minute to import, which suggests latency rather than data volume."""
    return timing.slow_small_imports(read_imports(spark, data_dir))


SLOW_SMALL_IMPORTS_SQL = f"""
SELECT schema_name, table_name, row_count, seconds_taken,
       median(row_count) OVER (PARTITION BY schema_name) AS median_rows,
       median(seconds_taken) OVER (PARTITION BY schema_name) AS median_seconds
FROM {IMPORTS_SQL} QUALIFY seconds_taken > 60 AND row_count <= median_rows"""


def stage_handoff_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's wait times between the dump, upload and import stages."""
    return timing.handoff_waits(read_operations(spark, data_dir, *timing.STAGES))


STAGE_HANDOFF_WAITS_SQL = f"""
WITH operations AS {OPERATIONS_SQL}
SELECT schema_name, table_name, datesub('second', d.end_time, u.start_time) AS upload_wait,
       datesub('second', u.end_time, i.start_time) AS import_wait,
       datesub('second', d.start_time, i.end_time) AS total_seconds
FROM (FROM operations WHERE category = 'DUMP_DATA') d
LEFT JOIN (FROM operations WHERE category = 'UPLOAD_DATA') u USING (schema_name, table_name)
LEFT JOIN (FROM operations WHERE category = 'IMPORT_DATA') i USING (schema_name, table_name)"""


def stage_overlap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each database's idle time and the time saved by running stages concurrently."""
    return timing.stage_overlap(read_operations(spark, data_dir, *timing.STAGES))


STAGE_OVERLAP_TIME_SQL = f"""
WITH moves AS (FROM {OPERATIONS_SQL} WHERE category IN ('DUMP_DATA', 'UPLOAD_DATA', 'IMPORT_DATA')),
stretches AS (
    SELECT schema_name, moment,
           epoch_us(lead(moment, 1, moment) OVER (PARTITION BY schema_name ORDER BY moment)) - epoch_us(moment) AS span,
           (SELECT count(DISTINCT category) FROM moves m
            WHERE m.schema_name = t.schema_name AND start_time <= moment AND moment < end_time) AS stages
    FROM (SELECT DISTINCT schema_name, unnest([start_time, end_time]) AS moment FROM moves) t)
SELECT schema_name, wall_micros, serial_micros, busy_micros, wall_micros - busy_micros AS idle_micros, overlap_micros
FROM (SELECT schema_name, epoch_us(max(end_time)) - epoch_us(min(start_time)) AS wall_micros,
             sum(micros)::BIGINT AS serial_micros FROM moves GROUP BY ALL)
JOIN (SELECT schema_name, sum(if(stages >= 1, span, 0))::BIGINT AS busy_micros,
             sum(if(stages >= 2, span, 0))::BIGINT AS overlap_micros FROM stretches GROUP BY ALL) USING (schema_name)"""


def overlapping_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imports that started while another import was running in the same database."""
    return timing.overlapping_operations(
        read_operations(spark, data_dir, IMPORT_DATA), IMPORT_DATA
    )


OVERLAPPING_IMPORTS_SQL = f"""
WITH imports AS (FROM {OPERATIONS_SQL} WHERE category = 'IMPORT_DATA')
SELECT schema_name, own.table_name, own.start_time, own.end_time, count(*) AS others_running
FROM imports own JOIN imports other USING (schema_name)
WHERE other.table_name <> own.table_name AND other.start_time <= own.start_time AND other.end_time > own.start_time
GROUP BY ALL"""


def eta_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the table-based and row-based ETAs for each database."""
    return timing.eta_backtest(read_imports(spark, data_dir))


ETA_BACKTEST_SQL = f"""
SELECT schema_name, count(*) AS checkpoints, avg(abs(by_tables - truth)) AS error_by_tables,
       avg(abs(by_rows - truth)) AS error_by_rows
FROM (SELECT schema_name, sum(seconds_taken) OVER later AS truth,
             count(*) OVER later * avg(seconds_taken) OVER so_far AS by_tables,
             sum(row_count) OVER later * sum(seconds_taken) OVER so_far / nullif(sum(row_count) OVER so_far, 0)
                 AS by_rows
      FROM {IMPORTS_SQL}
      WINDOW so_far AS (PARTITION BY schema_name ORDER BY end_time, id),
             later AS (PARTITION BY schema_name ORDER BY end_time, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
WHERE truth IS NOT NULL GROUP BY schema_name"""
