"""Streaming queries that read tables from a data directory and stop once all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.queries.common import BLANK_SQL, DUMP_PATH_SQL, IMPORTS_SQL, read_status
from tableferry.queries.durations import RAW_START_END_PAIRS_SQL
from tableferry.queries.status_upkeep import APPLY_STATUS_UPDATES_SQL
from tableferry.session import new_scratch_path
from tableferry.sources.tables import stream_table
from tableferry.streaming import log_streams, progress_streams


def stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of partial updates to the status table."""
    updates = stream_table(spark, data_dir, "status_updates")
    return progress_streams.track_status(
        updates, read_status(spark, data_dir), new_scratch_path(spark, "status")
    )


STREAM_STATUS_SQL = APPLY_STATUS_UPDATES_SQL


def stream_import_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each table for import when its dump arrives in the bucket."""
    dump_files = stream_table(spark, data_dir, "dump_files")
    return progress_streams.queue_imports(
        dump_files, read_status(spark, data_dir), new_scratch_path(spark, "queue")
    )


STREAM_IMPORT_QUEUE_SQL = f"""
SELECT DISTINCT schema_name, table_name, row_count, size_bytes, modified AS available_at
FROM migration_status JOIN dump_files ON path = {DUMP_PATH_SQL}
WHERE store = 'bucket' AND error = 'N' AND importing = 'N' AND imported = 'N'"""


def stream_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the command exit stream into hourly table and row throughput per stage."""
    exits = stream_table(spark, data_dir, "command_exits")
    return progress_streams.total_by_hour(
        exits, read_status(spark, data_dir), new_scratch_path(spark, "throughput")
    )


STREAM_HOURLY_THROUGHPUT_SQL = """
SELECT date_trunc('hour', finished) AS hour_start, command, count(*) FILTER (exit_code = 0) AS succeeded,
       count(*) FILTER (exit_code IS DISTINCT FROM 0) AS failed,
       coalesce(sum(row_count) FILTER (exit_code = 0), 0)::BIGINT AS rows_moved
FROM (SELECT DISTINCT * FROM command_exits) LEFT JOIN migration_status USING (schema_name, table_name)
WHERE command IN ('dump', 'upload', 'import') GROUP BY ALL"""


def stream_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming START events to matching END events that follow within 24 hours."""
    return log_streams.pair_operations(
        stream_table(spark, data_dir, "migration_log"), new_scratch_path(spark, "pairs")
    )


STREAM_PAIRS_SQL = f"{RAW_START_END_PAIRS_SQL} AND table_name <> '' AND e.created <= s.created + INTERVAL 24 HOURS"


def stream_stalled_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for table operations that do not finish within ten minutes of starting."""
    return log_streams.alert_on_stalls(
        stream_table(spark, data_dir, "migration_log"),
        new_scratch_path(spark, "stalls"),
    )


STREAM_STALLED_OPERATIONS_SQL = f"""
SELECT * FROM (SELECT id AS start_id, schema_name, table_name, category, created AS start_time,
                      created + INTERVAL 600 SECONDS AS deadline
               FROM migration_log WHERE action = 'START' AND NOT {BLANK_SQL}) s
WHERE deadline < (SELECT max(created) FROM migration_log)
  AND NOT EXISTS (FROM migration_log e
                  WHERE e.action = 'END' AND e.schema_name = s.schema_name AND e.table_name = s.table_name
                    AND e.category = s.category AND e.created BETWEEN start_time AND deadline)"""


def stream_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each database's estimated remaining import time from the log stream."""
    log = stream_table(spark, data_dir, "migration_log")
    return log_streams.estimate_remaining(
        log, read_status(spark, data_dir), new_scratch_path(spark, "eta")
    )


STREAM_ETA_SQL = f"""
SELECT s.schema_name, count(i.id) AS imported_tables, sum(seconds_taken)::BIGINT AS imported_seconds,
       count(*) - count(i.id) AS remaining_tables,
       remaining_tables * imported_seconds / imported_tables AS seconds_remaining
FROM migration_status s LEFT JOIN {IMPORTS_SQL} i ON i.id = s.id GROUP BY s.schema_name HAVING count(i.id) > 0"""
