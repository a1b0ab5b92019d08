"""Queries for pending, in-progress and remaining work in each database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import queues
from tableferry.queries.common import read_status
from tableferry.schemas import FLAGS


def pending_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables waiting to be dumped in each database, ranked by ascending row count."""
    return queues.pending_dumps(read_status(spark, data_dir))


PENDING_DUMPS_SQL = """
SELECT schema_name, table_name, row_count,
       row_number() OVER (PARTITION BY schema_name ORDER BY row_count, id) AS queue_position
FROM migration_status WHERE dumping <> 'Y' AND dumped = 'N'"""


def in_progress_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running uploads and imports per database, and flag whether another can start."""
    return queues.in_progress_counts(read_status(spark, data_dir))


IN_PROGRESS_COUNTS_SQL = """
SELECT schema_name, count(*) FILTER (error = 'N' AND uploading = 'Y') AS uploads_running,
       count(*) FILTER (error = 'N' AND importing = 'Y') AS imports_running,
       uploads_running = 0 AS may_upload, imports_running = 0 AS may_import
FROM migration_status GROUP BY schema_name"""


def next_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next dump to upload for each database."""
    return queues.get_next_tables(read_status(spark, data_dir), queues.UPLOADS)


def next_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next dump to import for each database."""
    return queues.get_next_tables(read_status(spark, data_dir), queues.IMPORTS)


_NEXT_TABLE_SQL = """
SELECT schema_name, table_name, row_count, count(*) OVER (PARTITION BY schema_name) AS eligible_tables,
       schema_name NOT IN (SELECT schema_name FROM migration_status WHERE {running} = 'Y' AND error = 'N') AS may_start
FROM migration_status WHERE dumped = 'Y' AND compressed = 'Y' AND error = 'N' AND {running} = 'N' AND {waits}
QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY row_count, id) = 1"""
NEXT_UPLOAD_SQL = _NEXT_TABLE_SQL.format(running="uploading", waits="uploaded = 'N'")
NEXT_IMPORT_SQL = _NEXT_TABLE_SQL.format(
    running="importing", waits="uploaded = 'Y' AND imported = 'N'"
)


def remaining_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remaining uploads and imports per database, with completion flags and the number blocked by errors."""
    return queues.remaining_counts(read_status(spark, data_dir))


REMAINING_COUNTS_SQL = """
SELECT schema_name, count(*) FILTER (uploaded = 'N') AS uploads_left, count(*) FILTER (imported = 'N') AS imports_left,
       uploads_left = 0 AS upload_done, imports_left = 0 AS import_done,
       count(*) FILTER (uploaded = 'N' AND error = 'Y') AS uploads_stuck,
       count(*) FILTER (imported = 'N' AND error = 'Y') AS imports_stuck
FROM migration_status GROUP BY schema_name"""


def currently_importing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table currently being imported for each database."""
    return queues.get_running_tables(read_status(spark, data_dir), "importing")


CURRENTLY_IMPORTING_SQL = """
SELECT schema_name, arg_min(table_name, id) FILTER (importing = 'Y') AS table_name,
       arg_min(row_count, id) FILTER (importing = 'Y') AS row_count
FROM migration_status GROUP BY schema_name"""


def progress_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tables and rows in each phase, per database and overall."""
    return queues.progress_funnel(read_status(spark, data_dir))


_PHASE_SQL = " ".join(f"WHEN {flag} = 'Y' THEN '{flag}'" for flag in reversed(FLAGS))
PROGRESS_FUNNEL_SQL = f"""
SELECT schema_name, phase, count(*) AS table_count, sum(row_count)::BIGINT AS total_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY schema_name) AS table_share
FROM (SELECT *, CASE {_PHASE_SQL} ELSE 'waiting' END AS phase FROM migration_status)
GROUP BY GROUPING SETS ((schema_name, phase), (phase))"""


def balance_import_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute each database's remaining imports across four parallel workers."""
    return queues.assign_import_lanes(read_status(spark, data_dir))
