"""Validation queries for files in the dump directory and the bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import staged_files
from tableferry.queries.common import (
    CATALOG_SQL,
    DUMP_PATH_SQL,
    OPERATIONS_SQL,
    read_operations,
)
from tableferry.schemas import UPLOAD_DATA
from tableferry.sources.tables import read_table, read_tables


def check_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check SQL dumps for truncation and flag incomplete ones that the dump job reported as successful."""
    return staged_files.check_dumps(
        *read_tables(spark, data_dir, "dump_lines", "migration_status")
    )


CHECK_DUMP_FILES_SQL = f"""
SELECT *, NOT complete AND path IN (SELECT {DUMP_PATH_SQL} FROM migration_status WHERE dumped = 'Y' AND error = 'N')
              AS silent_failure
FROM (SELECT path, count(*) AS line_count, count(*) FILTER (starts_with(line, 'INSERT INTO')) AS insert_lines,
             sum(strlen(line))::BIGINT AS text_bytes,
             list(line_no ORDER BY line_no) = generate_series(1, count(*))
                 AND starts_with(arg_max(line, line_no), '-- Dump completed') AS complete
      FROM (SELECT DISTINCT * FROM dump_lines) GROUP BY path)"""


def missing_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables marked as uploaded whose dump is missing from the bucket, and check for a local copy."""
    return staged_files.missing_from_bucket(
        *read_tables(spark, data_dir, "migration_status", "dump_files")
    )


MISSING_STAGED_FILES_SQL = f"""
SELECT *, path IN (SELECT path FROM dump_files WHERE store = 'local') AS has_local_copy
FROM (SELECT schema_name, table_name, {DUMP_PATH_SQL} AS path, imported, error
      FROM migration_status WHERE uploaded = 'Y')
WHERE path NOT IN (SELECT path FROM dump_files WHERE store = 'bucket')"""


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile local dump files with the bucket by path, size and checksum."""
    return staged_files.reconcile_files(read_table(spark, data_dir, "dump_files"))


RECONCILE_UPLOADS_SQL = """
SELECT path, l.size_bytes AS local_bytes, b.size_bytes AS bucket_bytes,
       CASE WHEN b.store IS NULL THEN 'local_only' WHEN l.store IS NULL THEN 'bucket_only'
            WHEN l.size_bytes <> b.size_bytes THEN 'size_differs' WHEN l.checksum = b.checksum THEN 'same'
            WHEN l.checksum <> b.checksum THEN 'checksum_differs' ELSE 'unverified' END AS verdict
FROM (SELECT DISTINCT * FROM dump_files WHERE store = 'local') l
FULL JOIN (SELECT DISTINCT * FROM dump_files WHERE store = 'bucket') b USING (path)"""


def upload_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uploaded bytes, throughput and compression ratio for each database."""
    uploads = read_operations(spark, data_dir, UPLOAD_DATA)
    return staged_files.upload_bandwidth(
        uploads, *read_tables(spark, data_dir, "dump_files", "source_catalog")
    )


UPLOAD_BANDWIDTH_SQL = f"""
SELECT schema_name, count(*) AS files, sum(size_bytes)::BIGINT AS uploaded_bytes,
       sum(seconds_taken)::BIGINT AS upload_seconds, uploaded_bytes / nullif(upload_seconds, 0) AS bytes_per_second,
       sum(data_length) / nullif(sum(size_bytes) FILTER (data_length IS NOT NULL), 0) AS compression_ratio
FROM {OPERATIONS_SQL} LEFT JOIN {CATALOG_SQL} USING (schema_name, table_name)
JOIN (SELECT DISTINCT * FROM dump_files WHERE store = 'bucket') ON path = {DUMP_PATH_SQL}
WHERE category = 'UPLOAD_DATA' GROUP BY schema_name"""
