"""Queries for cutover readiness and post-migration cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import cutover
from tableferry.queries.common import DUMP_PATH_SQL
from tableferry.queries.file_checks import (
    CHECK_DUMP_FILES_SQL,
    MISSING_STAGED_FILES_SQL,
    RECONCILE_UPLOADS_SQL,
)
from tableferry.queries.log_checks import (
    FALSE_COMPLETIONS_SQL,
    LOGGED_COUNT_MISMATCHES_SQL,
    REBUILD_STATUS_FROM_LOG_SQL,
)
from tableferry.queries.status_upkeep import CATALOG_DRIFT_SQL, VALIDATE_STATUS_SQL
from tableferry.sources.tables import read_tables


def cutover_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each database is ready for cutover, based on its status flags and all validation checks."""
    tables = (
        "migration_status",
        "migration_log",
        "command_exits",
        "source_catalog",
        "dump_files",
        "dump_lines",
    )
    return cutover.check_readiness(*read_tables(spark, data_dir, *tables))


_TABLES_SQL = f"(SELECT *, {DUMP_PATH_SQL} AS path FROM migration_status)"
_OBSTACLES_SQL = {
    "tables_left": "FROM migration_status WHERE imported <> 'Y'",
    "error_tables": "FROM migration_status WHERE error = 'Y'",
    "false_completions": FALSE_COMPLETIONS_SQL,
    "count_mismatches": LOGGED_COUNT_MISMATCHES_SQL,
    "damaged_uploads": f"FROM {_TABLES_SQL} JOIN ({RECONCILE_UPLOADS_SQL}) USING (path) WHERE verdict LIKE '%differs'",
    "unregistered_tables": f"FROM ({CATALOG_DRIFT_SQL}) WHERE drift <> 'dropped'",
    "cut_off_dumps": f"FROM {_TABLES_SQL} JOIN ({CHECK_DUMP_FILES_SQL}) USING (path) WHERE NOT complete",
    "missing_uploads": MISSING_STAGED_FILES_SQL,
    "invalid_status_rows": f"SELECT DISTINCT id, schema_name FROM ({VALIDATE_STATUS_SQL})",
    "log_disagreements": f"FROM ({REBUILD_STATUS_FROM_LOG_SQL}) WHERE NOT agrees",
}
_COUNTS_SQL = ", ".join(
    f"(SELECT count(*) FROM ({sql}) o WHERE o.schema_name = d.schema_name) AS {name}"
    for name, sql in _OBSTACLES_SQL.items()
)
CUTOVER_READINESS_SQL = f"""
SELECT *, {" + ".join(_OBSTACLES_SQL)} = 0 AS ready
FROM (SELECT *, {_COUNTS_SQL}
      FROM (SELECT schema_name, count(*) AS table_count FROM migration_status GROUP BY ALL) d)"""


def reclaimable_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize local and bucket dump storage as needed, reclaimable or orphaned (no matching table)."""
    return cutover.summarize_dump_storage(
        *read_tables(spark, data_dir, "migration_status", "command_exits", "dump_files")
    )


RECLAIMABLE_DUMPS_SQL = f"""
SELECT split_part(path, '/', 1) AS schema_name, store,
       CASE WHEN id IS NULL THEN 'stray'
            WHEN imported = 'Y' AND error = 'N' AND path NOT IN (SELECT {DUMP_PATH_SQL} FROM ({FALSE_COMPLETIONS_SQL}))
             AND path IN (SELECT path FROM ({RECONCILE_UPLOADS_SQL}) WHERE verdict IN ('same', 'bucket_only'))
            THEN 'reclaimable' ELSE 'needed' END AS use,
       count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
FROM (SELECT DISTINCT * FROM dump_files) LEFT JOIN migration_status ON path = {DUMP_PATH_SQL} GROUP BY 1, 2, 3"""
