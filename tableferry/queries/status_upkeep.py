"""Queries that prepare databases, register their tables and maintain the status table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators import catalog, status
from tableferry.plans import maintenance
from tableferry.plans.bookkeeping import MetadataStore
from tableferry.queries.common import (
    CATALOG_SQL,
    FLAGS_SQL,
    VALID_UPDATE_SQL,
    read_status,
)
from tableferry.schemas import FLAGS
from tableferry.session import new_scratch_path
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import read_table, read_tables

_NO_BLOB_SQL = " AND ".join(
    f"table_name NOT LIKE '{prefix}_body'"
    for prefix in ("attachment", "image", "message")
)
_NEW_ROW_SQL = f"""
    (SELECT coalesce(max(id), 0) FROM migration_status) + row_number() OVER (ORDER BY schema_name, table_name) AS id,
    schema_name, table_name, {", ".join(f"'N' AS {flag}" for flag in FLAGS)}, 0::BIGINT AS row_count"""


def prepare_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the metadata store and missing target databases, rejecting those with an existing dump folder."""
    catalog_df, dump_files_df, databases_df = read_tables(
        spark, data_dir, "source_catalog", "dump_files", "target_databases"
    )
    scratch_path = new_scratch_path(spark, "preparation")
    targets = VersionedTable(spark, scratch_path, "target_databases")
    targets.replace(databases_df)
    return maintenance.prepare_databases(
        MetadataStore(spark, f"{scratch_path}/bookkeeping"),
        catalog_df,
        targets,
        dump_files_df,
    )


PREPARE_MIGRATION_SQL = f"""
SELECT schema_name, table_count,
       CASE WHEN has_folder THEN 'refused' WHEN database_name IS NOT NULL THEN 'kept' ELSE 'created' END AS outcome,
       if(outcome = 'created', 'utf8', charset_name) AS charset_name,
       if(outcome = 'created', 'utf8_general_ci', collation_name) AS collation_name
FROM (SELECT schema_name, count(*) AS table_count,
             EXISTS (FROM dump_files WHERE store = 'local' AND starts_with(path, schema_name || '/')) AS has_folder
      FROM {CATALOG_SQL} GROUP BY schema_name)
LEFT JOIN target_databases ON database_name = schema_name"""


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that each built-in selector would migrate."""
    return catalog.tables_by_selector(read_table(spark, data_dir, "source_catalog"))


DISCOVER_TABLES_SQL = f"""
WITH listed AS (SELECT schema_name, table_name, table_type FROM {CATALOG_SQL})
SELECT 'full' AS selector, * FROM listed
UNION ALL SELECT 'noblob', * FROM listed WHERE {_NO_BLOB_SQL}
UNION ALL SELECT 'test', * FROM listed WHERE table_name LIKE 'image_body' OR table_name LIKE 'site_user'"""


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered tables that a running migration would miss, and registered tables that were dropped."""
    return catalog.drift(
        *read_tables(spark, data_dir, "source_catalog", "migration_status")
    )


CATALOG_DRIFT_SQL = f"""
SELECT schema_name, table_name, if(id IS NULL, 'unregistered', 'dropped') AS drift, table_type,
       table_rows AS estimated_rows, imported
FROM {CATALOG_SQL} FULL JOIN migration_status USING (schema_name, table_name)
WHERE (id IS NULL OR table_type IS NULL) AND schema_name IN (SELECT schema_name FROM migration_status)"""


def seed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each source database atomically and return the full persisted status table."""
    store = _create_metadata_store(spark, data_dir)
    inserted_df = maintenance.register_databases(
        store, read_table(spark, data_dir, "source_catalog")
    )
    first_new_id = inserted_df.agg(F.min("id")).first()[0]
    return store.status().withColumn(
        "is_new", F.coalesce(F.col("id") >= first_new_id, F.lit(False))
    )


SEED_STATUS_SQL = f"""
SELECT *, false AS is_new FROM migration_status
UNION ALL
SELECT {_NEW_ROW_SQL}, true FROM {CATALOG_SQL}
WHERE schema_name NOT IN (
    SELECT schema_name FROM {CATALOG_SQL} JOIN migration_status USING (schema_name, table_name))"""


def reseed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register non-BLOB tables missing from the status table and return the inserted rows."""
    catalog_df = read_table(spark, data_dir, "source_catalog")
    return maintenance.register_missing(
        _create_metadata_store(spark, data_dir), catalog_df, catalog.SELECTORS["noblob"]
    )


RESEED_STATUS_SQL = f"""
SELECT {_NEW_ROW_SQL} FROM {CATALOG_SQL} ANTI JOIN migration_status USING (schema_name, table_name)
WHERE {_NO_BLOB_SQL}"""


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates into the persisted status table, leaving unset columns unchanged."""
    return maintenance.merge_updates(
        _create_metadata_store(spark, data_dir),
        read_table(spark, data_dir, "status_updates"),
    )


APPLY_STATUS_UPDATES_SQL = f"""
SELECT id, schema_name, table_name,
       {", ".join(f"coalesce(arg_max(nullif(u.{flag}, ''), seq), min(s.{flag})) AS {flag}" for flag in FLAGS)},
       coalesce(arg_max(u.row_count, seq), min(s.row_count)) AS row_count
FROM migration_status s LEFT JOIN (FROM status_updates WHERE {VALID_UPDATE_SQL}) u USING (schema_name, table_name)
GROUP BY id, schema_name, table_name"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of each table's full state after every update."""
    return status.build_status_history(
        *read_tables(spark, data_dir, "migration_status", "status_updates")
    )


_STATE_SO_FAR_SQL = " || ".join(
    f"coalesce(last_value(nullif(u.{flag}, '') IGNORE NULLS) OVER calls, s.{flag})"
    for flag in FLAGS
)
STATUS_HISTORY_SQL = f"""
SELECT seq, schema_name, table_name, state, row_count,
       state <> lag(state, 1, first_state) OVER calls
           OR row_count <> lag(row_count, 1, first_rows) OVER calls AS changed,
       lead(seq) OVER calls AS next_seq
FROM (SELECT id, seq, schema_name, table_name, {_STATE_SO_FAR_SQL} AS state,
             coalesce(last_value(u.row_count IGNORE NULLS) OVER calls, s.row_count) AS row_count,
             {" || ".join(f"s.{flag}" for flag in FLAGS)} AS first_state, s.row_count AS first_rows
      FROM migration_status s
      JOIN (SELECT DISTINCT * FROM status_updates WHERE {VALID_UPDATE_SQL}) u USING (schema_name, table_name)
      WINDOW calls AS (PARTITION BY id ORDER BY seq))
WINDOW calls AS (PARTITION BY id ORDER BY seq)"""


def mark_failed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the error flag in the persisted status table for tables with failed commands."""
    return maintenance.mark_failures(
        _create_metadata_store(spark, data_dir),
        read_table(spark, data_dir, "command_exits"),
    )


MARK_FAILED_TABLES_SQL = """
SELECT id, schema_name, table_name, if(went_on, 'N', dumping) AS dumping, dumped,
       if(went_on, 'N', compressing) AS compressing, compressed, if(went_on, 'N', uploading) AS uploading, uploaded,
       if(went_on, 'N', importing) AS importing, imported, if(failures > 0, 'Y', error) AS error, row_count,
       coalesce(failures, 0) AS failures
FROM migration_status
LEFT JOIN (SELECT schema_name, table_name, count(DISTINCT exit_id) AS failures,
                  bool_or(command IN ('upload', 'import')) AS went_on
           FROM command_exits WHERE table_name <> '' AND exit_code <> 0 GROUP BY ALL) USING (schema_name, table_name)"""


def requeue_interrupted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the persisted status of interrupted and failed tables, and return the stage each resumes from."""
    return maintenance.requeue_all(_create_metadata_store(spark, data_dir))


REQUEUE_INTERRUPTED_TABLES_SQL = """
SELECT *, CASE WHEN dumped <> 'Y' OR compressed <> 'Y' THEN 'dump' WHEN uploaded <> 'Y' THEN 'upload'
               WHEN imported <> 'Y' THEN 'import' END AS resume_at
FROM (SELECT id, schema_name, table_name,
             if(s.dumping = 'Y', 'N', s.dumping) AS dumping, if(s.dumping = 'Y', 'N', s.dumped) AS dumped,
             if(s.compressing = 'Y', 'N', s.compressing) AS compressing,
             if(s.compressing = 'Y', 'N', s.compressed) AS compressed,
             if(s.uploading = 'Y', 'N', s.uploading) AS uploading,
             if(s.uploading = 'Y' OR (NOT busy AND s.imported <> 'Y'), 'N', s.uploaded) AS uploaded,
             if(s.importing = 'Y', 'N', s.importing) AS importing,
             if(s.importing = 'Y' OR (NOT busy AND s.imported = 'Y'), 'N', s.imported) AS imported,
             'N' AS error, row_count
      FROM (SELECT *, 'Y' IN (dumping, compressing, uploading, importing) AS busy FROM migration_status) s
      WHERE busy OR s.error = 'Y')"""


def validate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status rows that violate schema constraints or stage ordering."""
    return status.find_constraint_violations(read_status(spark, data_dir))


VALIDATE_STATUS_SQL = f"""
SELECT * FROM (
    SELECT id, unnest([
        if(NOT list_has_all(['Y', 'N'], [{FLAGS_SQL}]), 'bad_flag', NULL),
        if('' IN (trim(schema_name, ' '), trim(table_name, ' '))
           OR greatest(length(schema_name), length(table_name)) > 255, 'bad_name', NULL),
        if(row_count < 0, 'negative_rows', NULL),
        if(['Y', 'Y'] IN ([dumping, dumped], [compressing, compressed], [uploading, uploaded], [importing, imported]),
           'running_and_done', NULL),
        if('Y' IN (compressing, compressed) AND dumped <> 'Y' OR 'Y' IN (uploading, uploaded) AND compressed <> 'Y'
           OR 'Y' IN (importing, imported) AND uploaded <> 'Y', 'skipped_stage', NULL)]) AS rule,
        schema_name, table_name
    FROM migration_status)
WHERE rule IS NOT NULL"""


def _create_metadata_store(spark: SparkSession, data_dir: str) -> MetadataStore:
    return MetadataStore(spark, new_scratch_path(spark, "bookkeeping")).create(
        status=read_status(spark, data_dir)
    )
