"""Run migration jobs on tables in a data directory. Each job returns a report built from its persisted output."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.functions.flags import concat_flags
from tableferry.operators.profiling import (
    column_contents,
    content_totals,
    union_table_results,
)
from tableferry.plans import transfer
from tableferry.plans.catch_up import verify
from tableferry.plans.migration import Migration
from tableferry.plans.replay import restore
from tableferry.schemas import (
    BUCKET,
    DUMP,
    DUMP_DATA,
    END,
    IMPORT_DATA,
    START,
    UPLOAD_DATA,
)
from tableferry.session import new_scratch_path
from tableferry.sources.databases import ParquetFolder, StoredDatabase
from tableferry.sources.formats import SQL_GZIP
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import read_table

APP_TABLES = ("site_user", "attachment_body", "ledger_entry")
SHOP_TABLES = tuple(
    "region nation customer supplier part orders lineitem events documents embeddings".split()
)
COUNTED_TABLES = (*SHOP_TABLES, "pages", "benchmark", "labels", "conversations")

CONTENT_TOTALS = ["row_count", "null_cells", "text_bytes", "blob_bytes"]
CONTENT_TOTALS_SQL = ", ".join(CONTENT_TOTALS)


def create_scratch_migration(
    spark: SparkSession, data_dir: str, database: str, tables: Sequence[str]
) -> Migration:
    """Create a migration for ``tables`` with its work directory, bucket and target in a new scratch directory."""
    base_dir = new_scratch_path(spark, "migration")
    source = ParquetFolder(spark, data_dir, tables)
    target = StoredDatabase(spark, f"{base_dir}/target/{database}")
    return Migration(
        spark, database, source, target, f"{base_dir}/work", f"{base_dir}/bucket"
    )


def summarize_migration(migration: Migration, **log_aggs: Column) -> DataFrame:
    """Return each table's status flags, ``state``, ``status_rows``, ``work_order`` and any requested log aggregates."""
    # The window covers only the status rows of this migration.
    work_order = F.row_number().over(
        Window.partitionBy("schema_name").orderBy("row_count", "table_name")
    )
    status = migration.status().withColumns(
        {"state": concat_flags(), "work_order": work_order}
    )
    status = status.withColumnRenamed("row_count", "status_rows")
    if not log_aggs:
        return status
    log_metrics = (
        migration.log()
        .groupBy("table_name")
        .agg(*(expr.alias(name) for name, expr in log_aggs.items()))
    )
    return status.join(log_metrics, "table_name", "left")


def is_log_event(category: str, action: str) -> Column:
    """Return a predicate matching log records with the given category and action."""
    return (F.col("category") == category) & (F.col("action") == action)


def profile_tables(
    tables: Sequence[str], read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Return each table's ``column_names``, row count, null count, and text and binary sizes in bytes."""

    def profile_table(df: DataFrame) -> DataFrame:
        return content_totals(df).withColumn(
            "column_names", F.lit(",".join(df.columns))
        )

    return union_table_results({name: profile_table(read_fn(name)) for name in tables})


def profile_tables_sql(tables: Sequence[str]) -> str:
    """Build the SQL equivalent of ``profile_tables`` for the source tables, adding each table's ``work_order``."""
    metric_exprs = {
        "null_cells": "(COLUMNS(*) IS NULL)::INT",
        "text_bytes": "if(typeof(COLUMNS(*)) = 'VARCHAR', strlen(COLUMNS(*)::VARCHAR), 0)",
        "blob_bytes": "if(typeof(COLUMNS(*)) = 'BLOB', octet_length(try_cast(COLUMNS(*) AS BLOB)), 0)",
    }

    def build_profile_sql(table: str) -> str:
        totals_sql = ", ".join(
            f"(SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT FROM (SELECT {expr} FROM {table})) AS {name}"
            for name, expr in metric_exprs.items()
        )
        column_names_sql = f"(SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})) AS column_names"
        return f"SELECT '{table}' AS table_name, count(*) AS row_count, {totals_sql}, {column_names_sql} FROM {table}"

    union_sql = " UNION ALL ".join(map(build_profile_sql, tables))
    return f"(SELECT *, (row_number() OVER (ORDER BY row_count, table_name))::INT AS work_order FROM ({union_sql}))"


def count_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each table's exact row count, which determines the processing order."""
    migration = create_scratch_migration(spark, data_dir, "shop", COUNTED_TABLES)
    migration.prepare()
    migration.count()
    return summarize_migration(migration).select(
        "table_name", F.col("status_rows").alias("row_count"), "work_order"
    )


COUNT_SOURCE_ROWS_SQL = f"SELECT table_name, row_count, work_order FROM {profile_tables_sql(COUNTED_TABLES)}"


def dump_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, count and dump the tables of the 'app' database."""
    migration = _dump_app_database(spark, data_dir)
    return (
        summarize_migration(migration, log_rows=F.count("*"))
        .join(
            profile_tables(APP_TABLES, lambda name: migration.local_dumps(name).read()),
            "table_name",
        )
        .withColumnRenamed("work_order", "dump_order")
        .select(
            "table_name",
            "dump_order",
            "status_rows",
            "state",
            "log_rows",
            *CONTENT_TOTALS,
        )
    )


DUMP_DATABASE_SQL = f"""
SELECT table_name, work_order AS dump_order, row_count AS status_rows, 'NYNYNNNNN' AS state, 4::BIGINT AS log_rows,
       {CONTENT_TOTALS_SQL} FROM {profile_tables_sql(APP_TABLES)}"""


def upload_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload the 'app' database dumps twice. The job is idempotent, so the second run copies nothing."""
    migration = _dump_app_database(spark, data_dir)
    migration.upload()
    migration.upload()
    manifest = migration.books.manifest(BUCKET, migration.database).select(
        "table_name",
        F.col("rows").alias("manifest_rows"),
        F.col("bytes").alias("stored_bytes"),
    )
    return (
        summarize_migration(
            migration, upload_log_rows=F.count_if(F.col("category") == UPLOAD_DATA)
        )
        .join(manifest, "table_name")
        .join(
            profile_tables(
                APP_TABLES, lambda name: migration.bucket_dumps(name).read()
            ),
            "table_name",
        )
        .select(
            "table_name",
            "state",
            "upload_log_rows",
            "manifest_rows",
            "stored_bytes",
            *CONTENT_TOTALS,
        )
    )


def import_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the 'app' database into a target that already contains a stale copy of ``site_user``."""
    migration = _dump_app_database(spark, data_dir)
    migration.upload()
    stale_users = read_table(spark, data_dir, "site_user_copy")
    migration.target.replace("site_user", stale_users, stale_users.count())
    pre_import_profile = profile_tables(
        migration.target.table_names(), migration.target.read
    )
    migration.load()
    return (
        summarize_migration(
            migration, import_log_rows=F.count_if(F.col("category") == IMPORT_DATA)
        )
        .join(profile_tables(APP_TABLES, migration.target.read), "table_name")
        .join(
            pre_import_profile.select(
                "table_name", F.col("row_count").alias("replaced_rows")
            ),
            "table_name",
            "left",
        )
        .fillna(0, "replaced_rows")
        .select(
            "table_name", "replaced_rows", "state", "import_log_rows", *CONTENT_TOTALS
        )
    )


IMPORT_DUMPS_SQL = f"""
SELECT table_name, if(table_name = 'site_user', (SELECT count(*) FROM site_user_copy), 0) AS replaced_rows,
       'NYNYNYNYN' AS state, 2::BIGINT AS import_log_rows, {CONTENT_TOTALS_SQL} FROM {profile_tables_sql(APP_TABLES)}"""


def migrate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the 'shop' database with pipelined stages: each table advances once its previous stage completes."""
    migration = create_scratch_migration(spark, data_dir, "shop", SHOP_TABLES)
    migration.migrate()
    return (
        summarize_migration(migration, log_rows=F.count("*"))
        .join(profile_tables(SHOP_TABLES, migration.target.read), "table_name")
        .select(
            "table_name",
            "state",
            "status_rows",
            "log_rows",
            "column_names",
            *CONTENT_TOTALS,
        )
    )


MIGRATE_DATABASE_SQL = f"""
SELECT table_name, 'NYNYNYNYN' AS state, row_count AS status_rows, 8::BIGINT AS log_rows, column_names,
       {CONTENT_TOTALS_SQL} FROM {profile_tables_sql(SHOP_TABLES)}"""


def migrate_through_sql_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the 'app' database as gzipped INSERT statements and verify each table against its source by checksum."""
    migration = dataclasses.replace(
        create_scratch_migration(spark, data_dir, "app", APP_TABLES),
        dump_format=SQL_GZIP,
    )
    migration.migrate()
    return verify(migration.source, migration.target, APP_TABLES)


MIGRATE_THROUGH_SQL_DUMPS_SQL = f"""
SELECT table_name, row_count AS source_rows, row_count AS target_rows, true AS same FROM {profile_tables_sql(APP_TABLES)}"""


def migrate_one_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate ``ledger_entry``, which has no primary key, then reload its dump and return the target rows."""
    base_dir = new_scratch_path(spark, "one-table")
    table = "ledger_entry"
    target = StoredDatabase(spark, f"{base_dir}/target")
    bucket = VersionedTable(spark, f"{base_dir}/bucket", table)
    dumps = VersionedTable(spark, f"{base_dir}/dumps", table)
    source_row_count = transfer.migrate_table(
        ParquetFolder(spark, data_dir), target, dumps, bucket
    )
    transfer.load_dump(bucket, target, source_row_count)
    return target.read(table)


MIGRATE_ONE_TABLE_SQL = "SELECT * FROM ledger_entry"


def migrate_selected_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate 'shop' in two runs filtered by table name patterns and report each table's run number and log metrics."""
    migration = create_scratch_migration(spark, data_dir, "shop", SHOP_TABLES)
    migration.migrate_selected(include=["%er%", "_ation", "Part"], exclude=["supp%"])
    migration.migrate_selected(exclude=["doc%", "%ings"])

    run_end_events = sorted(
        migration.log()
        .filter(is_log_event(DUMP, END))
        .select("id", "message")
        .collect()
    )
    dump_start_id = F.min(F.when(is_log_event(DUMP_DATA, START), F.col("id")))
    prior_runs = sum((dump_start_id > row.id).cast("int") for row in run_end_events)
    log_aggs = {
        "moved_in_run": prior_runs + 1,
        "dump_starts": F.count_if(is_log_event(DUMP_DATA, START)),
        "logged_tables": F.get(
            F.lit([int(row.message.split()[0]) for row in run_end_events]), prior_runs
        ).cast("long"),
    }
    return (
        create_local_dataframe(
            spark,
            [(name,) for name in migration.source.table_names()],
            "table_name string",
        )
        .join(summarize_migration(migration, **log_aggs), "table_name", "left")
        .join(
            profile_tables(migration.target.table_names(), migration.target.read),
            "table_name",
            "left",
        )
        .select(
            "table_name",
            "moved_in_run",
            "state",
            "dump_starts",
            "logged_tables",
            "row_count",
            "null_cells",
        )
    )


MIGRATE_SELECTED_TABLES_SQL = f"""
SELECT table_name, if(table_name IN ('customer', 'orders', 'nation'), 1, 2) AS moved_in_run, 'NYNYNYNYN' AS state,
       1::BIGINT AS dump_starts, if(moved_in_run = 1, 3, 5)::BIGINT AS logged_tables, row_count, null_cells
FROM {profile_tables_sql(SHOP_TABLES[:-2])}
UNION ALL BY NAME SELECT unnest(['documents', 'embeddings']) AS table_name"""


def restore_from_dump_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the 'app' database as SQL, restore it from the dump files alone and profile each restored column."""
    migration = dataclasses.replace(
        create_scratch_migration(spark, data_dir, "app", APP_TABLES),
        dump_format=SQL_GZIP,
    )
    migration.prepare()
    migration.dump()
    target = StoredDatabase(spark, new_scratch_path(spark, "restored"))
    restore(spark, migration.dump_folder, target)
    return union_table_results(
        {name: column_contents(target.read(name)) for name in target.table_names()}
    )


def _profile_columns_sql(table: str) -> str:
    metric_exprs = {
        "null_count": "count(*) - count(COLUMNS(*))",
        "distinct_values": "count(DISTINCT COLUMNS(*))",
        "value_bytes": """coalesce(sum(CASE typeof(COLUMNS(*)) WHEN 'VARCHAR' THEN strlen(COLUMNS(*)::VARCHAR)
                          WHEN 'BLOB' THEN octet_length(try_cast(COLUMNS(*) AS BLOB)) END), 0)::BIGINT""",
    }
    joins_sql = " ".join(
        f"JOIN (UNPIVOT (SELECT {expr} FROM {table}) ON * INTO NAME column_name VALUE {name}) USING (column_name)"
        for name, expr in metric_exprs.items()
    )
    return f"""
    SELECT '{table}' AS table_name, column_name, position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BLOB' THEN 'binary' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS column_type,
           (SELECT count(*) FROM {table}) AS row_count, {", ".join(metric_exprs)}
    FROM (SELECT column_name, column_type, (row_number() OVER ())::INT AS position FROM (DESCRIBE {table})) {joins_sql}"""


RESTORE_FROM_DUMP_FOLDER_SQL = " UNION ALL ".join(map(_profile_columns_sql, APP_TABLES))


def _dump_app_database(spark: SparkSession, data_dir: str) -> Migration:
    migration = create_scratch_migration(spark, data_dir, "app", APP_TABLES)
    migration.prepare()
    migration.dump()
    return migration
