"""Idempotent jobs that update the migration metadata of many databases at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tableferry.operators import catalog as catalogs
from tableferry.operators import status as statuses
from tableferry.operators.catalog import SELECTORS, TableSelector
from tableferry.operators.commands import failure_records
from tableferry.operators.log_audit import with_rejection_reason
from tableferry.operators.ordering import with_row_number
from tableferry.plans.bookkeeping import MetadataStore
from tableferry.schemas import LOG_SCHEMA, STATUS_SCHEMA, TARGET_DATABASES_SCHEMA
from tableferry.session import checkpoint_to_parquet
from tableferry.sources.stored import VersionedTable

# Quarantine table names.
DUPLICATE_KEYS = "duplicate_keys"
UNUSABLE_UPDATES = "status_updates"
REJECTED_RECORDS = "log_records"

# Appended log rows store the ID of their source record. The column is not exposed to other readers of the log.
_LOG_WITH_SOURCE = StructType([*LOG_SCHEMA, StructField("source_id", LongType())])


def prepare_databases(
    books: MetadataStore,
    catalog: DataFrame,
    targets: VersionedTable,
    listing_df: DataFrame,
) -> DataFrame:
    """Create the metadata store, add missing databases to ``targets`` and return each database's outcome."""
    books.create()
    targets.create(TARGET_DATABASES_SCHEMA)
    outcomes_df = catalogs.preparation_outcomes(catalog, targets.read(), listing_df)
    stored_df = (
        VersionedTable(books.spark, books.folder, "preparation")
        .replace(outcomes_df)
        .read()
    )
    created_df = stored_df.filter(F.col("outcome") == "created").withColumnRenamed(
        "schema_name", "database_name"
    )
    targets.append(created_df.select(*TARGET_DATABASES_SCHEMA.names))
    return stored_df


def register_databases(
    books: MetadataStore,
    catalog: DataFrame,
    selector: TableSelector = SELECTORS["full"],
) -> DataFrame:
    """Atomically register each database's selected tables and return the inserted status rows.

    If any of a database's tables is already registered, the database is rejected and its duplicate keys
    are quarantined.
    """
    tables_df = catalogs.catalog_tables(catalog).filter(selector.accepts())
    status_df = books.status()
    duplicates_df = books.quarantine(
        DUPLICATE_KEYS, catalogs.duplicate_keys(tables_df, status_df)
    )
    return _insert_status_rows(
        books, catalogs.exclude_databases(tables_df, duplicates_df)
    )


def register_missing(
    books: MetadataStore,
    catalog: DataFrame,
    selector: TableSelector = SELECTORS["full"],
) -> DataFrame:
    """Register the selected tables that have no status row and return the inserted rows. Progress is preserved."""
    tables_df = catalogs.catalog_tables(catalog).filter(selector.accepts())
    return _insert_status_rows(books, catalogs.unregistered(tables_df, books.status()))


def merge_updates(books: MetadataStore, updates: DataFrame) -> DataFrame:
    """Apply partial updates, quarantine invalid and unmatched ones, and return the new status table."""
    books.quarantine(
        UNUSABLE_UPDATES, statuses.find_rejected_updates(books.status(), updates)
    )
    return books.rewrite_status(
        lambda status_df: statuses.apply_updates(status_df, updates)
    )


def mark_failures(books: MetadataStore, exits: DataFrame) -> DataFrame:
    """Flag the tables whose commands failed and return the new status table with each row's ``failures``."""
    return books.rewrite_status(
        lambda status_df: statuses.mark_failures(status_df, exits)
    )


def requeue_all(books: MetadataStore) -> DataFrame:
    """Requeue all interrupted and failed tables and return their status rows with the ``resume_at`` stage."""
    requeued_df = books.rewrite_status(statuses.requeue).filter("requeued")
    return requeued_df.select(
        *STATUS_SCHEMA.names, statuses.resume_stage().alias("resume_at")
    )


def log_failures(books: MetadataStore, exits: DataFrame) -> DataFrame:
    """Append a FAIL record for each command that failed or was killed and return the new log rows."""
    return append_records(books, failure_records(exits))


def append_records(books: MetadataStore, records_df: DataFrame) -> DataFrame:
    """Append records to the log in ``source_id`` order, each at most once, and return the new rows.

    Records that reference an unknown database or exceed a text length limit are quarantined instead.
    """
    validated_df = checkpoint_to_parquet(
        with_rejection_reason(records_df, books.status(), "source_id")
    )
    books.quarantine(REJECTED_RECORDS, validated_df.filter(F.isnotnull("reason")))
    existing_df = books.log_table.read(_LOG_WITH_SOURCE).filter(
        F.isnotnull("source_id")
    )
    new_df = validated_df.filter(F.isnull("reason")).join(
        existing_df, "source_id", "left_anti"
    )
    numbered_df = with_row_number(new_df, [], ["source_id"], "id").withColumn(
        "id", F.col("id") + _get_max_id(books.log())
    )
    return (
        books.log_table.append(numbered_df.select(*_LOG_WITH_SOURCE.names))
        .read()
        .select(*LOG_SCHEMA.names)
    )


def _insert_status_rows(books: MetadataStore, tables_df: DataFrame) -> DataFrame:
    return books.status_table.append(
        catalogs.new_status_rows(tables_df, _get_max_id(books.status()))
    ).read()


def _get_max_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0
