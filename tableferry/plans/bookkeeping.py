"""The status table and operation log that all jobs use to coordinate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.catalog import with_initial_status
from tableferry.operators.status import apply_updates
from tableferry.plans.journal import Journal
from tableferry.schemas import LOG_SCHEMA, MANIFEST_SCHEMA, STATUS_SCHEMA
from tableferry.sources.files import HadoopFiles, encode_path_segment
from tableferry.sources.stored import VersionedTable, TableVersion


class MetadataStore:
    """Status, log, manifests and quarantine tables for any number of databases, stored in one folder.

    Bulk changes are written to the tables, and incremental updates from running jobs to the journal. ``status``
    and ``log`` merge the two on read, so they are always up to date.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.status_table = VersionedTable(spark, folder, "migration_status")
        self.log_table = VersionedTable(spark, folder, "migration_log")
        self.journal = Journal(spark, f"{folder}/journal")
        self._files = HadoopFiles(spark)

    def exists(self) -> bool:
        """Return whether both the status and log tables exist."""
        return self.status_table.exists() and self.log_table.exists()

    def create(
        self, status: DataFrame | None = None, log: DataFrame | None = None
    ) -> MetadataStore:
        """Create any missing tables, either empty or seeded with records of in-progress migrations."""
        for table, schema, seed_df in (
            (self.status_table, STATUS_SCHEMA, status),
            (self.log_table, LOG_SCHEMA, log),
        ):
            if seed_df is None:
                table.create(schema)
            elif not table.exists():
                table.replace(seed_df.to(schema))
        return self

    def status(self, database: str | None = None) -> DataFrame:
        """Return the current status rows, optionally filtered to one database."""
        status = _filter_by_database(self.status_table.read(STATUS_SCHEMA), database)
        entries = self.journal.read(database)
        if entries is None:
            return status
        unapplied_entries = entries.filter(
            F.col("id") > self.status_table.versions()[0].notes.get("journal_id", 0)
        )
        new_tables = with_initial_status(unapplied_entries.filter(F.isnull("category")))
        return apply_updates(
            status.unionByName(new_tables),
            unapplied_entries.withColumnRenamed("id", "seq"),
        )

    def log(self, database: str | None = None) -> DataFrame:
        """Return the log rows, optionally filtered to one database."""
        log = _filter_by_database(self.log_table.read(LOG_SCHEMA), database)
        entries = self.journal.read(database)
        return (
            log
            if entries is None
            else log.unionByName(
                entries.filter(F.isnotnull("category")).select(*LOG_SCHEMA.names)
            )
        )

    def rewrite_status(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the status table with ``transform(status)`` and read it back. Only call while no job is running.

        Columns added by ``transform`` are kept in the files as an audit record, but are not returned by ``status``.
        """
        journal_id = self.journal.next_id()
        return self.status_table.replace(
            transform(self.status()), journal_id=journal_id
        ).read()

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Append rejected rows to the named quarantine table and read them back."""
        return self._quarantine_table(name).append(rejected_df).read()

    def quarantined(self, name: str) -> DataFrame:
        """Return all distinct rows in the named quarantine table."""
        return self._quarantine_table(name).read().distinct()

    def announce(self, store: str, database: str, dump: TableVersion) -> None:
        """Add a finished dump to the manifest of the dump folder or the bucket."""
        values = (
            database,
            dump.table.name,
            dump.folder,
            dump.notes["rows"],
            dump.notes["bytes"],
        )
        path = f"{self._manifest_folder(store, database)}/{self.journal.next_id()}.json"
        self._files.write_records(
            path, [dict(zip(MANIFEST_SCHEMA.names, values, strict=True))]
        )

    def manifest(self, store: str, database: str, streaming: bool = False) -> DataFrame:
        """Read the manifest as a batch or streaming DataFrame. A dump may have duplicate entries."""
        folder = self._manifest_folder(store, database)
        self._files.make_folder(folder)
        return (
            (self.spark.readStream if streaming else self.spark.read)
            .schema(MANIFEST_SCHEMA)
            .json(folder)
        )

    def _manifest_folder(self, store: str, database: str) -> str:
        return f"{self.folder}/manifest/{store}/{encode_path_segment(database)}"

    def _quarantine_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/quarantine", name)


def _filter_by_database(df: DataFrame, database: str | None) -> DataFrame:
    return df if database is None else df.filter(F.col("schema_name") == database)
