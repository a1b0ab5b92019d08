"""Source and target database protocols and their file-based implementations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import MigrationError, UnreachableError, require_count
from tableferry.functions.columns import backticked
from tableferry.schemas import TARGET_CHARSET, TARGET_COLLATION
from tableferry.sources.files import HadoopFiles
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import TABLE_SUFFIX
from tableferry.sources.views import View


class Source(Protocol):
    """A database whose tables can be read."""

    @property
    def dialect(self) -> str:
        """The SQL dialect of this database's view definitions."""
        return "spark"

    def table_names(self) -> list[str]:
        """List all table and view names. Raises ``UnreachableError`` if the database is unavailable."""

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    def count(self, table: str) -> int:
        """Return the exact row count of a table."""
        return self.read(table).count()

    def views(self) -> dict[str, View]:
        """Return view definitions keyed by view name."""
        return {}


class Target(Source, Protocol):
    """A database whose tables can be read and replaced."""

    def exists(self) -> bool:
        """Return whether the database exists."""

    def create(self) -> None:
        """Create the database if it does not exist."""

    def replace(self, table: str, rows: DataFrame, expected_rows: int) -> None:
        """Create or replace a table only after validating the staged row count against ``expected_rows``."""

    def replace_view(self, name: str, view: View) -> None:
        """Create or replace a view. All referenced tables must already exist in this database."""


@dataclass(frozen=True)
class ParquetFolder(Source):
    """A source backed by ``<table>.parquet`` files or folders, optionally restricted to ``tables``."""

    spark: SparkSession
    folder: str
    tables: Sequence[str] | None = None

    def table_names(self) -> list[str]:
        files = HadoopFiles(self.spark)
        if not files.exists(self.folder):
            raise UnreachableError(f"There is no source folder {self.folder}")
        if self.tables is not None:
            return sorted(self.tables)
        return [
            name.removesuffix(TABLE_SUFFIX)
            for name in files.names_in(self.folder)
            if name.endswith(TABLE_SUFFIX)
        ]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}{TABLE_SUFFIX}")


@dataclass(frozen=True)
class CatalogDatabase(Source):
    """A source backed by a database in the Spark session catalog."""

    spark: SparkSession
    name: str

    def table_names(self) -> list[str]:
        if not self.spark.catalog.databaseExists(backticked(self.name)):
            raise UnreachableError(f"The catalog has no database {self.name}")
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.name)
            if not table.isTemporary
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(_qualified_name(self.name, table))

    def views(self) -> dict[str, View]:
        def get_view_sql(view_name: str) -> str:
            metadata_rows = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {_qualified_name(self.name, view_name)}"
            ).collect()
            return {row.col_name: row.data_type for row in metadata_rows}["View Text"]

        view_rows = (
            self.spark.sql(f"SHOW VIEWS IN {backticked(self.name)}")
            .filter("NOT isTemporary")
            .collect()
        )
        table_names = self.table_names() if view_rows else []
        return {
            row.viewName: View.of(get_view_sql(row.viewName), self.name, table_names)
            for row in view_rows
        }


@dataclass(frozen=True)
class StoredDatabase(Target):
    """A target backed by a folder of versioned tables. Views are stored as SQL and evaluated on read."""

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return HadoopFiles(self.spark).exists(self._marker)

    def create(self) -> None:
        if not self.exists():
            settings = {
                "charset_name": TARGET_CHARSET,
                "collation_name": TARGET_COLLATION,
            }
            HadoopFiles(self.spark).write_records(self._marker, [settings])

    def table_names(self) -> list[str]:
        names = map(unquote, HadoopFiles(self.spark).names_in(self.folder))
        return sorted(name for name in names if self.table(name).exists())

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named versioned table, which may not exist yet."""
        return VersionedTable(self.spark, self.folder, name)

    def read(self, table: str) -> DataFrame:
        view = self._view(table)
        if view is None:
            return self.table(table).read()
        input_dfs = {
            f"input{index}": self.read(name) for index, name in enumerate(view.reads)
        }
        ctes = (
            f"{_escape_braces(backticked(name))} AS (TABLE {{{key}}})"
            for name, key in zip(view.reads, input_dfs, strict=True)
        )
        query = f"WITH {', '.join(ctes)} SELECT * FROM ({_escape_braces(view.query)}\n)"
        return (
            self.spark.sql(query, **input_dfs)
            if input_dfs
            else self.spark.sql(view.query)
        )

    def views(self) -> dict[str, View]:
        return {name: view for name in self.table_names() if (view := self._view(name))}

    def replace(self, table: str, rows: DataFrame, expected_rows: int) -> None:
        staged_version = self.table(table).draft(rows.schema).write(rows)
        require_count(
            f"Rows loaded into {table}", staged_version.read().count(), expected_rows
        )
        staged_version.commit(rows=expected_rows)

    def replace_view(self, name: str, view: View) -> None:
        if missing_tables := [
            table for table in view.reads if not self.table(table).exists()
        ]:
            raise MigrationError(
                f"View {name} reads {', '.join(missing_tables)}, which the target lacks"
            )
        self.table(name).draft(StructType()).commit(view=asdict(view))

    def _view(self, name: str) -> View | None:
        return View.noted_in(self.table(name).versions()[-1].notes)

    @property
    def _marker(self) -> str:
        return f"{self.folder}/_database.json"


@dataclass(frozen=True)
class PublishedDatabase(StoredDatabase):
    """A ``StoredDatabase`` that exposes each table's latest version as a view in the catalog database ``name``."""

    name: str

    def create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {backticked(self.name)}")
        super().create()

    def replace(self, table: str, rows: DataFrame, expected_rows: int) -> None:
        super().replace(table, rows, expected_rows)
        view_name = _qualified_name(self.name, table)
        quoted_path = backticked(self.table(table).latest().folder)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.{quoted_path}"
        )

    def replace_view(self, name: str, view: View) -> None:
        super().replace_view(name, view)
        query = view.over(lambda table: _qualified_name(self.name, table))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_qualified_name(self.name, name)} AS {query}"
        )


def _qualified_name(database: str, table: str) -> str:
    return f"{backticked(database)}.{backticked(table)}"


def _escape_braces(sql: str) -> str:
    """Escape braces so ``spark.sql`` does not treat them as format placeholders."""
    return sql.replace("{", "{{").replace("}", "}}")
