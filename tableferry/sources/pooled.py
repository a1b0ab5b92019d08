"""A shared target that consolidates same-named tables from multiple databases."""

from __future__ import annotations

import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.columns import as_column
from tableferry.operators.skew import salted_join
from tableferry.schemas import TABLE_KEY
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable

DATABASE_COLUMN = "_database"

_INDEX_SCHEMA = "schema_name string, table_name string, load_id string, view string"


class TablePool:
    """Shared storage in which a load replaces its own tables without rewriting those of other databases.

    Each load is a separate versioned table. A small index maps each database and table to its current load or view
    query, and loads are committed by replacing that index. Only one job may update the index at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder
        self._index = VersionedTable(spark, folder, "index")

    def index(self) -> DataFrame:
        """Return the ``load_id`` or ``view`` for each database and table."""
        return (
            self._index.read()
            if self._index.exists()
            else create_local_dataframe(self.spark, [], _INDEX_SCHEMA)
        )

    def load(self, load_id: str) -> VersionedTable:
        """Return the table for one load. Later loads may have superseded some of its rows."""
        return VersionedTable(self.spark, f"{self._folder}/loads", load_id)

    def store(self, df: DataFrame) -> VersionedTable:
        """Write ``df``, which must include ``DATABASE_COLUMN``, as an unpublished load named after its load ID."""
        load = self.load(uuid.uuid4().hex)
        load.replace(df)
        return load

    def publish(self, entries_df: DataFrame) -> None:
        """Upsert ``entries_df`` into the index, keyed by database and table."""
        unchanged_df = self.index().join(entries_df, TABLE_KEY, "left_anti")
        self._index.replace(
            unchanged_df.unionByName(entries_df, allowMissingColumns=True).select(
                *unchanged_df.columns
            )
        )


class PooledTable:
    """The union of the tables called ``name`` across all databases in the pool at ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.pool = TablePool(spark, folder)
        self.name = name

    def read(
        self, database: str | None = None, if_absent: StructType = StructType()
    ) -> DataFrame:
        """Read the current rows of one database, or of all databases by default.

        If none has the table, return an empty DataFrame with the ``if_absent`` columns. Missing columns are filled
        with nulls. Columns whose types differ between databases are cast to string, with binary values hex-encoded;
        reading a single database always preserves its types.
        """
        database_filter = (
            F.lit(True) if database is None else F.col(DATABASE_COLUMN) == database
        )
        index_df = self.pool.index().withColumnRenamed("schema_name", DATABASE_COLUMN)
        index_df = index_df.filter(
            database_filter
            & (F.col("table_name") == self.name)
            & F.isnotnull("load_id")
        )
        load_dfs = []
        for load_id in sorted(
            row.load_id for row in index_df.select("load_id").distinct().collect()
        ):
            df = self.pool.load(load_id).read().filter(database_filter)
            databases_df = index_df.filter(F.col("load_id") == load_id).select(
                DATABASE_COLUMN
            )
            load_dfs.append(
                salted_join(
                    df,
                    databases_df,
                    [DATABASE_COLUMN],
                    list(map(as_column, df.columns)),
                    "left_semi",
                )
            )
        if not load_dfs:
            return create_local_dataframe(
                self.pool.spark,
                [],
                StructType(list(if_absent)).add(DATABASE_COLUMN, "string"),
            )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            _resolve_type_conflicts(load_dfs),
        )


def _resolve_type_conflicts(dfs: list[DataFrame]) -> list[DataFrame]:
    column_types = defaultdict(set)
    for name, dtype in (column for df in dfs for column in df.dtypes):
        column_types[name.lower()].add(dtype)

    def cast_conflicts_to_string(df: DataFrame) -> DataFrame:
        conflicts = [
            (name, as_column(name), dtype)
            for name, dtype in df.dtypes
            if len(column_types[name.lower()]) > 1
        ]
        return df.withColumns(
            {
                name: F.hex(col) if dtype == "binary" else col.cast("string")
                for name, col, dtype in conflicts
            }
        )

    return list(map(cast_conflicts_to_string, dfs))
