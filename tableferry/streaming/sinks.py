"""Idempotent sinks that handle replayed micro-batches without creating duplicates."""

from __future__ import annotations

import math
import secrets
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tableferry.functions.times import MICROS_PER_SECOND, period_number
from tableferry.sources.files import HadoopFiles
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable

# Compact a table into a single directory once it has this many.
FOLDERS_PER_REWRITE = 50

# Retain superseded versions for this many batches so that in-flight reads can finish.
VERSIONS_KEPT = 10

_REVISION, _HOUR = "_revision", "_hour"
_SECONDS_PER_HOUR = 3600
_EPOCH = date(1970, 1, 1)


def get_last_write_metadata(
    table: VersionedTable, name: str, default: int | None = None
) -> int | None:
    """Return the metadata value ``name`` from the table's latest write, or ``default`` if there is none."""
    latest = table.latest()
    return default if latest is None else latest.notes.get(name, default)


def overwrite_and_vacuum(
    table: VersionedTable, rows: DataFrame, **notes: int
) -> DataFrame:
    """Overwrite the table, expire old versions and return the new version as a DataFrame."""
    version = table.replace(rows, **notes)
    table.expire(keep=VERSIONS_KEPT)
    return version.read()


def needs_compaction(table: VersionedTable) -> bool:
    """Return whether enough batches have been appended to compact the table with ``overwrite_and_vacuum``."""
    return len(table.versions()) >= FOLDERS_PER_REWRITE


def around(hours: Iterable[int], seconds_before: int, seconds_after: int) -> set[int]:
    """Expand ``hours`` to every epoch hour within the given number of seconds before or after them."""
    offsets = range(
        -math.ceil(seconds_before / _SECONDS_PER_HOUR),
        math.ceil(seconds_after / _SECONDS_PER_HOUR) + 1,
    )
    return {hour + offset for hour in hours for offset in offsets}


def to_epoch_hour(micros: int) -> int:
    """Convert microseconds since the Unix epoch to whole hours since the epoch."""
    return micros // (_SECONDS_PER_HOUR * MICROS_PER_SECOND)


def note(table: VersionedTable, **notes: int) -> None:
    """Commit ``notes`` to a metadata-only table and expire old versions."""
    table.draft(StructType()).commit(**notes)
    table.expire(keep=VERSIONS_KEPT)


class AppendSink:
    """A sink that appends each batch exactly once and periodically compacts the table."""

    def __init__(self, table: VersionedTable, schema: str) -> None:
        self._table = table
        table.create(StructType.fromDDL(schema))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless a previous attempt has already committed it."""
        if get_last_write_metadata(self._table, "batch", -1) < batch_id:
            self._table.append(rows, batch=batch_id)
        if needs_compaction(self._table):
            overwrite_and_vacuum(self._table, self.read(), batch=batch_id)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._table.read()


class UpsertSink:
    """A merge-on-read sink that upserts by key; each batch writes only the upserted rows."""

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], schema: StructType | str
    ) -> None:
        self._table = table
        self._keys = list(keys)
        self._schema = schema

    def upsert(self, rows: DataFrame, **notes: int) -> None:
        """Upsert ``rows``, which must be unique by key, and store ``notes`` as metadata in the same commit."""
        revision = get_last_write_metadata(self._table, "revision", 0) + 1
        self._table.append(
            rows.withColumn(_REVISION, F.lit(revision)), revision=revision, **notes
        )
        if needs_compaction(self._table):
            overwrite_and_vacuum(
                self._table,
                self.read().withColumn(_REVISION, F.lit(revision)),
                revision=revision,
                **notes,
            )

    def start_with(self, rows: DataFrame) -> None:
        """Initialise the table with ``rows`` if it does not exist yet."""
        if not self._table.exists():
            self.upsert(rows)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not self._table.exists():
            return create_local_dataframe(self._table.spark, [], self._schema)
        revisions_df = self._table.read()
        row_struct = F.struct(
            *(name for name in revisions_df.columns if name != _REVISION)
        )
        return (
            revisions_df.groupBy(*self._keys)
            .agg(F.max_by(row_struct, _REVISION).alias("row"))
            .select("row.*")
        )


class DailyPartitionedArchive:
    """A date-partitioned archive for streams whose records can arrive arbitrarily late.

    With unbounded lateness, no watermark could evict rows from a state store. This archive replaces the state
    store: each batch reads only the hours it needs, regardless of how long the stream has been running.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time: str,
        day: str = "day",
    ) -> None:
        """Partition records by the date of the ``time`` column, in directories named ``<day>=<date>``."""
        self._spark = spark
        self._folder = folder
        self._files = HadoopFiles(spark)
        self._schema = StructType(
            [*schema, StructField(_HOUR, LongType()), StructField(day, DateType())]
        )
        self._time, self._day = time, day
        # Store the hour as an integer because Spark's data skipping works on numbers but not on TIMESTAMP_NTZ.
        self._hour = period_number(time, _SECONDS_PER_HOUR)

    def hours_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct epoch hours in ``rows``."""
        return {hour for (hour,) in rows.select(self._hour).distinct().collect()}

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        """Read the records for the given epoch hours (all by default), including the date partition column."""
        partition_dirs = self._files.names_in(self._folder)
        if hours is not None:
            epoch_days = {hour // 24 for hour in hours}
            partition_dirs = [
                name
                for name in partition_dirs
                if (date.fromisoformat(name.partition("=")[2]) - _EPOCH).days
                in epoch_days
            ]
        if not partition_dirs:
            return create_local_dataframe(self._spark, [], self._schema).drop(_HOUR)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        df = reader.parquet(*(f"{self._folder}/{name}" for name in partition_dirs))
        return (df if hours is None else df.filter(_build_hours_predicate(hours))).drop(
            _HOUR
        )

    def add_new(
        self, rows: DataFrame, dedup_keys: Sequence[str], hours: Collection[int]
    ) -> None:
        """Append the rows with no null-safe match on ``dedup_keys`` among the records archived for ``hours``.

        A retry after a partial write appends only the missing rows.
        """
        join_key = F.struct(*dedup_keys)
        existing_keys_df = self.read(hours).select(join_key.alias("_known"))
        self.append(
            rows.join(existing_keys_df, join_key == F.col("_known"), "left_anti")
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without deduplicating."""
        output_df = rows.withColumns(
            {_HOUR: self._hour, self._day: F.col(self._time).cast("date")}
        )
        # Rebalancing writes one file for a small partition and many for a large one. The random attempt ID
        # prevents this write from committing files left behind by an interrupted one.
        writer = output_df.hint("rebalance", self._day).write
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        writer.parquet(self._folder, mode="append", partitionBy=self._day)


def _build_hours_predicate(hours: Collection[int]) -> str:
    """Build a SQL predicate matching ``hours``, with one BETWEEN clause per contiguous range."""
    starts, ends = (
        sorted(hour for hour in hours if hour + step not in hours) for step in (-1, 1)
    )
    return " OR ".join(
        f"{_HOUR} BETWEEN {start} AND {end}"
        for start, end in zip(starts, ends, strict=True)
    )
