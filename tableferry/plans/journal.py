"""Append-only journal of job steps. Writing an entry costs one small file rather than a Spark job.

Each entry is both a log row and a status update, so an interruption can never leave a done flag without its END row.
An entry without a category registers its table.
"""

from __future__ import annotations

import secrets
import threading
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.errors import ConcurrentJobError
from tableferry.schemas import LOG_SCHEMA, STATUS_SCHEMA, STATUS_VALUE_COLUMNS
from tableferry.sources.files import HadoopFiles, encode_path_segment

ENTRY = StructType(
    [*LOG_SCHEMA, *(STATUS_SCHEMA[name] for name in STATUS_VALUE_COLUMNS)]
)

ENTRIES_PER_PAGE = 200

_TURNS = "turns"


@dataclass
class _OpenSegment:
    """A journal segment that is still open for appends, stored as a folder with one file per entry."""

    folder: str
    entries: list[dict[str, Any]] = field(default_factory=list)


@dataclass
class OperationSequence:
    """Optimistic concurrency counter: how many operations a job has seen start for one stage and database.

    Each START claims the next sequence number, and only one job can claim a given number. A successful claim
    therefore means that no other job has started an operation since this job last read the status.
    """

    folder: str
    taken: int
    overtaken: bool = False
    lock: threading.Lock = field(default_factory=threading.Lock)


class Journal:
    """Journal stored under ``<folder>/<database>/``. Safe for concurrent writes from threads and processes."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._files = HadoopFiles(spark)
        self._lock = threading.RLock()
        self._last_id = 0
        self._pages: dict[str, _OpenSegment] = {}

    def next_id(self) -> int:
        """Return an increasing, time-based ID with random trailing digits to avoid collisions between processes."""
        with self._lock:
            self._last_id = max(
                self._last_id + 1,
                time.time_ns() // 1000 * 1000 + secrets.randbelow(1000),
            )
            return self._last_id

    def register(self, database: str, tables: Sequence[str]) -> None:
        """Atomically add a status row for each of ``tables``. None of them may be registered already."""
        entries = [
            {"id": self.next_id(), "schema_name": database, "table_name": table}
            for table in tables
        ]
        if entries:
            self._files.write_records(
                f"{self._new_page(database).folder}.json", entries
            )

    def write(
        self,
        database: str,
        table: str,
        category: str,
        action: str,
        message: str,
        **updates: str | int,
    ) -> None:
        """Log one step and update the given status columns of its table."""
        entry = self._entry(database, table, category, action, message) | updates
        with self._lock:
            segment = self._pages.setdefault(database, self._new_page(database))
            segment.entries.append(entry)
            is_full = len(segment.entries) >= ENTRIES_PER_PAGE
        self._files.write_records(f"{segment.folder}/{entry['id']}.json", [entry])
        if is_full:
            self.close_page(database)

    def turns(self, database: str, stage: str) -> OperationSequence:
        """Return a stage's operation sequence. Call this before reading the status the next operation relies on."""
        folder = f"{self._folder}/{encode_path_segment(database)}/{_TURNS}/{stage}"
        return OperationSequence(folder, len(self._files.names_in(folder)))

    def write_in_turn(
        self, turns: OperationSequence, *fields: str, **updates: str | int
    ) -> None:
        """Like ``write``, but also claim the next sequence number.

        Raises ``ConcurrentJobError`` and writes nothing if another job has already claimed it.
        """
        with turns.lock:
            if turns.overtaken or not self._files.claim(
                f"{turns.folder}/{turns.taken}", self._entry(*fields) | updates
            ):
                turns.overtaken = True
                raise ConcurrentJobError(
                    "Another job is at work on the same stage of this database"
                )
            turns.taken += 1

    def close_page(self, database: str) -> None:
        """Compact the open segment into one file, which readers then use instead of its per-entry files."""
        with self._lock:
            segment = self._pages.pop(database, None)
        if segment:
            self._files.write_records(f"{segment.folder}.json", segment.entries)

    def read(self, database: str | None = None) -> DataFrame | None:
        """Return the entries of one database or of all databases, or None if there are no entries."""
        paths = []
        for name in (
            [encode_path_segment(database)]
            if database
            else self._files.names_in(self._folder)
        ):
            segments = set(self._files.names_in(f"{self._folder}/{name}"))
            paths += [
                f"{self._folder}/{name}/{seg}"
                for seg in sorted(segments)
                if f"{seg}.json" not in segments
            ]
        reader = self._spark.read.schema(ENTRY).options(
            mode="FAILFAST", recursiveFileLookup=True
        )
        return reader.json(paths) if paths else None

    def _entry(self, *fields: str) -> dict[str, Any]:
        with self._lock:
            id_and_timestamp = self.next_id(), datetime.now(UTC).replace(
                tzinfo=None
            ).isoformat(timespec="microseconds")
        return dict(zip(LOG_SCHEMA.names, (*id_and_timestamp, *fields), strict=True))

    def _new_page(self, database: str) -> _OpenSegment:
        return _OpenSegment(
            f"{self._folder}/{encode_path_segment(database)}/{self.next_id()}"
        )
