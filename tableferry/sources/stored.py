"""Versioned tables with atomic overwrite and append, on any file system or object store.

Each write goes to a new numbered folder and becomes visible only once a commit marker, which also holds the schema,
is written next to its files. Files are never modified in place, so an interrupted job leaves the table intact, and a
table can be computed from its own previous version. Folders older than the latest full snapshot are no longer read.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.sources.files import HadoopFiles, encode_path_segment
from tableferry.sources.formats import PARQUET, get_file_format

_MARKER_FILE = "_table.json"
_WHOLE, _ADDED = "whole", "added"
_VERSION_NAME_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<kind>{_WHOLE}|{_ADDED})-[0-9a-f]+"
)


@dataclass(frozen=True)
class TableVersion:
    """One folder of data files, with commit metadata such as the row count in ``notes``."""

    table: VersionedTable
    folder: str
    schema: StructType
    file_format: str
    notes: Mapping[str, Any] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read the rows in this version's folder."""
        return get_file_format(self.file_format).read(
            self.table.spark, [self.folder], self.schema, self.table.name
        )

    def write(self, rows: DataFrame, rows_per_file: int = 0) -> TableVersion:
        """Write the data files without committing them."""
        get_file_format(self.file_format).write(
            rows, self.folder, self.table.name, rows_per_file
        )
        return self

    def commit(self, **notes: Any) -> TableVersion:
        """Write the commit marker, making this version visible to readers."""
        marker = {
            "format": self.file_format,
            "schema": self.schema.jsonValue(),
            "notes": notes,
        }
        self.table.files.write_records(f"{self.folder}/{_MARKER_FILE}", [marker])
        return dataclasses.replace(self, notes=notes)


class VersionedTable:
    """The table ``name`` under ``parent_dir``. Multiple jobs may append concurrently, but only one may overwrite."""

    def __init__(self, spark: SparkSession, parent_dir: str, name: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = f"{parent_dir}/{encode_path_segment(name)}"
        self.files = HadoopFiles(spark)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return next(self._finished_names(), None) is not None

    def latest(self) -> TableVersion | None:
        """Return the latest committed version, if any."""
        return next(map(self._open, self._finished_names()), None)

    def versions(self) -> list[TableVersion]:
        """Return the active versions, oldest first: the latest full snapshot and any later appends."""
        versions = [self._open(name) for name in self._finished_names()]
        if not versions:
            raise FileNotFoundError(f"No finished table in {self.folder}")
        return versions[::-1]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current contents with the given schema or the latest written one; later writes are not visible."""
        versions = self.versions()
        folders = [version.folder for version in versions]
        latest = versions[-1]
        return get_file_format(latest.file_format).read(
            self.spark, folders, schema or latest.schema, self.name
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._new_version(_ADDED, schema, PARQUET).commit()

    def replace(
        self, rows: DataFrame, file_format: str = PARQUET, **notes: Any
    ) -> TableVersion:
        """Atomically overwrite the table with ``rows``."""
        return self.draft(rows.schema, file_format).write(rows).commit(**notes)

    def append(self, rows: DataFrame, **notes: Any) -> TableVersion:
        """Append ``rows`` to a Parquet table."""
        return (
            self._new_version(_ADDED, rows.schema, PARQUET).write(rows).commit(**notes)
        )

    def draft(self, schema: StructType, file_format: str = PARQUET) -> TableVersion:
        """Return an uncommitted full snapshot for the caller to write, validate and commit."""
        return self._new_version(_WHOLE, schema, file_format)

    def expire(self, keep: int) -> None:
        """Delete versions this instance wrote before the last ``keep`` full snapshots; keep those of earlier runs."""
        for match in reversed(self._names()):
            if keep == 0:
                self.files.discard(f"{self.folder}/{match.string}")
            elif match["kind"] == _WHOLE and self._is_finished(match.string):
                keep -= 1

    def _new_version(
        self, kind: str, schema: StructType, file_format: str
    ) -> TableVersion:
        next_number = (
            max((int(match["number"]) for match in self._names()), default=0) + 1
        )
        return TableVersion(
            self,
            self.files.fresh_folder(f"{self.folder}/{next_number:08d}-{kind}"),
            schema,
            file_format,
        )

    def _names(self) -> list[re.Match[str]]:
        return [
            match
            for match in map(
                _VERSION_NAME_PATTERN.fullmatch, self.files.names_in(self.folder)
            )
            if match
        ]

    def _finished_names(self) -> Iterator[str]:
        for match in reversed(self._names()):
            if self._is_finished(match.string):
                yield match.string
                if match["kind"] == _WHOLE:
                    return

    def _is_finished(self, name: str) -> bool:
        return self.files.exists(f"{self.folder}/{name}/{_MARKER_FILE}")

    def _open(self, name: str) -> TableVersion:
        folder = f"{self.folder}/{name}"
        marker = self.files.read_record(f"{folder}/{_MARKER_FILE}")
        return TableVersion(
            self,
            folder,
            StructType.fromJson(marker["schema"]),
            marker["format"],
            marker["notes"],
        )
