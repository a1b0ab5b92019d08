"""Driver-side operations on small files and folders, on any file system configured for Spark.

Used for markers, manifests and journal entries. Table data is read and written only by executors.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def encode_path_segment(name: str) -> str:
    """Percent-encode a database or table name to prevent path traversal, glob expansion and hidden file names."""
    if not name:
        raise ValueError("A database or table needs a name")
    encoded = quote(name, safe="$")
    return f"%{ord(encoded[0]):02X}{encoded[1:]}" if encoded[0] in "._" else encoded


class HadoopFiles:
    """File system operations using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"Cannot create {path}")

    def fresh_folder(self, prefix: str) -> str:
        """Return a unique folder path with a random suffix, and track it as owned by this instance."""
        folder = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own_folders.add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Recursively delete a folder returned by this instance's ``fresh_folder``. Other paths are ignored."""
        if folder in self._own_folders:
            self._own_folders.remove(folder)
            fs, hadoop_path = self._resolve(folder)
            fs.delete(hadoop_path, True)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries in a folder, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(folder))

    def bytes_in(self, folder: str) -> int:
        """Return the total size in bytes of the non-hidden files in a folder."""
        return sum(entry.getLen() for entry in self._entries(folder))

    def uri_of(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def read_record(self, path: str) -> dict[str, Any]:
        """Parse the first line of a file as a JSON object."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()).splitlines()[0])
        finally:
            stream.close()

    def write_records(self, path: str, records: Iterable[Mapping[str, Any]]) -> None:
        """Atomically write records to a JSON Lines file."""
        self.write_bytes(
            path, "".join(json.dumps(record) + "\n" for record in records).encode()
        )

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temp file and renaming it."""
        fs, hadoop_path = self._resolve(path)
        temp_path = self._path_type(hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Cannot create {path}")

    def claim(self, folder: str, record: Mapping[str, Any]) -> bool:
        """Atomically create ``folder`` with one record if it does not exist, and return whether this call created it.

        Uses a folder rename because, unlike a file rename, it never overwrites a non-empty destination.
        """
        parent = folder.rpartition("/")[0]
        file_name = f"{uuid.uuid4().hex}.json"
        staging_folder = self.fresh_folder(f"{parent}/.claim")
        self.write_records(f"{staging_folder}/{file_name}", [record])
        fs, hadoop_path = self._resolve(staging_folder)
        if self.exists(folder) or not fs.rename(hadoop_path, self._path_type(folder)):
            self.discard(staging_folder)
        return self.exists(f"{folder}/{file_name}")

    def _entries(self, folder: str) -> list[Any]:
        fs, pattern = self._resolve(f"{folder}/[!._]*")
        return list(fs.globStatus(pattern) or [])

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_type(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
