"""Exceptions raised when a migration cannot start or fails."""

from __future__ import annotations


class MigrationError(RuntimeError):
    """Base class for errors raised directly by migration jobs."""


class NotPreparedError(MigrationError):
    """The dump folder, metadata store or target database is missing."""


class AlreadyPreparedError(MigrationError):
    """The dump folder exists, so a migration of this database has already been started."""


class UnreachableError(MigrationError):
    """The source or target cannot be reached."""


class ConcurrentJobError(MigrationError):
    """Another job started an upload or import after this job selected its work."""


class CountMismatchError(MigrationError):
    """The row or byte count of a copy does not match its source."""


class TableOperationError(MigrationError):
    """An operation on a single table failed; ``__cause__`` holds the underlying error."""

    def __init__(self, table: str, category: str) -> None:
        super().__init__(f"{category} of table {table} failed")
        self.table = table
        self.category = category


def require_count(description: str, actual: int, expected: int) -> None:
    """Raise ``CountMismatchError`` if ``actual`` differs from ``expected``."""
    if actual != expected:
        raise CountMismatchError(f"{description}: found {actual}, expected {expected}")
