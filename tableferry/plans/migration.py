"""Migrate one database: prepare, then count, dump, upload and import every table, smallest first.

The stages can run as separate processes or together in ``migrate``. Each stage derives its work solely from the
persisted status, so any of them can be stopped and restarted.
"""

from __future__ import annotations

import dataclasses
import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tableferry.errors import (
    AlreadyPreparedError,
    NotPreparedError,
    ConcurrentJobError,
    TableOperationError,
)
from tableferry.functions.flags import no
from tableferry.operators.catalog import SELECTORS, TableSelector
from tableferry.operators.queues import (
    IMPORTS,
    QUEUES,
    UPLOADS,
    Queue,
    has_pending_tables,
    needs_dump,
)
from tableferry.operators.status import (
    FATAL_FAILURE_FLAGS,
    RECOVERABLE_FAILURE_FLAGS,
    requeue,
)
from tableferry.plans import transfer
from tableferry.plans.bookkeeping import MetadataStore
from tableferry.plans.journal import OperationSequence
from tableferry.plans.lanes import lanes
from tableferry.schemas import (
    BUCKET,
    DUMP,
    DUMP_COUNT,
    DUMP_DATA,
    END,
    FAIL,
    FLAGS,
    IMPORT,
    IMPORT_DATA,
    LOCAL,
    START,
    UPLOAD,
    UPLOAD_DATA,
)
from tableferry.sources.databases import Source, Target
from tableferry.sources.files import HadoopFiles, encode_path_segment
from tableferry.sources.formats import PARQUET_GZIP
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable
from tableferry.sources.views import View

logger = logging.getLogger(__name__)

# Counts are read-only, so several run concurrently even when the other stages use lower parallelism.
_MAX_CONCURRENT_COUNTS = 4


def get_metadata_folder(work_folder: str) -> str:
    """Return the folder that holds the status and log of all migrations sharing ``work_folder``."""
    return f"{work_folder}/bookkeeping"


class Table(NamedTuple):
    """A table to process. Tables sort by row count, then by name."""

    row_count: int
    name: str


@dataclass(frozen=True)
class _Step:
    """A type of table operation and the status flags it sets on start, completion and failure."""

    category: str
    label: str
    on_start: Mapping[str, str]
    on_end: Mapping[str, str]
    on_failure: Mapping[str, str]


_COUNT = _Step(DUMP_COUNT, "Count", {}, {}, FATAL_FAILURE_FLAGS)
_DUMP = _Step(
    DUMP_DATA,
    "Dump",
    {"dumping": "Y"},
    {"dumping": "N", "dumped": "Y", "compressed": "Y"},
    FATAL_FAILURE_FLAGS,
)
_UPLOAD = _Step(
    UPLOAD_DATA,
    "Upload",
    {"uploading": "Y"},
    {"uploading": "N", "uploaded": "Y"},
    RECOVERABLE_FAILURE_FLAGS,
)
_IMPORT = _Step(
    IMPORT_DATA,
    "Import",
    {"importing": "Y"},
    {"importing": "N", "imported": "Y"},
    RECOVERABLE_FAILURE_FLAGS,
)


@dataclass
class JobResult:
    """The tables that completed a job's final stage, and those that failed."""

    done: list[str] = field(default_factory=list)
    failed: dict[str, TableOperationError] = field(default_factory=dict)

    def attempt(self, operation: Callable[[Table], None], table: Table) -> bool:
        """Run an operation whose failure affects only its own table, and return whether it succeeded."""
        try:
            operation(table)
        except ConcurrentJobError:
            return False
        except TableOperationError as error:
            self.failed[table.name] = error
            return False
        self.done.append(table.name)
        return True


@dataclass
class Migration:
    """The migration of ``database`` from ``source`` to ``target``.

    Dumps are written to ``<work_folder>/dumps/<database>/<table>`` and uploaded to ``<bucket>/<database>/<table>``.
    The status and log are stored in ``<work_folder>/bookkeeping``. By default, each stage processes one table at a
    time using all executors. Increase ``lanes`` if there are many small tables and the target supports concurrent
    imports; a failed dump does not cancel dumps already in progress. A table whose row count changes between
    the count and the dump fails, unless ``live_source`` is set, in which case the dumped row count is used.

    Views are migrated as definitions if source and target share a SQL dialect, and materialized as tables otherwise.
    """

    spark: SparkSession
    database: str
    source: Source
    target: Target
    work_folder: str
    bucket: str
    selector: TableSelector = SELECTORS["full"]
    dump_format: str = PARQUET_GZIP
    lanes: int = 1
    live_source: bool = False

    def __post_init__(self) -> None:
        transfer.require_distinct_databases(self.source, self.target)
        self.books = MetadataStore(self.spark, get_metadata_folder(self.work_folder))
        self.dump_folder = (
            f"{self.work_folder}/dumps/{encode_path_segment(self.database)}"
        )
        self.bucket_folder = f"{self.bucket}/{encode_path_segment(self.database)}"

    def prepare(self) -> None:
        """Create the metadata store, the target database and the dump folder. Fails if that folder already exists."""
        files = HadoopFiles(self.spark)
        if files.exists(self.dump_folder):
            raise AlreadyPreparedError(
                f"{self.dump_folder} exists; resume that move or choose another work folder"
            )
        logger.info(
            "The source of %s has %d tables",
            self.database,
            len(self.source.table_names()),
        )
        self.target.create()
        self.books.create()
        files.make_folder(self.dump_folder)

    def count(self) -> list[Table]:
        """Register the selected tables and count the rows of those that still need a dump."""
        self.require_prepared()
        return self._count_all(self._register())

    def dump(self) -> JobResult:
        """Register, count and dump the selected tables.

        A failure is fatal: the table is flagged, no further dumps are started, and ``TableOperationError`` is raised.
        """
        self.require_prepared()
        return self._dump_all(self._register())

    def upload(self, poll_seconds: float | None = None) -> JobResult:
        """Copy the completed dumps to the bucket. If ``poll_seconds`` is set, poll until no tables are pending."""
        return self._stage_run(UPLOADS, UPLOAD, poll_seconds)

    def load(self, poll_seconds: float | None = None) -> JobResult:
        """Import the uploaded dumps into the target. If ``poll_seconds`` is set, poll until no tables are pending."""
        return self._stage_run(IMPORTS, IMPORT, poll_seconds)

    def migrate(self) -> JobResult:
        """Prepare, then run all stages concurrently. Each table advances as soon as it completes a stage."""
        self.prepare()
        return self._all_stages(anew=True)

    def resume(self) -> JobResult:
        """Resume an interrupted or partially failed migration, rerunning only the incomplete steps."""
        self.requeue()
        return self._all_stages()

    def migrate_selected(
        self, include: Iterable[str] = ("%",), exclude: Iterable[str] = ()
    ) -> JobResult:
        """Migrate one wave: the remaining tables whose names match any of ``include`` and none of ``exclude``.

        Patterns use SQL LIKE syntax. The first wave also prepares the migration.
        """
        wave = dataclasses.replace(
            self, selector=TableSelector(tuple(include), tuple(exclude))
        )
        return (
            wave._all_stages()
            if HadoopFiles(self.spark).exists(self.dump_folder)
            else wave.migrate()
        )

    def requeue(self) -> None:
        """Requeue this database's interrupted and failed tables. Must not be called while any of its jobs run."""
        self.require_prepared()
        status_df = requeue(self.status()).withColumn(
            "awaits_upload", UPLOADS.eligible()
        )
        for row in status_df.filter("requeued OR awaits_upload").collect():
            if row.requeued:
                flags = {flag: row[flag] for flag in FLAGS}
                self._record(
                    row.table_name,
                    "REQUEUE",
                    "NOTE",
                    f"{row.table_name} queued again",
                    **flags,
                )
            # The dump's manifest entry may have been consumed, or lost in the interruption. A duplicate is harmless.
            if row.dumped == "Y" and (
                dump := self.local_dumps(row.table_name).latest()
            ):
                self.books.announce(LOCAL, self.database, dump)

    def status(self) -> DataFrame:
        """Return this database's status rows."""
        return self.books.status(self.database)

    def log(self) -> DataFrame:
        """Return this database's log rows."""
        return self.books.log(self.database)

    def tables(self, condition: Column) -> list[Table]:
        """Return this database's tables whose status matches ``condition``, smallest first."""
        return sorted(
            Table(*row)
            for row in self.status()
            .filter(condition)
            .select("row_count", "table_name")
            .collect()
        )

    def local_dumps(self, table: str) -> VersionedTable:
        """Return the versioned store for a table's local dumps."""
        return VersionedTable(self.spark, self.dump_folder, table)

    def bucket_dumps(self, table: str) -> VersionedTable:
        """Return the versioned store for a table's uploaded dumps."""
        return VersionedTable(self.spark, self.bucket_folder, table)

    def require_prepared(self) -> None:
        """Raise ``NotPreparedError`` if anything that ``prepare`` creates is missing."""
        prerequisites = {
            "dump folder": HadoopFiles(self.spark).exists(self.dump_folder),
            "bookkeeping": self.books.exists(),
            "target database": self.target.exists(),
        }
        missing = [name for name, exists in prerequisites.items() if not exists]
        if missing:
            raise NotPreparedError(
                f"Prepare the move of {self.database} first; missing: {', '.join(missing)}"
            )

    def dump_table(self, table: Table) -> Table:
        """Dump one counted table, add it to the local manifest and return the table with its dumped row count."""
        expected_rows = None if self.live_source else table.row_count
        with self._operation(_DUMP, table.name) as metrics:
            if view := self._source_views.get(table.name):
                dump = transfer.dump_view(
                    view, self.local_dumps(table.name), table.row_count
                )
            else:
                source_df = self.source.read(table.name)
                dump = transfer.dump_table(
                    source_df,
                    self.local_dumps(table.name),
                    self.dump_format,
                    expected_rows,
                )
            metrics["row_count"] = dump.notes["rows"]
        self.books.announce(LOCAL, self.database, dump)
        return Table(dump.notes["rows"], table.name)

    def upload_table(
        self, table: Table, turns: OperationSequence | None = None
    ) -> None:
        """Copy one completed dump to the bucket and add it to the bucket manifest."""
        with self._operation(_UPLOAD, table.name, turns or self.turns(UPLOADS)):
            dump = transfer.get_latest_dump(self.local_dumps(table.name))
            self.books.announce(
                BUCKET,
                self.database,
                transfer.upload_dump(dump, self.bucket_dumps(table.name)),
            )

    def import_table(
        self, table: Table, turns: OperationSequence | None = None
    ) -> None:
        """Replace one target table with its uploaded dump, provided the dump's row count matches the status."""
        with self._operation(_IMPORT, table.name, turns or self.turns(IMPORTS)):
            transfer.load_dump(
                self.bucket_dumps(table.name), self.target, table.row_count
            )

    def turns(self, queue: Queue) -> OperationSequence:
        """Return a stage's operation sequence. Read it before listing a batch of tables and share it across them."""
        return self.books.journal.turns(self.database, queue.name)

    def work_off(self, queue: Queue, result: JobResult) -> None:
        """Process all tables that are ready for a stage, deferring to any other job already running that stage."""
        while True:
            turns = self.turns(queue)
            processed_before = len(result.done) + len(result.failed)
            ready_tables, has_blocked_views = self._ready(queue)
            operation = partial(
                self.upload_table if queue is UPLOADS else self.import_table,
                turns=turns,
            )
            with lanes(
                self.spark, self.lanes, partial(result.attempt, operation)
            ) as submit:
                for table in ready_tables:
                    submit(table)
            if not turns.overtaken and not (
                has_blocked_views
                and len(result.done) + len(result.failed) > processed_before
            ):
                return

    def uploaded_view(self, table: Table) -> View | None:
        """Return the view defined by a table's uploaded dump, or None if the dump holds rows or does not exist."""
        dump = self.bucket_dumps(table.name).latest()
        return dump and View.noted_in(dump.notes)

    @cached_property
    def _source_views(self) -> dict[str, View]:
        return self.source.views() if self.source.dialect == self.target.dialect else {}

    def _register(self) -> list[str]:
        """Add missing status rows for the selected tables and return the names of those that still need a dump."""
        table_names = self.source.table_names()
        tables_df = create_local_dataframe(
            self.spark, [(name,) for name in table_names], "table_name string"
        )
        selected_names = {
            row.table_name
            for row in tables_df.filter(self.selector.accepts()).collect()
        }
        needs_dump_by_table = dict(
            self.status().select("table_name", needs_dump()).collect()
        )
        unregistered_names = selected_names - needs_dump_by_table.keys()
        self.books.journal.register(self.database, sorted(unregistered_names))
        return [
            name
            for name in table_names
            if name in selected_names and needs_dump_by_table.get(name, True)
        ]

    def _count_all(self, table_names: list[str]) -> list[Table]:
        counted_tables: list[Table] = []

        def count_rows(name: str) -> None:
            with self._operation(_COUNT, name) as metrics:
                metrics["row_count"] = self.source.count(name)
            counted_tables.append(Table(metrics["row_count"], name))

        with lanes(
            self.spark, max(self.lanes, _MAX_CONCURRENT_COUNTS), count_rows
        ) as submit:
            for name in table_names:
                submit(name)
        return sorted(counted_tables)

    def _dump_all(
        self, table_names: list[str], then: Callable[[Table], None] | None = None
    ) -> JobResult:
        """Run the dump stage, calling ``then`` with each table as soon as its dump completes."""
        result = JobResult()

        def dump(table: Table) -> None:
            dumped_table = self.dump_table(table)
            result.done.append(table.name)
            if then:
                then(dumped_table)

        with self._run(DUMP, self.dump_folder, result), lanes(
            self.spark, self.lanes, dump
        ) as submit:
            for table in self._count_all(table_names):
                submit(table)
        return result

    def _stage_run(
        self, queue: Queue, category: str, poll_seconds: float | None
    ) -> JobResult:
        self.require_prepared()
        result = JobResult()
        with self._run(category, self.bucket_folder, result):
            self.work_off(queue, result)
            while poll_seconds is not None and has_pending_tables(
                self.status().filter(self.selector.accepts()), queue
            ):
                time.sleep(poll_seconds)
                self.work_off(queue, result)
        return result

    def _ready(self, queue: Queue) -> tuple[list[Table], bool]:
        """Return the tables ready for a stage, smallest first, and whether any views are blocked on dependencies."""
        state_columns = {
            "waits": queue.eligible() & self.selector.accepts(),
            "runs": queue.running(),
        }
        pending_df = (
            self.status()
            .filter(no(queue.done_flag, "error"))
            .withColumns(state_columns)
        )
        rows = pending_df.select("row_count", "table_name", *state_columns).collect()
        if running := [row.table_name for row in rows if row.runs]:
            logger.warning(
                "The %s of %s is under way; if its job has died, requeue it",
                queue.name,
                running[0],
            )
            return [], False
        eligible = sorted(
            Table(row.row_count, row.table_name) for row in rows if row.waits
        )
        views = (
            {table: self.uploaded_view(table) for table in eligible}
            if queue is IMPORTS
            else {}
        )
        pending_names = {row.table_name for row in rows}
        ready = [
            table
            for table in eligible
            if not views.get(table) or pending_names.isdisjoint(views[table].reads)
        ]
        return ready, len(ready) < len(eligible)

    def _all_stages(self, anew: bool = False) -> JobResult:
        """Run all stages for the remaining tables. Unless ``anew``, include those earlier runs dumped or uploaded."""
        self.require_prepared()
        table_names = self._register()
        result = JobResult()
        upload_result = JobResult(failed=result.failed)
        deferred_views = []
        upload_sequence, import_sequence = map(self.turns, QUEUES)
        dumped, uploaded = (
            [] if anew else self.tables(queue.eligible() & self.selector.accepts())
            for queue in QUEUES
        )
        try_import = partial(
            result.attempt, partial(self.import_table, turns=import_sequence)
        )

        def schedule_import(table: Table) -> None:
            (deferred_views.append if self.uploaded_view(table) else submit_import)(
                table
            )

        def upload(table: Table) -> None:
            if upload_result.attempt(
                partial(self.upload_table, turns=upload_sequence), table
            ):
                schedule_import(table)

        with self._run(IMPORT, self.bucket_folder, result):
            with lanes(self.spark, self.lanes, try_import) as submit_import, self._run(
                UPLOAD, self.bucket_folder, upload_result
            ):
                with lanes(self.spark, self.lanes, upload) as submit_upload:
                    for table in uploaded:
                        schedule_import(table)
                    for table in dumped:
                        submit_upload(table)
                    self._dump_all(table_names, then=submit_upload)
                if upload_sequence.overtaken:
                    self.work_off(UPLOADS, upload_result)
            if deferred_views or upload_sequence.overtaken or import_sequence.overtaken:
                self.work_off(IMPORTS, result)
        return result

    @contextmanager
    def _run(self, category: str, location: str, result: JobResult) -> Iterator[None]:
        """Log a database-level run. END reports the number of completed tables and is omitted if the run raises."""
        self._record(
            "",
            category,
            START,
            f"{category.capitalize()} run of {self.database} begun, using {location}",
        )
        yield
        self._record(
            "",
            category,
            END,
            f"{len(result.done)} tables done in this {category.lower()} run",
        )
        self.books.journal.close_page(self.database)

    @contextmanager
    def _operation(
        self, step: _Step, table: str, turns: OperationSequence | None = None
    ) -> Iterator[dict[str, int]]:
        """Log a table operation and update its status flags. The block may set ``row_count`` in the yielded dict."""
        prefix = f"{step.label} of {table}"
        self._record(
            table, step.category, START, f"{prefix} begun", turns, **step.on_start
        )
        metrics: dict[str, int] = {}
        try:
            yield metrics
        except Exception as error:
            # Log only the exception type, since its message may contain a connection URL.
            self._record(
                table,
                step.category,
                FAIL,
                f"{prefix} failed: {type(error).__name__}",
                **step.on_failure,
            )
            raise TableOperationError(table, step.category) from error
        row_count_suffix = f", rows - {metrics['row_count']}" if metrics else ""
        self._record(
            table,
            step.category,
            END,
            f"{prefix} done{row_count_suffix}",
            **step.on_end,
            **metrics,
        )

    def _record(
        self,
        table: str,
        category: str,
        action: str,
        message: str,
        turns: OperationSequence | None = None,
        **updates: str | int,
    ) -> None:
        write = (
            partial(self.books.journal.write_in_turn, turns)
            if turns
            else self.books.journal.write
        )
        write(self.database, table, category, action, message, **updates)
        logger.info("%s", message)
