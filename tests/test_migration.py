"""Test migration job ordering, concurrency, preconditions, failures and restarts. All failures are simulated."""

import dataclasses
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.errors import (
    AlreadyPreparedError,
    CountMismatchError,
    NotPreparedError,
    TableOperationError,
    UnreachableError,
)
from tableferry.operators import log_audit, pairing, timing
from tableferry.operators.catalog import TableSelector
from tableferry.plans import journal
from tableferry.plans.lanes import lanes
from tableferry.plans.migration import Migration
from tableferry.plans.transfer import get_latest_dump
from tableferry.queries import moves
from tableferry.schemas import LOCAL
from tableferry.sources.databases import (
    CatalogDatabase,
    ParquetFolder,
    PublishedDatabase,
    StoredDatabase,
)
from tableferry.sources.files import HadoopFiles
from tableferry.sources.formats import SQL_GZIP
from tableferry.sources.views import View
from tableferry.streaming.delivery import deliver_dumps
from tests.support import assert_identical, assert_matches_sql, collect_status_flags

TABLE_ROW_COUNTS = {"large": 30, "empty": 0, "small": 2}
COMPLETED_FLAGS = "NYNYNYNYN"


@dataclasses.dataclass(frozen=True)
class CallbackSource(ParquetFolder):
    """Parquet source that calls ``on_dump`` with the table name before each table is dumped."""

    on_dump: object = None

    def count(self, table):
        return super().read(table).count()

    def read(self, table):
        self.on_dump(table)
        return super().read(table)


@pytest.fixture
def migration(spark, tmp_path):
    (tmp_path / "source").mkdir()
    for name, row_count in TABLE_ROW_COUNTS.items():
        write_source(tmp_path / "source", name, row_count)
    source = ParquetFolder(spark, str(tmp_path / "source"))
    target = StoredDatabase(spark, str(tmp_path / "target"))
    return Migration(
        spark, "db", source, target, str(tmp_path / "work"), str(tmp_path / "bucket")
    )


def write_source(source_dir, name, row_count):
    pq.write_table(
        pa.table({"id": pa.array(range(row_count), pa.int64())}),
        Path(source_dir, f"{name}.parquet"),
    )


def with_dump_callback(migration, on_dump):
    source = CallbackSource(migration.spark, migration.source.folder, on_dump=on_dump)
    return dataclasses.replace(migration, source=source)


def get_logged_tables(migration, category, action):
    rows = (
        migration.log()
        .filter(f"category = '{category}' AND action = '{action}'")
        .collect()
    )
    return [row.table_name for row in sorted(rows)]


def assert_complete(migration):
    assert collect_status_flags(migration.status()) == dict.fromkeys(
        TABLE_ROW_COUNTS, COMPLETED_FLAGS
    )
    for name in TABLE_ROW_COUNTS:
        assert_identical(migration.target.read(name), migration.source.read(name))


def test_upload_is_idempotent(spark, sample_dir):
    result_df = (
        moves.upload_dumps(spark, sample_dir)
        .filter("stored_bytes > 0")
        .drop("stored_bytes")
    )
    sql = f"""SELECT table_name, 'NYNYNYNNN' AS state, 2::BIGINT AS upload_log_rows, row_count AS manifest_rows,
                     {moves.CONTENT_TOTALS_SQL} FROM {moves.profile_tables_sql(moves.APP_TABLES)}"""
    assert_matches_sql(result_df, sample_dir, sql)


def test_migrates_smallest_tables_first_and_writes_consistent_metadata(
    migration, monkeypatch
):
    monkeypatch.setattr(journal, "ENTRIES_PER_PAGE", 7)
    outcome = dataclasses.replace(migration, dump_format=SQL_GZIP).migrate()

    assert_complete(migration)
    assert (
        outcome.done
        == get_logged_tables(migration, "DUMP_DATA", "START")
        == ["empty", "small", "large"]
    )
    log_df = migration.log()
    status_df = migration.status()
    assert log_df.count() == 3 * 8 + 6
    assert (
        log_audit.find_log_problems(log_df, status_df).isEmpty()
        and log_audit.count_mismatches(log_df, status_df).isEmpty()
    )
    assert (
        log_audit.count_mismatches(
            log_df, status_df.withColumn("row_count", status_df.row_count + 1)
        ).count()
        == 3
    )
    assert sorted(
        row.category for row in pairing.database_summary(log_df).collect()
    ) == ["DUMP", "IMPORT", "UPLOAD"]
    assert get_logged_tables(migration, "IMPORT_DATA", "START") == [
        "empty",
        "small",
        "large",
    ]
    assert timing.overlapping_operations(
        pairing.operations(log_df), "IMPORT_DATA"
    ).isEmpty()
    assert (
        log_df.filter("category = 'DUMP' AND action = 'END'")
        .first()
        .message.startswith("3 tables")
    )


def test_small_tables_are_imported_while_large_table_is_being_dumped(migration):
    def wait_for_imports(table):
        if table == "large":
            assert collect_status_flags(migration.status())["large"] == "YNNNNNNNN"
            assert any(
                collect_status_flags(migration.status())["small"] == COMPLETED_FLAGS
                for _ in range(200)
            )

    with_dump_callback(migration, wait_for_imports).migrate()
    assert_complete(migration)


def test_independent_stages_coordinate_through_status_table(migration):
    migration.prepare()
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(job, dataclasses.replace(migration), 0.2)
            for job in (Migration.load, Migration.upload)
        ]
        migration.dump()
    assert [sorted(future.result().done) for future in futures] == [
        sorted(TABLE_ROW_COUNTS)
    ] * 2
    assert_complete(migration)


def test_unmet_preconditions_raise_errors(migration):
    for job in (migration.dump, migration.upload, migration.load, migration.resume):
        with pytest.raises(NotPreparedError):
            job()
    with pytest.raises(UnreachableError):
        dataclasses.replace(
            migration,
            source=ParquetFolder(migration.spark, f"{migration.bucket}/nowhere"),
        ).prepare()
    migration.prepare()
    with pytest.raises(AlreadyPreparedError):
        migration.prepare()


def test_failed_dump_is_fatal_and_can_be_resumed(migration):
    def fail_on_small_table(table):
        if table == "small":
            raise OSError("password=made-up")

    with pytest.raises(TableOperationError, match="small"):
        with_dump_callback(migration, fail_on_small_table).migrate()

    assert collect_status_flags(migration.status()) == {
        "empty": COMPLETED_FLAGS,
        "small": "YNNNNNNNY",
        "large": "NNNNNNNNN",
    }
    assert get_logged_tables(migration, "DUMP", "END") == []
    assert migration.log().filter("message LIKE '%password%'").isEmpty()
    assert migration.upload(poll_seconds=0.1).done == []

    assert migration.resume().done == ["small", "large"]
    assert_complete(migration)


@pytest.mark.parametrize("damage", ["unreadable", "short", "missing"])
def test_failed_import_preserves_existing_table_and_does_not_block_others(
    migration, damage
):
    migration.prepare()
    migration.target.replace("small", migration.spark.range(7), 7)
    migration.dump()
    migration.upload()
    dump_dir = Path(get_latest_dump(migration.bucket_dumps("small")).folder)
    if damage == "unreadable":
        next(dump_dir.glob("part-*")).write_bytes(b"not a dump")
    else:
        next(dump_dir.glob("part-*" if damage == "short" else "_table.json")).unlink()

    outcome = migration.load()

    assert (outcome.done, list(outcome.failed)) == (["empty", "large"], ["small"])
    assert collect_status_flags(migration.status())["small"] == "NYNYNYNNY"
    assert get_logged_tables(migration, "IMPORT_DATA", "END") == ["empty", "large"]
    assert migration.target.read("small").count() == 7
    assert migration.resume().done == ["small"]
    assert_complete(migration)


def test_row_count_change_during_dump_requires_live_source(migration):
    def add_source_rows(table):
        write_source(
            migration.source.folder,
            "small",
            3 + len(get_logged_tables(migration, "DUMP_DATA", "START")),
        )

    job = dataclasses.replace(
        with_dump_callback(migration, add_source_rows),
        selector=TableSelector(include=("sma_l",)),
    )
    with pytest.raises(TableOperationError) as exc_info:
        job.migrate()
    assert isinstance(exc_info.value.__cause__, CountMismatchError)

    assert dataclasses.replace(job, live_source=True).resume().done == ["small"]
    assert (
        migration.status().first().row_count
        == migration.target.read("small").count()
        == 5
    )


def test_databases_share_metadata_store(spark, migration, tmp_path):
    spark.sql("CREATE DATABASE other")
    spark.range(4).write.saveAsTable("other.small")
    spark.sql("CREATE VIEW other.odd AS SELECT * FROM other.small WHERE id IN (1, 3)")
    source = CatalogDatabase(spark, "other")
    target = PublishedDatabase(spark, str(tmp_path / "other"), "moved")
    other_migration = dataclasses.replace(
        migration, database="other", source=source, target=target, lanes=4
    )
    with ThreadPoolExecutor() as pool:
        list(pool.map(Migration.migrate, (migration, other_migration)))

    assert_complete(migration)
    assert {
        row.table_name: row.row_count for row in other_migration.status().collect()
    } == {"small": 4, "odd": 2}
    assert_identical(spark.table("moved.odd"), spark.table("other.odd"))
    assert (
        migration.books.status()
        .filter("imported = 'Y'")
        .select("id")
        .distinct()
        .count()
        == 5
    )


def test_delivery_resumes_after_interruption_and_skips_failed_table(migration):
    migration.prepare()
    migration.dump()
    migration.books.announce(
        LOCAL, "db", get_latest_dump(migration.local_dumps("empty"))
    )
    next(
        Path(get_latest_dump(migration.local_dumps("large")).folder).glob("part-*")
    ).unlink()
    interrupted = threading.Event()

    class InterruptedMigration(Migration):
        def import_table(self, table, turns=None):
            if table.name == "small":
                self.books.journal.write(
                    "db", "small", "IMPORT_DATA", "START", "stopped here", importing="Y"
                )
                interrupted.set()
                raise OSError("stop")
            super().import_table(table, turns)

    with pytest.raises(Exception, match="stop"):
        deliver_dumps(
            InterruptedMigration(
                *(
                    getattr(migration, field.name)
                    for field in dataclasses.fields(migration)
                )
            )
        )
    assert interrupted.is_set()

    outcome = deliver_dumps(migration)

    assert (outcome.done, list(outcome.failed)) == (["small"], ["large"])
    assert collect_status_flags(migration.status()) == {
        "empty": COMPLETED_FLAGS,
        "small": COMPLETED_FLAGS,
        "large": "NYNYNNNNY",
    }
    assert (
        get_logged_tables(migration, "UPLOAD_DATA", "END")
        == get_logged_tables(migration, "IMPORT_DATA", "END")
        == ["empty", "small"]
    )
    assert deliver_dumps(migration).done == []


def test_concurrent_importers_import_each_table_once_without_overlap(
    migration, monkeypatch
):
    migration.prepare()
    migration.dump()
    migration.upload()
    barrier = threading.Barrier(2)
    original_ready = Migration._ready
    initial_polls = iter(range(2))

    def synchronized_ready(job, queue):
        ready_tables = original_ready(job, queue)
        if next(initial_polls, None) is not None:
            barrier.wait(60)
        return ready_tables

    monkeypatch.setattr(Migration, "_ready", synchronized_ready)
    with ThreadPoolExecutor() as pool:
        outcomes = list(
            pool.map(Migration.load, [migration, dataclasses.replace(migration)])
        )

    assert sorted(name for outcome in outcomes for name in outcome.done) == sorted(
        TABLE_ROW_COUNTS
    )
    assert get_logged_tables(migration, "IMPORT_DATA", "START") == [
        "empty",
        "small",
        "large",
    ]
    assert timing.overlapping_operations(
        pairing.operations(migration.log()), "IMPORT_DATA"
    ).isEmpty()
    assert_complete(migration)


def test_import_does_not_start_while_another_is_flagged_as_running(migration):
    migration.prepare()
    migration.dump()
    migration.upload()
    migration.books.journal.write(
        "db", "large", "IMPORT_DATA", "START", "long " * 1000, importing="Y"
    )
    assert migration.load().done == []
    assert (
        migration.log().filter("category = 'IMPORT_DATA'").first().message
        == "long " * 1000
    )


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        acquired = list(
            pool.map(
                lambda n: HadoopFiles(spark).claim(f"{tmp_path}/{n // 8}", {"n": n}),
                range(40),
            )
        )
    assert [sum(acquired[start : start + 8]) for start in range(0, 40, 8)] == [1] * 5
    assert all(
        acquired[row.n]
        for row in spark.read.json(
            str(tmp_path), "n int", recursiveFileLookup=True
        ).collect()
    )


def test_worker_processes_smallest_queued_item_first(spark):
    started = threading.Event()
    all_queued = threading.Event()
    processed = []

    def process_item(size):
        processed.append(size)
        started.set()
        all_queued.wait(60)

    with lanes(spark, 1, process_item) as submit:
        submit(100)
        started.wait(60)
        for size in (500, 5, 25):
            submit(size)
        all_queued.set()
    assert processed == [100, 5, 25, 500]


@pytest.mark.parametrize("way", ["together", "stage by stage", "as a stream"])
def test_views_migrate_in_dependency_order_and_reflect_target_changes(
    spark, migration, way
):
    database = f"views_{len(way)}"
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(10).write.saveAsTable(f"{database}.numbers")
    spark.sql(
        f"CREATE VIEW {database}.even AS SELECT id, '{{x}}' AS mark FROM {database}.numbers WHERE id % 2 = 0"
    )
    spark.sql(
        f"CREATE VIEW {database}.counted AS SELECT count(*) AS numbers, max(mark) AS counted FROM `{database}`.EVEN"
    )
    job = dataclasses.replace(migration, source=CatalogDatabase(spark, database))
    if way == "together":
        outcome = job.migrate()
    else:
        job.prepare()
        job.dump()
        outcome = (
            deliver_dumps(job) if way == "as a stream" else job.upload() and job.load()
        )

    assert outcome.done == ["numbers", "even", "counted"]
    assert dict(job.status().select("table_name", "row_count").collect()) == {
        "numbers": 10,
        "even": 5,
        "counted": 1,
    }
    reopened_db = StoredDatabase(spark.newSession(), job.target.folder)
    reopened_db.replace("numbers", reopened_db.spark.range(3), 3)
    assert sorted(reopened_db.views()) == ["counted", "even"] and reopened_db.read(
        "counted"
    ).collect() == [(2, "{x}")]


def test_view_dependencies_include_only_table_references():
    sql = """SELECT a, b, 'FROM db.d' FROM (db.a JOIN "b""x" ON db.a.d = 1), (SELECT 1, d FROM DB . `C`) s -- JOIN d
              WHERE a IN (d, b) ORDER BY a, d"""
    view = View.of(sql, "db", ["a", 'b"x', "c", "d"])
    assert view.reads == ("a", 'b"x', "c")
    assert view.over("<{}>".format).startswith(
        """SELECT a, b, 'FROM db.d' FROM (<a> JOIN <b"x> ON a.d = 1), (SELECT 1, d FROM <c>) s -- JOIN d"""
    )


def test_delivery_with_concurrent_workers_imports_all_tables(migration):
    migration.prepare()
    migration.dump()
    assert sorted(
        deliver_dumps(dataclasses.replace(migration, lanes=3)).done
    ) == sorted(TABLE_ROW_COUNTS)
