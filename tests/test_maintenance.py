"""Test the side effects and idempotency of the metadata maintenance jobs."""

import pytest

from tableferry.plans import maintenance
from tableferry.plans.bookkeeping import MetadataStore
from tableferry.plans.catch_up import catch_up
from tableferry.plans.reporting import publish_reports
from tableferry.queries import durations, progress
from tableferry.schemas import COMMAND_EXITS_SCHEMA, STATUS_UPDATES_SCHEMA
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import read_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_identical,
    assert_matches_sql,
    create_log_df,
    collect_sorted_rows,
    collect_status_flags,
    create_status_df,
)

STATUS_FLAGS = {"a": "NYNYNYYNN", "b": "NNNNNNNNN"}


@pytest.fixture
def books(spark, tmp_path):
    status_df = create_status_df(
        spark, [(name, flags, 5) for name, flags in STATUS_FLAGS.items()]
    )
    return MetadataStore(spark, str(tmp_path)).create(
        status_df, create_log_df(spark, [(0, "", "DUMP", "START")])
    )


@pytest.fixture
def catalog(spark):
    tables = [("db", "a"), ("db", "c"), ("new", "a"), ("new", "b")]
    return create_local_dataframe(
        spark, tables, "table_schema string, table_name string"
    )


def test_prepare_databases_preserves_existing_state(
    spark, books, awkward_dir, tmp_path
):
    catalog_df, dump_files_df, existing_df = read_tables(
        spark, awkward_dir, "source_catalog", "dump_files", "target_databases"
    )
    targets = VersionedTable(spark, str(tmp_path), "targets")
    targets.replace(existing_df)
    for expected_created in (["fresh"], []):
        outcomes_df = maintenance.prepare_databases(
            books, catalog_df, targets, dump_files_df
        )
        assert [
            row.schema_name
            for row in outcomes_df.filter("outcome = 'created'").collect()
        ] == expected_created
    assert set(collect_sorted_rows(targets.read())) - set(
        collect_sorted_rows(existing_df)
    ) == {("fresh", "utf8", "utf8_general_ci")}
    assert targets.read().count() == existing_df.count() + 1
    assert (collect_status_flags(books.status()), books.log().count()) == (
        STATUS_FLAGS,
        1,
    )


def test_register_databases_rejects_database_with_duplicate_key(books, catalog):
    inserted_df = maintenance.register_databases(books, catalog)
    assert collect_sorted_rows(
        inserted_df.select("id", "schema_name", "table_name")
    ) == [(3, "new", "a"), (4, "new", "b")]
    assert collect_sorted_rows(books.quarantined(maintenance.DUPLICATE_KEYS)) == [
        ("db", "a")
    ]
    assert maintenance.register_databases(books, catalog).isEmpty()


def test_missing_tables_are_registered_once(books, catalog):
    assert maintenance.register_missing(books, catalog).count() == 3
    assert maintenance.register_missing(books, catalog).isEmpty()
    assert collect_status_flags(books.status("db")) == {
        **STATUS_FLAGS,
        "c": "NNNNNNNNN",
    }


def test_invalid_updates_are_quarantined(spark, books):
    flag_updates = [
        (2, "b", "N"),
        (1, "b", "Y"),
        (3, "b", "y"),
        (3, "b", "y"),
        (4, "gone", "Y"),
        (5, "a", "Y"),
    ]
    updates_df = create_local_dataframe(
        spark,
        [(seq, "db", name, flag, *[""] * 8, None) for seq, name, flag in flag_updates],
        STATUS_UPDATES_SCHEMA,
    )
    for _ in range(2):
        maintenance.merge_updates(books, updates_df)
        assert collect_status_flags(books.status()) == {
            **STATUS_FLAGS,
            "a": "YYNYNYYNN",
        }
    reasons_df = books.quarantined(maintenance.UNUSABLE_UPDATES).select("seq", "reason")
    assert collect_sorted_rows(reasons_df) == [
        (3, "invalid_flag"),
        (4, "unknown_table"),
    ]


def test_requeue_overrides_only_earlier_journal_entries(books):
    books.journal.write("db", "b", "DUMP_DATA", "START", "begun", dumping="Y")
    assert collect_sorted_rows(
        maintenance.requeue_all(books).select("table_name", "resume_at")
    ) == [("a", "import"), ("b", "dump")]
    assert maintenance.requeue_all(books).isEmpty()
    books.journal.write("db", "b", "DUMP_DATA", "START", "begun again", dumping="Y")
    assert collect_status_flags(books.status()) == {"a": "NYNYNYNNN", "b": "YNNNNNNNN"}


def test_log_failures_deduplicates_by_exit_id(spark, books):
    def append_failures(*exit_ids):
        exits = [(n, BASE_TIMESTAMP, "db", "a", "dump", 1, "lost") for n in exit_ids]
        exits += [
            (90, BASE_TIMESTAMP, "gone", "a", "dump", 1, None),
            (91, BASE_TIMESTAMP, "db", "a", "dump", None, "x" * 1001),
        ]
        appended_df = maintenance.log_failures(
            books, create_local_dataframe(spark, exits, COMMAND_EXITS_SCHEMA)
        )
        return sorted(row.id for row in appended_df.collect())

    assert [
        append_failures(5, 5, 7),
        append_failures(5, 7),
        append_failures(5, 6, 7),
    ] == [[2, 3], [], [4]]
    assert books.log().count() == 4
    reasons_df = books.quarantined(maintenance.REJECTED_RECORDS).select(
        "source_id", "reason"
    )
    assert collect_sorted_rows(reasons_df) == [
        (90, "unknown_database"),
        (91, "message_too_long"),
    ]


def test_catch_up_is_idempotent(spark, awkward_dir, tmp_path):
    source_df, stale_df = read_tables(spark, awkward_dir, "site_user", "site_user_copy")
    target, change_sets = (
        VersionedTable(spark, str(tmp_path), name) for name in ("target", "changes")
    )
    target.replace(stale_df)
    assert not catch_up(source_df, target, ["user_id"], change_sets).isEmpty()
    assert catch_up(source_df, target, ["user_id"], change_sets).isEmpty()
    assert_identical(target.read(), source_df)


def test_publish_reports_replaces_previous_reports(spark, books, awkward_dir, tmp_path):
    reports_dir = str(tmp_path / "reports")
    publish_reports(books.log(), books.status(), reports_dir)
    publish_reports(
        *read_tables(spark, awkward_dir, "migration_log", "migration_status"),
        reports_dir,
    )

    report_names = "totals_by_category total_rows rows_imported import_times imported_summary eta_by_tables eta_by_rows"
    expected_sql = {
        name: getattr(progress, f"{name.upper()}_SQL") for name in report_names.split()
    }
    expected_sql |= {
        "table_summary": durations.TABLE_STAGE_SUMMARY_SQL,
        "database_summary": durations.DATABASE_STAGE_SUMMARY_SQL,
    }
    for name, sql in expected_sql.items():
        assert_matches_sql(
            VersionedTable(spark, reports_dir, name).read(), awkward_dir, sql
        )
