"""Test that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import shutil
from datetime import timedelta
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tableferry.queries import live
from tableferry.queries.common import VALID_UPDATE_SQL, read_status
from tableferry.schemas import LOG_SCHEMA
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import stream_table
from tableferry.streaming import log_streams, progress_streams, sinks
from tests.support import (
    BASE_TIMESTAMP,
    assert_matches_sql,
    create_log_df,
    collect_sorted_rows,
    run_checks_concurrently,
    create_status_df,
)

ARCHIVE_SQL = (
    "SELECT DISTINCT * EXCLUDE (id), created::DATE AS log_date FROM migration_log"
)
SLOW_IMPORT = [(0, "START"), (700, "END")]

JOBS = {
    "status": ("status_updates", progress_streams.track_status, live.STREAM_STATUS_SQL),
    "queue": (
        "dump_files",
        progress_streams.queue_imports,
        live.STREAM_IMPORT_QUEUE_SQL,
    ),
    "hourly": (
        "command_exits",
        progress_streams.total_by_hour,
        live.STREAM_HOURLY_THROUGHPUT_SQL,
    ),
    "eta": ("migration_log", log_streams.estimate_remaining, live.STREAM_ETA_SQL),
    "pairs": ("migration_log", log_streams.pair_operations, live.STREAM_PAIRS_SQL),
    "stalls": (
        "migration_log",
        log_streams.alert_on_stalls,
        live.STREAM_STALLED_OPERATIONS_SQL,
    ),
    "archive": (
        "migration_log",
        lambda log_df, job_dir: log_streams.archive_log(log_df, job_dir).drop("id"),
        ARCHIVE_SQL,
    ),
}


def remove_last_checkpoint_commit(job_dir):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(job_dir).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def check_job(spark, awkward_dir, tmp_path, name):
    table, job, sql = JOBS[name]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    input_dir = tmp_path / f"{table}.parquet"
    job_dir = str(tmp_path / "job")
    chunk_size = len(rows) // 3 + 1
    input_dir.mkdir()

    def process_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            pq.write_table(
                rows.slice(chunk_id * chunk_size, chunk_size),
                input_dir / f"{chunk_id}.parquet",
            )
        static_dfs = (
            [read_status(spark, awkward_dir)]
            if "status" in signature(job).parameters
            else []
        )
        return job(
            stream_table(spark, str(tmp_path), table, files_per_batch=1),
            *static_dfs,
            job_dir,
        )

    process_chunks(0, 1)
    remove_last_checkpoint_commit(job_dir)
    assert_matches_sql(process_chunks(2), awkward_dir, sql)
    if name == "status":
        rejected_sql = f"SELECT *, 'invalid_flag' AS reason FROM status_updates WHERE NOT ({VALID_UPDATE_SQL})"
        assert_matches_sql(
            spark.read.parquet(f"{job_dir}/quarantine"), awkward_dir, rejected_sql
        )


@pytest.fixture(scope="module")
def checked_jobs(request, spark, awkward_dir, tmp_path_factory):
    with patch.multiple(sinks, FOLDERS_PER_REWRITE=3, VERSIONS_KEPT=1):
        return run_checks_concurrently(
            request,
            lambda name: check_job(
                spark, awkward_dir, tmp_path_factory.mktemp(name), name
            ),
        )


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_with_replayed_batch(checked_jobs, name):
    checked_jobs[name].result()


def test_stall_alert_is_raised_after_timeout_and_retracted_by_late_end_event(
    spark, tmp_path
):
    def process_event(event_id, offset_seconds, table, action):
        created = BASE_TIMESTAMP + timedelta(seconds=offset_seconds)
        event_df = create_local_dataframe(
            spark,
            [(event_id, created, "db", table, "DUMP_DATA", action, None)],
            LOG_SCHEMA,
        )
        event_df.write.parquet(str(tmp_path / "migration_log.parquet"), mode="append")
        alerts_df = log_streams.alert_on_stalls(
            stream_table(spark, str(tmp_path), "migration_log"), str(tmp_path / "job")
        )
        return [alert.start_id for alert in alerts_df.collect()]

    assert process_event(1, 0, "t", "START") == []
    assert process_event(2, 600, "", "NOTE") == []
    assert process_event(3, 601, "t", "END") == [1]
    assert process_event(4, 600, "t", "END") == []


def test_archive_reads_only_requested_hours(spark, tmp_path):
    archive = sinks.DailyPartitionedArchive(spark, str(tmp_path), LOG_SCHEMA, "created")
    log_df = create_log_df(
        spark,
        [(hour * 3600, "t", "DUMP_DATA", "END") for hour in (0, 23, 24, 25, 26, 48)],
    )
    archive.append(log_df)
    filtered_df = archive.read(
        sinks.around(archive.hours_of(log_df.filter("id = 3")), 0, 600)
    )
    assert collect_sorted_rows(filtered_df.select("id")) == [(3,), (4,)]
    assert [Path(path).parent.name for path in filtered_df.inputFiles()] == [
        "day=2025-03-10"
    ]


def test_archive_ignores_temporary_files_from_interrupted_write(spark, tmp_path):
    archive = sinks.DailyPartitionedArchive(spark, str(tmp_path), LOG_SCHEMA, "created")
    log_df = create_log_df(
        spark, [(0, "t", "DUMP_DATA", "START"), (1, "t", "DUMP_DATA", "END")]
    )
    archive.append(log_df.filter("id = 1"))
    shutil.copytree(
        tmp_path / "day=2025-03-09", tmp_path / "_temporary/0/task_0/day=2025-03-10"
    )
    archive.add_new(log_df, ["id"], archive.hours_of(log_df))
    assert collect_sorted_rows(archive.read().select("id")) == [(1,), (2,)]


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FOLDERS_PER_REWRITE", 3)
    table = VersionedTable(spark, str(tmp_path), "t")
    sink = sinks.UpsertSink(table, ["key"], "key int, value string")
    assert sink.read().isEmpty()
    for rows in ([(1, "a"), (2, "a"), (3, "a")], [(1, "b")], [(2, "b")], [(1, None)]):
        sink.upsert(create_local_dataframe(spark, rows, "key int, value string"))
    assert collect_sorted_rows(sink.read()) == [(1, None), (2, "b"), (3, "a")]
    assert len(table.versions()) == 2


@pytest.mark.parametrize("name", ["stalls", "eta", "pairs"])
def test_late_event_after_long_history_writes_only_changed_rows(spark, tmp_path, name):
    tables = [f"t{i}" for i in range(300)]
    events = [
        (i * 3600 + offset, table, "IMPORT_DATA", action)
        for i, table in enumerate(tables)
        for offset, action in SLOW_IMPORT
    ]
    log_df, (_, job, _) = (
        create_log_df(spark, [*events, (7 * 3600 + 100, "t7", "IMPORT_DATA", "END")]),
        JOBS[name],
    )
    static_dfs = (
        [
            create_status_df(
                spark, [(table, "NNNNNNNNN", 0) for table in [*tables, "left"]]
            )
        ]
        if name == "eta"
        else []
    )

    def process_batch(batch_df):
        batch_df.coalesce(1).write.parquet(
            str(tmp_path / "migration_log.parquet"), mode="append"
        )
        result = collect_sorted_rows(
            job(
                stream_table(spark, str(tmp_path), "migration_log"),
                *static_dfs,
                str(tmp_path / "job"),
            )
        )
        return set(result), set((tmp_path / "job").rglob("part-*.parquet"))

    (before, old_files), (after, files) = process_batch(
        log_df.filter("id <= 600")
    ), process_batch(log_df.filter("id > 600"))

    assert (
        old_files < files
        and sum(pq.read_metadata(file).num_rows for file in files - old_files) == 2
    )
    if name == "eta":
        assert [row[:4] for row in after] == [("db", 300, 299 * 700 + 100, 1)]
    else:
        assert ["t7" in row for row in before ^ after] == [True] and len(after) == {
            "stalls": 299,
            "pairs": 301,
        }[name]


def test_append_sink_is_idempotent_and_compacts_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FOLDERS_PER_REWRITE", 3)
    monkeypatch.setattr(sinks, "VERSIONS_KEPT", 1)
    sink = sinks.AppendSink(VersionedTable(spark, str(tmp_path), "t"), "id long")
    for batch_id in sorted([*range(7)] * 2):
        sink.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert collect_sorted_rows(sink.read()) == [(i,) for i in range(7)]
    assert len(list((tmp_path / "t").iterdir())) < 3
