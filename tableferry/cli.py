"""The command line: one subcommand per migration job, plus reports, upkeep, streams and the named queries."""

from __future__ import annotations

import argparse
import logging
import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import MigrationError
from tableferry.functions.flags import all_flags_set
from tableferry.operators.catalog import SELECTORS, TableSelector
from tableferry.plans import maintenance
from tableferry.plans.bookkeeping import MetadataStore
from tableferry.plans.catch_up import verify
from tableferry.plans.migration import Migration, JobResult, get_metadata_folder
from tableferry.plans.replay import check_constraints, replay_dumps, restore
from tableferry.plans.reporting import publish_reports, register_views
from tableferry.queries import get_all_queries
from tableferry.session import ScratchSpace, get_session
from tableferry.sources.databases import (
    CatalogDatabase,
    ParquetFolder,
    PublishedDatabase,
    Source,
    StoredDatabase,
    Target,
)
from tableferry.sources.files import encode_path_segment
from tableferry.sources.formats import FORMATS, PARQUET_GZIP
from tableferry.sources.jdbc import JdbcDatabase
from tableferry.sources.sql_dumps import read_lines
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import read_tables, stream_table
from tableferry.streaming import log_streams, progress_streams
from tableferry.streaming.delivery import deliver_dumps

logger = logging.getLogger("tableferry")

_JOBS: dict[str, tuple[str, Callable[[Migration, int | None], JobResult | None]]] = {
    "prepare": (
        "create bookkeeping, dump folder and target database",
        lambda migration, _: migration.prepare(),
    ),
    "dump": (
        "register, count and dump the tables",
        lambda migration, _: migration.dump(),
    ),
    "upload": ("copy finished dumps to the bucket", Migration.upload),
    "import": ("load uploaded dumps into the target", Migration.load),
    "deliver": (
        "upload and import dumps as they are announced",
        lambda migration, seconds: deliver_dumps(
            migration, f"{seconds} seconds" if seconds else None
        ),
    ),
    "migrate": (
        "prepare, then run all stages side by side",
        lambda migration, _: migration.migrate(),
    ),
    "wave": (
        "move the selected tables that no earlier wave has moved",
        lambda migration, _: migration.migrate_selected(
            migration.selector.include, migration.selector.exclude
        ),
    ),
    "requeue": (
        "release interrupted and failed tables for the single stages",
        lambda migration, _: migration.requeue(),
    ),
    "resume": (
        "finish a move that was stopped or has failed tables",
        lambda migration, _: migration.resume(),
    ),
    "verify": (
        "compare each imported table with its source by digest",
        lambda migration, _: _verify_migration(migration),
    ),
}

# Job name -> (function, input tables in the data folder). Streaming jobs read the first table as a stream.
_MAINTENANCE_JOBS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "register": (maintenance.register_databases, ["source_catalog"]),
    "register-missing": (maintenance.register_missing, ["source_catalog"]),
    "merge-updates": (maintenance.merge_updates, ["status_updates"]),
    "mark-failures": (maintenance.mark_failures, ["command_exits"]),
    "log-failures": (maintenance.log_failures, ["command_exits"]),
    "requeue": (maintenance.requeue_all, []),
}
_STREAMING_JOBS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "status": (progress_streams.track_status, ["status_updates", "migration_status"]),
    "queue": (progress_streams.queue_imports, ["dump_files", "migration_status"]),
    "throughput": (
        progress_streams.total_by_hour,
        ["command_exits", "migration_status"],
    ),
    "eta": (log_streams.estimate_remaining, ["migration_log", "migration_status"]),
    "pairs": (log_streams.pair_operations, ["migration_log"]),
    "stalls": (log_streams.alert_on_stalls, ["migration_log"]),
    "archive": (log_streams.archive_log, ["migration_log"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 1 if the job was rejected or any table failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s | %(message)s", datefmt="%Y-%m-%dT%H:%M:%S%z"
    )
    logger.setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or get_session(), options)
    except MigrationError as error:
        message = f"{error}: {error.__cause__}" if error.__cause__ else str(error)
        logger.error("%s", re.sub(r"jdbc:\S+", "<database address>", message))
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable, has_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if has_output:
            subparser.add_argument(
                "--output",
                help="write the whole result to this new Parquet folder instead of showing it",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="rows to show (default: 20)",
            )
        return subparser

    for name, (summary, _) in _JOBS.items():
        _add_job_options(add_command(name, summary, _run_job, has_output=False))

    report_parser = add_command(
        "report", "store all progress reports and show the overview", _run_report
    )
    report_parser.add_argument(
        "--work", required=True, help="work folder of the migrations"
    )
    report_parser.add_argument(
        "--reports", required=True, help="folder for the reports"
    )

    sql_parser = add_command(
        "sql",
        "query migration_status, migration_log, table_summary and database_summary",
        _run_sql,
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--work", required=True, help="work folder of the migrations"
    )

    replay_parser = add_command(
        "replay",
        "load SQL dumps <database>/<table>.sql.gz into typed tables",
        _run_replay,
    )
    replay_parser.add_argument(
        "--dumps", required=True, help="folder with one folder of dumps per database"
    )
    replay_parser.add_argument(
        "--target", required=True, help="folder for the tables and the quarantine"
    )

    constraints_parser = add_command(
        "constraints",
        "count the rows of SQL dumps that break their own keys",
        _run_constraint_checks,
    )
    constraints_parser.add_argument(
        "--dumps", required=True, help="folder with one folder of dumps per database"
    )

    restore_parser = add_command(
        "restore", "rebuild one database from its SQL dumps alone", _run_restore
    )
    restore_parser.add_argument(
        "--dumps", required=True, help="folder with one folder of dumps per database"
    )
    _add_target_options(restore_parser)

    maintenance_parser = add_command(
        "upkeep", "change the bookkeeping of many databases at once", _run_maintenance
    )
    maintenance_parser.add_argument("job", choices=_MAINTENANCE_JOBS)
    maintenance_parser.add_argument(
        "--work",
        required=True,
        help="work folder; a new one adopts the data folder's status and log",
    )

    stream_parser = add_command(
        "stream", "keep a result current from arriving records", _run_stream
    )
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--folder", required=True, help="folder for the job's checkpoint and result"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, end with the input",
    )

    query_parser = add_command(
        "query", "run a named query over a data folder", _run_query
    )
    query_parser.add_argument("name", choices=sorted(get_all_queries()), metavar="name")

    for command_parser in (maintenance_parser, stream_parser, query_parser):
        command_parser.add_argument(
            "--data", required=True, help="folder of <table>.parquet files"
        )
    return parser


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("database")
    parser.add_argument(
        "--target",
        required=True,
        help="JDBC address, or folder that gets one folder per database",
    )
    parser.add_argument(
        "--publish-as",
        metavar="NAME",
        help="also show a folder target as this catalog database",
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="JDBC connections per table"
    )


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    _add_target_options(parser)
    parser.add_argument(
        "--source",
        required=True,
        help="JDBC address, folder of <table>.parquet files, or 'catalog'",
    )
    parser.add_argument(
        "--work", required=True, help="shared folder for dumps and bookkeeping"
    )
    parser.add_argument(
        "--bucket", required=True, help="folder to which dumps are uploaded"
    )
    parser.add_argument(
        "--selector", choices=SELECTORS, default="full", help="which tables to move"
    )
    pattern_kwargs = {"action": "append", "default": [], "metavar": "PATTERN"}
    parser.add_argument(
        "--include",
        help="take the tables LIKE any such pattern instead of the selector's",
        **pattern_kwargs,
    )
    parser.add_argument(
        "--exclude",
        help="also leave out the tables LIKE any such pattern",
        **pattern_kwargs,
    )
    parser.add_argument(
        "--format", choices=FORMATS, default=PARQUET_GZIP, help="format of the dumps"
    )
    parser.add_argument(
        "--lanes", type=int, default=1, help="tables that each stage works on at once"
    )
    parser.add_argument(
        "--live-source",
        action="store_true",
        help="accept tables that change after being counted",
    )
    parser.add_argument(
        "--poll",
        type=int,
        metavar="SECONDS",
        help="upload, import, deliver: wait for further dumps",
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    preset = SELECTORS[options.selector]
    migration = Migration(
        spark,
        options.database,
        _source(spark, options),
        _target(spark, options),
        options.work,
        options.bucket,
        selector=TableSelector(
            tuple(options.include) or preset.include,
            (*preset.exclude, *options.exclude),
        ),
        dump_format=options.format,
        lanes=options.lanes,
        live_source=options.live_source,
    )
    _, job = _JOBS[options.command]
    result = job(migration, options.poll)
    if result and result.failed:
        raise MigrationError(
            "; ".join(
                f"{failure}: {failure.__cause__}" for failure in result.failed.values()
            )
        )


def _verify_migration(migration: Migration) -> None:
    imported = (table.name for table in migration.tables(all_flags_set("imported")))
    mismatched = [
        name
        for name in imported
        if not verify(migration.source, migration.target, [name]).first().same
    ]
    if mismatched:
        raise MigrationError(
            f"These tables differ from their source: {', '.join(mismatched)}"
        )


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.source.startswith("jdbc:"):
        return _database(spark, options.source, "SOURCE", options)
    if options.source == "catalog":
        return CatalogDatabase(spark, options.database)
    return ParquetFolder(spark, options.source)


def _target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if options.target.startswith("jdbc:"):
        return _database(spark, options.target, "TARGET", options)
    folder = f"{options.target}/{encode_path_segment(options.database)}"
    return (
        PublishedDatabase(spark, folder, options.publish_as)
        if options.publish_as
        else StoredDatabase(spark, folder)
    )


def _database(
    spark: SparkSession, url: str, role: str, options: argparse.Namespace
) -> JdbcDatabase:
    """Build a ``JdbcDatabase`` with credentials from env vars, keeping them out of process lists and shell history."""
    env_vars = {
        name: f"TABLEFERRY_{role}_{name.upper()}" for name in ("user", "password")
    }
    credentials = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    return JdbcDatabase(spark, url, options.database, credentials, options.connections)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    store = MetadataStore(spark, get_metadata_folder(options.work))
    _write_or_show(
        publish_reports(store.log(), store.status(), options.reports), options
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    store = MetadataStore(spark, get_metadata_folder(options.work))
    register_views(store.log(), store.status())
    _write_or_show(spark.sql(options.statement), options)


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    quarantine = VersionedTable(spark, options.target, "quarantine")
    with ScratchSpace(spark) as scratch:
        lines_df = scratch.written(read_lines(spark, options.dumps))
        _write_or_show(
            replay_dumps(lines_df, f"{options.target}/tables", quarantine), options
        )


def _run_constraint_checks(spark: SparkSession, options: argparse.Namespace) -> None:
    with ScratchSpace(spark) as scratch:
        _write_or_show(
            check_constraints(scratch.written(read_lines(spark, options.dumps))),
            options,
        )


def _run_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    report_df = restore(
        spark,
        f"{options.dumps}/{encode_path_segment(options.database)}",
        _target(spark, options),
    )
    _write_or_show(report_df, options)
    if rejected_count := report_df.filter("reason IS NOT NULL").count():
        raise MigrationError(f"{rejected_count} dumps were refused")


def _run_maintenance(spark: SparkSession, options: argparse.Namespace) -> None:
    store = MetadataStore(spark, get_metadata_folder(options.work))
    if not store.exists():
        store.create(
            *read_tables(spark, options.data, "migration_status", "migration_log")
        )
    job, tables = _MAINTENANCE_JOBS[options.job]
    _write_or_show(job(store, *read_tables(spark, options.data, *tables)), options)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, (streaming_table, *static_tables) = _STREAMING_JOBS[options.job]
    inputs = stream_table(spark, options.data, streaming_table), *read_tables(
        spark, options.data, *static_tables
    )
    _write_or_show(job(*inputs, options.folder, every=options.every), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(get_all_queries()[options.name](spark, options.data), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
