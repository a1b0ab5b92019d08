"""Helpers for building small inputs and comparing results."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb

from tableferry.operators import skew
from tableferry.schemas import DUMP_LINES_SCHEMA, FLAGS, LOG_SCHEMA, STATUS_SCHEMA
from tableferry.sources.local_rows import create_local_dataframe

BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 59)


@contextmanager
def planned_as_large(spark):
    """Force large-scale plans on small data: disable auto-broadcast and partition coalescing, and lower skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with patch.multiple(skew, SMALL_GROUP=0, ROWS_PER_SALT=20, ROWS_PER_PROBE=1):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def run_checks_concurrently(request, check):
    """Run ``check`` for the ``name`` parameter of each selected test that uses this fixture.

    Checks run concurrently because a single small Spark job leaves cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


def create_log_df(spark, events):
    """Create a log DataFrame for database 'db' from (seconds after BASE_TIMESTAMP, table, category, action) tuples."""
    rows = [
        (n, BASE_TIMESTAMP + timedelta(seconds=offset), "db", *fields, None)
        for n, (offset, *fields) in enumerate(events, 1)
    ]
    return create_local_dataframe(spark, rows, LOG_SCHEMA)


def create_status_df(spark, tables):
    """Create a status DataFrame for database 'db' from (table, nine-character flag string, row count) tuples."""
    return create_local_dataframe(
        spark,
        [
            (n, "db", name, *flags, row_count)
            for n, (name, flags, row_count) in enumerate(tables, 1)
        ],
        STATUS_SCHEMA,
    )


def create_dump_lines_df(spark, dumps):
    """Create a dump-lines DataFrame from a path-to-text mapping, adding completion markers and duplicating every line."""
    lines_by_path = {
        path: [*map(str.strip, text.split("\n")), "-- Dump completed"]
        for path, text in dumps.items()
    }
    return create_local_dataframe(
        spark,
        [
            (path, *line)
            for path in lines_by_path
            for line in enumerate(lines_by_path[path], 1)
        ]
        * 2,
        DUMP_LINES_SCHEMA,
    )


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs this thread has run inside the block.

    Adaptive query execution is disabled in the block because its job count depends on stage completion order.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_jobs():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield count_jobs
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        sc.setLocalProperty("spark.jobGroup.id", None)


def collect_status_flags(status):
    return {
        row.table_name: "".join(row[flag] for flag in FLAGS) for row in status.collect()
    }


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_sorted_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return sort_rows(tuple(row.values()) for row in table.to_pylist())


def sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: (
            repr([value for value in row if not isinstance(value, float)]),
            repr(row),
        ),
    )


def assert_identical(actual, expected):
    """Assert that two DataFrames have the same columns, types and rows, with no floating-point tolerance."""
    assert actual.dtypes == expected.dtypes
    assert list(map(repr, collect_sorted_rows(actual))) == list(
        map(repr, collect_sorted_rows(expected))
    )


def assert_matches_sql(result, data_dir, sql):
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
