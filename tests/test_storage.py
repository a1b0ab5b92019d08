"""Test that dump formats round-trip all values and that table writes are atomic."""

import gzip
from datetime import datetime, timezone
from decimal import Decimal
from itertools import cycle
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tableferry.plans import transfer
from tableferry.sources import sql_dumps
from tableferry.sources.files import encode_path_segment
from tableferry.sources.formats import CSV_GZIP, FORMATS, JSON_GZIP, SQL_GZIP
from tableferry.sources.local_rows import create_local_dataframe
from tableferry.sources.stored import VersionedTable
from tests.awkward import (
    EDGE_CASE_BYTES,
    EDGE_CASE_DATES,
    EDGE_CASE_DOUBLES,
    EDGE_CASE_STRINGS,
    EDGE_CASE_TIMESTAMPS,
)
from tests.support import assert_identical, collect_sorted_rows

COLUMNS = {
    "`odd.name ``x``` string": EDGE_CASE_STRINGS,
    "body binary": EDGE_CASE_BYTES,
    "rate double": EDGE_CASE_DOUBLES,
    "weight float": [None, 0.1, -3e38, float("-inf")],
    "amount decimal(38,20)": [
        None,
        Decimal("1e-20"),
        Decimal(0),
        Decimal("-" + "9" * 18 + "." + "9" * 20),
    ],
    "whole bigint": [None, -(2**63), 2**63 - 1],
    "tiny tinyint": [None, -128, 127],
    "flag boolean": [None, True, False],
    "born date": EDGE_CASE_DATES,
    "updated timestamp_ntz": EDGE_CASE_TIMESTAMPS,
    "instant timestamp": [
        None,
        *(datetime(2024, 11, 3, hour, 30, 0, 7, timezone.utc) for hour in (5, 6)),
    ],
    "vector array<float>": [None, [], [0.1, None]],
    "nested struct<note:string,at:timestamp_ntz>": [
        None,
        {"note": "a'\\\n", "at": EDGE_CASE_TIMESTAMPS[1]},
    ],
}


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "it's (a) `table`")


def read_lines_by_file(version):
    paths = sorted(Path(version.folder).glob("*.gz"))
    return [
        gzip.decompress(path.read_bytes()).decode().split("\n")[:-1] for path in paths
    ]


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_all_values(spark, table, file_format):
    rows = [
        row
        for _, *row in zip(
            range(2 * len(EDGE_CASE_STRINGS)),
            *map(cycle, COLUMNS.values()),
            strict=False,
        )
    ]
    df = create_local_dataframe(spark, rows, ", ".join(COLUMNS))
    for expected_df in (
        df,
        df.select("`odd.name ``x```"),
        df.select("body"),
        df.select("born"),
        df.limit(0),
    ):
        table.replace(expected_df, file_format)
        assert_identical(table.read(), expected_df)


@pytest.mark.parametrize(
    ("file_format", "line"),
    [
        (JSON_GZIP, '{"id": 1, "note": "cut o'),
        (JSON_GZIP, '{"id": "x"}'),
        (CSV_GZIP, "x,text"),
        (CSV_GZIP, "1,text,surplus"),
        (SQL_GZIP, "INSERT INTO `t` VALUES (1,'cut o"),
    ],
)
def test_read_fails_on_malformed_line(spark, tmp_path, file_format, line):
    df = create_local_dataframe(spark, [(1, "a")], "id long, note string")
    dump = VersionedTable(spark, str(tmp_path), "t").replace(df, file_format)
    # Simulate corruption by adding a malformed part file.
    Path(dump.folder, "part-damaged.gz").write_bytes(gzip.compress(line.encode()))
    with pytest.raises(Exception, match="MALFORMED|damaged INSERT"):
        dump.read().collect()


def test_csv_dialect(spark, table):
    df = create_local_dataframe(
        spark,
        [(None, "", "\\N", 'a "b", c', " x\n")],
        ", ".join(f"{c} string" for c in "abcde"),
    )
    assert read_lines_by_file(table.replace(df, CSV_GZIP)) == [
        ['\\N,"",\\\\N,"a ""b"", c", x\\n']
    ]


def test_csv_preserves_leading_byte_order_mark(spark, table):
    df = create_local_dataframe(spark, [("\ufeffa", "b")], "a string, b string")
    assert_identical(table.replace(df, CSV_GZIP).read(), df)


def test_sql_dump_has_ddl_completion_markers_and_bounded_statement_size(
    spark, tmp_path
):
    df = spark.range(3000, numPartitions=2).withColumn(
        "note", F.repeat(F.lit("é"), 300)
    )
    ddl_lines, *data_files = read_lines_by_file(
        VersionedTable(spark, str(tmp_path), "t").replace(df, SQL_GZIP)
    )
    assert ddl_lines[1:3] == [
        "DROP TABLE IF EXISTS `t`;",
        "CREATE TABLE `t` (`id` bigint, `note` longtext) DEFAULT CHARSET=utf8mb4;",
    ]
    assert [lines[-1] for lines in (ddl_lines, *data_files)] == [
        "-- Dump completed"
    ] * 3
    statements = [line for lines in data_files for line in lines[1:-1]]
    assert len(statements) == 4
    assert all(
        len(line.encode()) < sql_dumps.STATEMENT_BYTES + 1000 for line in statements
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    assert not table.exists()
    table.replace(spark.range(3))
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("made up"))
        .alias("id")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="made up"):
            write(failing_df)
        assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]


def test_appends_accumulate_until_table_is_replaced(spark, table):
    table.create(spark.range(0).schema)
    assert table.read().collect() == []
    table.append(spark.range(1))
    table.append(spark.range(1, 2))
    table.create(spark.range(0).schema)
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().withColumn("id", F.col("id") + 5))
    assert collect_sorted_rows(table.read()) == [(5,), (6,)]


@pytest.mark.parametrize(
    "name", ["..", "_hidden", "a/b", "a*", "{a,b}", "a:b", "100%", "倉庫 $1"]
)
def test_table_name_is_encoded_as_single_path_segment(spark, tmp_path, name):
    dump = transfer.dump_table(
        spark.range(2), VersionedTable(spark, str(tmp_path / "dumps"), name)
    )
    bucket = VersionedTable(spark, str(tmp_path / "bucket"), name)
    transfer.upload_dump(dump, bucket)
    assert [path.name for path in (tmp_path / "bucket").iterdir()] == [
        encode_path_segment(name)
    ]
    assert collect_sorted_rows(bucket.read()) == [(0,), (1,)]


@pytest.mark.parametrize("byte_for_byte", [True, False])
def test_upload(spark, tmp_path, monkeypatch, byte_for_byte):
    if not byte_for_byte:
        monkeypatch.setattr(transfer, "can_copy", lambda *args: False)
    dump = transfer.dump_table(
        spark.range(100, numPartitions=3),
        VersionedTable(spark, str(tmp_path), "t"),
        CSV_GZIP,
    )
    uploaded = transfer.upload_dump(
        dump, VersionedTable(spark, str(tmp_path / "bucket"), "t")
    )

    def read_part_files(version):
        return {
            path.name: path.read_bytes() for path in Path(version.folder).glob("part-*")
        }

    assert_identical(uploaded.read(), dump.read())
    assert uploaded.notes == {
        "rows": 100,
        "bytes": sum(map(len, read_part_files(uploaded).values())),
    }
    assert (read_part_files(uploaded) == read_part_files(dump)) == byte_for_byte


def test_expire_retains_recent_versions_and_versions_from_other_runs(spark, tmp_path):
    prior_run_version = VersionedTable(spark, str(tmp_path), "t").replace(
        spark.range(1)
    )
    table = VersionedTable(spark, str(tmp_path), "t")
    versions = [
        write(spark.range(2))
        for write in (table.replace, table.append, table.replace, table.append)
    ]
    table.expire(keep=1)
    assert [
        Path(version.folder).exists() for version in (prior_run_version, *versions)
    ] == [True, False, False, True, True]
    assert table.read().count() == 4
