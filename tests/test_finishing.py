"""Hand-written test cases for the checks that gate database cutover and dump deletion."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableferry.operators import cutover
from tableferry.operators.comparison import compare_table_digests
from tableferry.schemas import (
    COMMAND_EXITS_SCHEMA,
    DUMP_FILES_SCHEMA,
    DUMP_LINES_SCHEMA,
    SOURCE_CATALOG_SCHEMA,
)
from tableferry.sources.local_rows import create_local_dataframe
from tests.support import BASE_TIMESTAMP, create_log_df, create_status_df

COMPLETED_FLAGS = "NYNYNYNYN"

# Each database has one table. Values are its dump's (size, checksum) in the local directory and in the bucket.
COPIES = {
    **dict.fromkeys(["sound", "cut", "skipped", "restarted"], ((9, "aa"), (9, "aa"))),
    "short": ((9, "aa"), (5, "aa")),
    "altered": ((9, "aa"), (9, "bb")),
    "unchecked": ((9, "aa"), (9, None)),
    "never_sent": ((9, "aa"), None),
    "tidied": (None, (9, "aa")),
}


def use_table_names_as_schemas(df):
    return df.withColumns(
        {"schema_name": F.col("table_name"), "table_name": F.lit("t")}
    )


@pytest.fixture(scope="module")
def records(spark):
    status = create_status_df(
        spark,
        [
            (name, "NYNNNYNYN" if name == "skipped" else COMPLETED_FLAGS, 1)
            for name in COPIES
        ],
    )
    files = [
        (f"{name}/t.sql.gz", store, *copy, BASE_TIMESTAMP)
        for name, copies in COPIES.items()
        for store, copy in zip(["local", "bucket"], copies, strict=True)
        if copy
    ]
    return (
        use_table_names_as_schemas(status),
        create_local_dataframe(spark, [], COMMAND_EXITS_SCHEMA),
        create_local_dataframe(spark, files, DUMP_FILES_SCHEMA),
    )


def test_dump_is_retained_until_upload_is_verified(records):
    storage_summary = (
        cutover.summarize_dump_storage(*records)
        .filter("schema_name NOT IN ('cut', 'skipped', 'restarted')")
        .collect()
    )
    assert {
        (row.schema_name, row.store)
        for row in storage_summary
        if row.use == "reclaimable"
    } == {
        ("sound", "local"),
        ("sound", "bucket"),
        ("tidied", "bucket"),
    }
    assert sum(row.use == "needed" for row in storage_summary) == 7


def test_any_failed_check_blocks_cutover(spark, records):
    status, command_exits, dump_files = records
    events = [
        (0, name, f"{stage}_DATA", "END")
        for name in COPIES
        for stage in ("DUMP", "UPLOAD", "IMPORT")
    ]
    log = use_table_names_as_schemas(
        create_log_df(spark, [*events, (1, "restarted", "IMPORT_DATA", "START")])
    )
    lines = create_local_dataframe(
        spark,
        [("cut/t.sql.gz", 1, "INSER"), ("sound/t.sql.gz", 1, "-- Dump completed")],
        DUMP_LINES_SCHEMA,
    )
    result = cutover.check_readiness(
        status,
        log,
        command_exits,
        create_local_dataframe(spark, [], SOURCE_CATALOG_SCHEMA),
        dump_files,
        lines,
    )
    assert {
        row.schema_name: [name for name in result.columns[2:] if row[name]]
        for row in result.collect()
    } == {
        **dict.fromkeys(["sound", "unchecked", "tidied"], ["ready"]),
        **dict.fromkeys(["short", "altered"], ["damaged_uploads"]),
        "cut": ["cut_off_dumps"],
        "never_sent": ["missing_uploads"],
        "skipped": ["invalid_status_rows"],
        "restarted": ["log_disagreements"],
    }


@pytest.mark.parametrize(
    ("target", "same"),
    [
        (["id", "price"], True),
        (["bigint(id) AS id", "cast(price AS decimal(9,3)) AS price"], True),
        (["id", "price", "1 AS extra"], False),
        (["price", "id"], False),
        (["id"], False),
        (["id", "1.004D AS price"], False),
        (["id", "cast(price AS decimal(9,0)) AS price"], False),
        (["smallint(id) AS id", "price"], False),
        (["id", "cast(1.004 AS decimal(9,3)) AS price"], False),
    ],
)
def test_digest_match_requires_same_columns_and_lossless_types(spark, target, same):
    source = create_local_dataframe(
        spark, [(1, Decimal("1.00"))], "id int, price decimal(6,2)"
    )
    assert compare_table_digests(source, source.selectExpr(*target)).collect() == [
        (1, 1, same)
    ]
