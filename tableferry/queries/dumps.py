"""Queries that round-trip tables through the text dump formats and import SQL dumps into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tableferry.functions.sql_literals import (
    WHOLE_SECONDS_METADATA,
    extract_insert_tuples,
)
from tableferry.functions.text_values import decode
from tableferry.plans import replay
from tableferry.session import new_scratch_path
from tableferry.sources.formats import CSV_GZIP, JSON_GZIP, SQL_GZIP, read_csv_fields
from tableferry.sources.pooled import DATABASE_COLUMN, PooledTable
from tableferry.sources.sql_dumps import read_inserts
from tableferry.sources.stored import VersionedTable, TableVersion
from tableferry.sources.tables import read_table, read_tables

MESSAGE_BODY = StructType(
    [
        StructField("message_id", LongType()),
        StructField("sender_id", LongType()),
        StructField("sent", TimestampNTZType(), metadata=WHOLE_SECONDS_METADATA),
        StructField("subject", StringType()),
        StructField("payload", BinaryType()),
    ]
)


def export_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as compressed JSON Lines and read it back."""
    return _export_and_reopen(spark, data_dir, "ledger_entry", JSON_GZIP).read()


EXPORT_JSON_ROUNDTRIP_SQL = "SELECT * FROM ledger_entry"


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users as compressed CSV and read them back, keeping nulls distinct from empty strings."""
    return _export_and_reopen(spark, data_dir, "site_user", CSV_GZIP).read()


EXPORT_CSV_ROUNDTRIP_SQL = "SELECT * FROM site_user"


def export_blobs_as_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the attachments to CSV and return the stored hex with the length and MD5 digest of the decoded bytes."""
    dump = _export_and_reopen(spark, data_dir, "attachment_body", CSV_GZIP)
    decoded_body = decode(F.col("body"), BinaryType())
    return read_csv_fields(spark, [dump.folder], dump.schema).select(
        "attachment_id",
        decode(F.col("file_name"), StringType()).alias("file_name"),
        F.col("body").alias("body_hex"),
        F.length(decoded_body).cast("long").alias("restored_bytes"),
        F.md5(decoded_body).alias("restored_md5"),
    )


EXPORT_BLOBS_AS_HEX_SQL = """
SELECT attachment_id, file_name, hex(body) AS body_hex, octet_length(body) AS restored_bytes, md5(body) AS restored_md5
FROM attachment_body"""


def write_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the users as compressed INSERT statements and return each user's VALUES tuple as written to the files."""
    dump = _export_and_reopen(spark, data_dir, "site_user", SQL_GZIP)
    inserts_df = read_inserts(spark, [dump.folder], dump.schema, dump.table.name)
    tuples_df = inserts_df.select(
        F.explode(extract_insert_tuples(F.col("line"), dump.table.name)).alias(
            "tuple_text"
        )
    )
    return tuples_df.select(
        F.regexp_extract("tuple_text", "-?[0-9]+", 0).cast("long").alias("user_id"),
        "tuple_text",
    )


_QUOTED_SQL = r"""chr(39) || replace(replace(replace(replace(regexp_replace({}, '[\\''"]', '\\\0', 'g'),
    chr(10), '\n'), chr(13), '\r'), chr(0), '\0'), chr(26), '\Z') || chr(39)"""
WRITE_SQL_DUMP_SQL = f"""
SELECT user_id, '(' || array_to_string([coalesce(literal, 'NULL') FOR literal IN [
    user_id::VARCHAR, {", ".join(_QUOTED_SQL.format(name) for name in ("login", "display_name", "note"))},
    balance::VARCHAR, chr(39) || born || chr(39), is_active::INT::VARCHAR,
    chr(39) || strftime(updated, '%Y-%m-%d %H:%M:%S.%f') || chr(39)]], ',') || ')' AS tuple_text
FROM site_user"""


def import_sql_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages of all databases from their SQL dumps, quarantining truncated and corrupt files."""
    folder = new_scratch_path(spark, "sql-import")
    target = PooledTable(spark, folder, "message_body")
    quarantine = VersionedTable(spark, folder, "quarantine")
    replay.import_dumps(
        read_table(spark, data_dir, "dump_lines"), MESSAGE_BODY, target, quarantine
    )
    messages_df = target.read(if_absent=MESSAGE_BODY)
    return messages_df.select(
        F.col(DATABASE_COLUMN).alias("schema_name"), *MESSAGE_BODY.names
    )


def replay_any_sql_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every SQL dump using the schema it defines and return each file's load result or rejection reason."""
    folder = new_scratch_path(spark, "sql-replay")
    lines_df = DataFrame.union(
        *read_tables(spark, data_dir, "dump_lines", "mixed_dump_lines")
    )
    return replay.replay_dumps(
        lines_df, f"{folder}/target", VersionedTable(spark, folder, "quarantine")
    )


def _export_and_reopen(
    spark: SparkSession, data_dir: str, table: str, file_format: str
) -> TableVersion:
    """Export a table and reopen the dump, so that it uses the schema persisted alongside the data files."""
    dumps = VersionedTable(spark, new_scratch_path(spark, "export"), table)
    dumps.replace(read_table(spark, data_dir, table), file_format)
    return dumps.versions()[-1]
