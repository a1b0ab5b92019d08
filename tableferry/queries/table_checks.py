"""Pre-migration data profiling and post-migration reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import comparison, profiling
from tableferry.plans.catch_up import catch_up, repair_ranges
from tableferry.session import new_scratch_path
from tableferry.sources.stored import VersionedTable
from tableferry.sources.tables import read_table, read_tables

_USER_KEY = "user_id"
_USERS_PER_RANGE = 100
_DUMP_RANGES = 16

_USER_VALUES = (
    "login",
    "display_name",
    "note",
    "balance",
    "born",
    "is_active",
    "updated",
)
_TEXT_COLUMNS = {
    "site_user": ("login", "display_name", "note"),
    "attachment_body": ("file_name", "mime_type"),
    "ledger_entry": ("memo",),
}


def text_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the text values that a plain CSV dump or a three-byte character set would corrupt."""
    risks_by_table = {
        table: profiling.text_hazards(read_table(spark, data_dir, table))
        for table in _TEXT_COLUMNS
    }
    return profiling.union_table_results(risks_by_table)


TEXT_LOSS_AUDIT_SQL = " UNION ALL ".join(rf"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) FILTER ({column} IS NULL) AS null_count, count(*) FILTER ({column} = '') AS empty_count,
       count(*) FILTER ({column} IN ('NULL', '\N')) AS null_lookalikes,
       count(*) FILTER (regexp_matches({column}, '[,"\n\r]')) AS needs_quotes,
       count(*) FILTER ({column} <> trim({column}, ' ')) AS padded,
       count(*) FILTER (regexp_matches({column}, '[^\x00-\x{{FFFF}}]')) AS wide, max(strlen({column})) AS max_bytes
FROM {table}""" for table, columns in _TEXT_COLUMNS.items() for column in columns)


def collation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logins that would collide under a target collation that ignores case and trailing spaces."""
    return profiling.collation_collisions(
        read_table(spark, data_dir, "site_user"), _USER_KEY, "login"
    )


COLLATION_COLLISIONS_SQL = """
SELECT user_id, login,
       translate(rtrim(login, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_login,
       count(*) OVER alike AS group_size, min(user_id) OVER alike AS first_user_id
FROM site_user WINDOW alike AS (PARTITION BY folded_login) QUALIFY group_size > 1"""


def key_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entry numbers that partition the ledger into 16 roughly equal ranges for a parallel dump."""
    return profiling.split_points(
        read_table(spark, data_dir, "ledger_entry"), "entry_no", _DUMP_RANGES
    )


def compare_column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-column row, null and approximate distinct counts of the source and target user tables."""
    return comparison.compare_profiles(*_read_user_tables(spark, data_dir))


def compare_range_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target checksums per user ID range, so only mismatched ranges need reloading."""
    return comparison.compare_ranges(
        *_read_user_tables(spark, data_dir), _USER_KEY, _USERS_PER_RANGE
    )


def diff_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of the source and target user tables, listing the changed columns."""
    return comparison.row_differences(*_read_user_tables(spark, data_dir), [_USER_KEY])


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, '{name}', NULL)" for name in _USER_VALUES
)
DIFF_TARGET_ROWS_SQL = f"""
SELECT user_id,
       CASE WHEN t.user_id IS NULL THEN 'missing' WHEN s.user_id IS NULL THEN 'extra' ELSE 'changed' END AS kind,
       if(kind = 'changed', concat_ws(',', {_CHANGED_COLUMNS_SQL}), NULL) AS changed_columns
FROM site_user s FULL JOIN site_user_copy t USING (user_id)
WHERE changed_columns IS DISTINCT FROM ''"""


def catch_up_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge source users into the stale target table and label each row with its change type."""
    source_df, target, change_sets = _prepare_stale_target(spark, data_dir)
    changes_df = catch_up(source_df, target, [_USER_KEY], change_sets)
    return comparison.label_changes(target.read(), changes_df, [_USER_KEY])


CATCH_UP_TARGET_SQL = f"""
SELECT * EXCLUDE (kind, changed_columns),
       CASE kind WHEN 'missing' THEN 'inserted' WHEN 'extra' THEN 'deleted' WHEN 'changed' THEN 'updated'
                 ELSE 'kept' END AS change_kind
FROM site_user FULL JOIN ({DIFF_TARGET_ROWS_SQL}) USING (user_id)"""


def repair_damaged_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair target users by diffing only ranges with mismatched checksums, and return the applied changes."""
    source_df, target, change_sets = _prepare_stale_target(spark, data_dir)
    return repair_ranges(source_df, target, _USER_KEY, _USERS_PER_RANGE, change_sets)


REPAIR_DAMAGED_RANGES_SQL = (
    f"SELECT * FROM ({CATCH_UP_TARGET_SQL}) WHERE change_kind <> 'kept'"
)


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs referenced by ledger entries or attachments but missing from the target."""
    child_dfs = {
        table: read_table(spark, data_dir, table)
        for table in ("ledger_entry", "attachment_body")
    }
    return comparison.find_orphan_keys(
        child_dfs, _USER_KEY, *_read_user_tables(spark, data_dir)
    )


BROKEN_REFERENCES_SQL = """
SELECT child_table, user_id, count(*) AS child_rows, user_id IN (SELECT user_id FROM site_user) AS in_source
FROM (SELECT 'ledger_entry' AS child_table, user_id FROM ledger_entry
      UNION ALL SELECT 'attachment_body', user_id FROM attachment_body)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM site_user_copy) GROUP BY child_table, user_id"""


def _read_user_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "site_user", "site_user_copy")


def _prepare_stale_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VersionedTable, VersionedTable]:
    """Return the source users, a versioned target seeded with their stale copy, and its change set table."""
    source_df, stale_df = _read_user_tables(spark, data_dir)
    scratch_path = new_scratch_path(spark, "catch-up")
    target = VersionedTable(spark, f"{scratch_path}/target", "site_user")
    target.replace(stale_df)
    return (
        source_df,
        target,
        VersionedTable(spark, f"{scratch_path}/changes", "site_user"),
    )
