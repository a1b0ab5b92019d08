"""Row-level audits of the operation log: listing, validation and reconciliation with the status table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import all_of, any_of, first_label, explode_labels
from tableferry.functions.names import blank_to_empty, is_blank
from tableferry.functions.times import iso_text
from tableferry.operators.pairing import table_events, deduplicate_log
from tableferry.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    disable_broadcast,
    salted_join,
)
from tableferry.schemas import (
    DONE_FLAG_BY_RUNNING_FLAG,
    DUMP_COUNT,
    DUMP_DATA,
    END,
    IMPORT_DATA,
    MAX_MESSAGE_LENGTH,
    MAX_NAME_LENGTH,
    OPERATION_KEY,
    START,
    TABLE_KEY,
    UPLOAD_DATA,
)
from tableferry.session import checkpoint_to_parquet

# Captures the trailing row count of a DUMP_COUNT END message, as in 'Rows counted in orders - 1500'.
_LOGGED_COUNT = r" - ([0-9]{1,18})\z"

_RUNNING_FLAG_OF = {
    DUMP_DATA: "dumping",
    UPLOAD_DATA: "uploading",
    IMPORT_DATA: "importing",
}


def database_listing(log: DataFrame) -> DataFrame:
    """Return the database-level log rows with a printable ``line`` column added."""
    line = F.concat(iso_text("created"), F.lit(" | "), F.coalesce("message", F.lit("")))
    return (
        log.filter(is_blank("table_name")).drop("table_name").withColumn("line", line)
    )


def with_rejection_reason(
    records: DataFrame, status: DataFrame, id_col: str
) -> DataFrame:
    """Validate incoming log records and add a rejection ``reason``, which is null for valid records."""
    reason = first_label(
        {
            "unknown_database": F.isnull("database_known"),
            "message_too_long": F.length("message") > MAX_MESSAGE_LENGTH,
            "name_too_long": any_of(
                F.length(name) > MAX_NAME_LENGTH for name in [*OPERATION_KEY, "action"]
            ),
        }
    )
    return _with_database_known(records, status, id_col).select(
        *records.columns, reason.alias("reason")
    )


def find_log_problems(log: DataFrame, status: DataFrame) -> DataFrame:
    """Return one row per log row and problem: duplicate, unmatched event, or unknown action, table or database."""
    created = F.col("created")
    is_start = F.col("action") == START
    is_end = F.col("action") == END
    enriched = _with_context(
        log.withColumn("table_name", blank_to_empty("table_name")), status
    )
    checks = {
        "unknown_table": (F.col("table_name") != "") & F.isnull("table_known"),
        "unknown_action": ~is_start & ~is_end,
        "repeat": F.col("repeated"),
        "no_end": is_start & (F.isnull("last_end") | (F.col("last_end") < created)),
        "no_start": is_end
        & (F.isnull("first_start") | (F.col("first_start") > created)),
    }
    # A known table implies a known database, so few rows need the database lookup.
    candidates = _with_database_known(
        enriched.filter(any_of(checks.values()) | F.isnull("table_known")), status, "id"
    )
    checks["unknown_database"] = F.isnull("database_known")
    return explode_labels(candidates, "problem", checks).select(
        "id", "problem", *OPERATION_KEY
    )


def flags_from_log(log: DataFrame, status: DataFrame) -> DataFrame:
    """Derive each table's flags from the latest START or END per stage, and check whether its status row ``agrees``."""
    event = F.struct("created", "id", "action")
    latest = (
        table_events(log)
        .groupBy(*TABLE_KEY)
        .agg(
            *(
                F.max(F.when(F.col("category") == name, event))["action"].alias(name)
                for name in _RUNNING_FLAG_OF
            )
        )
    )
    flags = {
        flag: F.when(F.col(category) == action, "Y").otherwise("N")
        for category, running_flag in _RUNNING_FLAG_OF.items()
        for flag, action in (
            (running_flag, START),
            (DONE_FLAG_BY_RUNNING_FLAG[running_flag], END),
        )
    }
    stored = disable_broadcast(
        status.select(*TABLE_KEY, F.struct(*flags).alias("stored"))
    )
    agrees = all_of(F.col(flag) == F.col("stored")[flag] for flag in flags)
    return (
        latest.withColumns(flags)
        .join(stored, TABLE_KEY, "left")
        .select(*TABLE_KEY, *flags, agrees.alias("agrees"))
    )


def count_mismatches(log: DataFrame, status: DataFrame) -> DataFrame:
    """Return the status rows whose ``row_count`` differs from the latest count logged for the table."""
    count_events = log.filter(
        (F.col("category") == DUMP_COUNT)
        & (F.col("action") == END)
        & F.col("message").rlike(_LOGGED_COUNT)
    )
    logged_rows = (
        F.regexp_extract("message", _LOGGED_COUNT, 1)
        .try_cast("long")
        .alias("logged_rows")
    )
    latest = count_events.groupBy(*TABLE_KEY).agg(
        F.max(F.struct("created", "id", logged_rows)).alias("latest")
    )
    return (
        status.join(disable_broadcast(latest), TABLE_KEY)
        .filter(F.col("row_count") != F.col("latest.logged_rows"))
        .select(
            *TABLE_KEY,
            F.col("row_count").alias("status_rows"),
            "latest.logged_rows",
            F.col("latest.created").alias("counted_at"),
        )
    )


def _with_context(log: DataFrame, status: DataFrame) -> DataFrame:
    """Add ``table_known``, ``repeated`` and the operation's first START and last END times to each row.

    Hot keys are detected and the log is split only once. Rows with non-hot keys need one shuffle and one sort for all
    of these columns, and the partition count scales with the log to keep task size bounded. Rows with hot keys are
    handled separately, using partial aggregation instead of windows.
    """
    created = F.col("created")
    action = F.col("action")
    bounds = {
        "first_start": F.min(F.when(action == START, created)),
        "last_end": F.max(F.when(action == END, created)),
    }
    hot_keys = HotKeys.of(log, TABLE_KEY, task_rows=ROWS_PER_TASK)
    num_partitions = max(
        log.sparkSession.sparkContext.defaultParallelism,
        math.ceil(hot_keys.estimated_rows / ROWS_PER_TASK),
    )
    registered = (
        status.select(*TABLE_KEY).repartition(num_partitions, *TABLE_KEY).distinct()
    )
    known_tables = disable_broadcast(registered.withColumn("table_known", F.lit(True)))

    def with_window_context(rows: DataFrame) -> DataFrame:
        dedup_keys = [*OPERATION_KEY, "created", "action", "message"]
        first_id = F.min("id").over(Window.partitionBy(*dedup_keys))
        window_cols = {
            name: bound.over(Window.partitionBy(*OPERATION_KEY))
            for name, bound in bounds.items()
        }
        ordered = rows.repartition(num_partitions, *TABLE_KEY).sortWithinPartitions(
            *dedup_keys
        )
        return ordered.withColumns(
            {**window_cols, "repeated": F.col("id") > first_id}
        ).join(known_tables, TABLE_KEY, "left")

    if not hot_keys:
        return with_window_context(log)
    hot_rows = checkpoint_to_parquet(log.filter(hot_keys.holds()))
    operation_bounds = hot_rows.groupBy(*OPERATION_KEY).agg(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    first_ids = disable_broadcast(
        deduplicate_log(hot_rows).select("id", F.lit(False).alias("repeated"))
    )
    enriched = salted_join(
        hot_rows,
        operation_bounds.join(known_tables, TABLE_KEY, "left"),
        OPERATION_KEY,
        ["id"],
    )
    return with_window_context(log.filter(~hot_keys.holds())).unionByName(
        enriched.join(first_ids, "id", "left").fillna(True, "repeated")
    )


def _with_database_known(rows: DataFrame, status: DataFrame, id_col: str) -> DataFrame:
    databases = (
        status.select("schema_name")
        .distinct()
        .withColumn("database_known", F.lit(True))
    )
    return salted_join(
        rows, disable_broadcast(databases), ["schema_name"], [id_col], "left"
    )
