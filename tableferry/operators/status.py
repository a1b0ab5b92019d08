"""Status table transformations: partial updates, failure handling, resets and constraint validation."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import any_of, first_label, explode_labels
from tableferry.functions.flags import any_flag_set, all_flags_set
from tableferry.functions.names import is_blank
from tableferry.operators.ordering import NearestNonNull, with_running_aggregates
from tableferry.operators.queues import QUEUES
from tableferry.operators.skew import hot_key_join
from tableferry.schemas import (
    DONE_FLAG_BY_RUNNING_FLAG,
    FLAGS,
    MAX_NAME_LENGTH,
    STATUS_SCHEMA,
    STATUS_UPDATES_SCHEMA,
    STATUS_VALUE_COLUMNS,
    TABLE_KEY,
)
from tableferry.session import checkpoint_to_parquet

# Flag values to set when a table fails. A fatal failure ends the job, so the running flags are preserved to show
# where it stopped. After a recoverable failure the job continues, so the running flags must be cleared.
FATAL_FAILURE_FLAGS = {"error": "Y"}
RECOVERABLE_FAILURE_FLAGS = {
    **dict.fromkeys(DONE_FLAG_BY_RUNNING_FLAG, "N"),
    **FATAL_FAILURE_FLAGS,
}


def is_valid_update() -> Column:
    """Check that every flag is assigned ('Y', 'N') or unchanged ('', null); any other value invalidates the update."""
    return F.expr(
        " AND ".join(f"coalesce({flag}, '') IN ('Y', 'N', '')" for flag in FLAGS)
    )


def get_latest_values(updates: DataFrame) -> DataFrame:
    """Return the latest value set by valid updates per table and column, as ``new_<column>``. Supports streaming."""
    latest_exprs = (
        F.expr(f"max_by({name}, if({name} IS NULL, NULL, seq)) AS new_{name}")
        for name in STATUS_VALUE_COLUMNS
    )
    return (
        _with_boolean_flags(updates.filter(is_valid_update()))
        .groupBy(*TABLE_KEY)
        .agg(*latest_exprs)
    )


def merge_latest_values(
    status: DataFrame, latest_values: DataFrame, how: str = "left"
) -> DataFrame:
    """Merge the output of ``get_latest_values`` into the status rows; ``how='inner'`` keeps only matched rows."""
    flag_exprs = (
        f"coalesce({_boolean_to_flag_sql(f'new_{flag}')}, {flag}) AS {flag}"
        for flag in FLAGS
    )
    row_count_expr = "coalesce(new_row_count, row_count) AS row_count"
    return status.join(latest_values, TABLE_KEY, how).selectExpr(
        "id", *TABLE_KEY, *flag_exprs, row_count_expr
    )


def apply_updates(status: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all valid updates in ``seq`` order. Updates for unknown tables do not insert rows."""
    return merge_latest_values(status, get_latest_values(updates))


def find_rejected_updates(status: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates that ``apply_updates`` skips, with a rejection ``reason``."""
    known_tables = status.select(*TABLE_KEY).distinct().withColumn("known", F.lit(True))
    reason = first_label(
        {"invalid_flag": ~is_valid_update(), "unknown_table": F.isnull("known")}
    )
    return (
        hot_key_join(
            checkpoint_to_parquet(updates.distinct()),
            known_tables,
            TABLE_KEY,
            ["seq"],
            "left",
        )
        .select(*STATUS_UPDATES_SCHEMA.names, reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def build_status_history(status: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each table's full state after every valid update, with the ``seq`` that supersedes that state."""
    flag_exprs = (f"if({flag} = '', NULL, {flag}) AS {flag}" for flag in FLAGS)
    valid_updates = (
        updates.filter(is_valid_update())
        .selectExpr("seq", *TABLE_KEY, *flag_exprs, "row_count")
        .distinct()
    )
    # A status row has a null seq, so it sorts first and provides the initial value of every column.
    history = with_running_aggregates(
        checkpoint_to_parquet(valid_updates).unionByName(
            status, allowMissingColumns=True
        ),
        TABLE_KEY,
        ["seq"],
        before={
            f"old_{name}": NearestNonNull(name)
            for name in ["id", *STATUS_VALUE_COLUMNS]
        },
        after={"next_seq": NearestNonNull("seq")},
    )
    current_values = {
        name: f"coalesce({name}, old_{name})" for name in STATUS_VALUE_COLUMNS
    }
    return history.filter("seq IS NOT NULL AND old_id IS NOT NULL").selectExpr(
        "seq",
        *TABLE_KEY,
        " || ".join(current_values[flag] for flag in FLAGS) + " AS state",
        current_values["row_count"] + " AS row_count",
        " OR ".join(f"{value} <> old_{name}" for name, value in current_values.items())
        + " AS changed",
        "next_seq",
    )


def mark_failures(status: DataFrame, command_exits: DataFrame) -> DataFrame:
    """Set the failure flags on tables with failed commands, and add a per-table ``failures`` count."""
    failures = (
        command_exits.filter((F.col("table_name") != "") & (F.col("exit_code") != 0))
        .groupBy(*TABLE_KEY)
        .agg(
            F.count_distinct("exit_id").alias("failures"),
            F.bool_or(F.col("command").isin([queue.name for queue in QUEUES])).alias(
                "survivable"
            ),
        )
    )
    updated_status = status.join(failures, TABLE_KEY, "left")
    for condition, flags in (
        (F.isnotnull("failures"), FATAL_FAILURE_FLAGS),
        (F.col("survivable"), RECOVERABLE_FAILURE_FLAGS),
    ):
        updated_status = updated_status.withColumns(
            {flag: _set_if(condition, flag, value) for flag, value in flags.items()}
        )
    return updated_status.select(
        *STATUS_SCHEMA.names, F.coalesce("failures", F.lit(0)).alias("failures")
    )


def requeue(status: DataFrame) -> DataFrame:
    """Reset interrupted and failed tables so that jobs retry them; ``requeued`` marks those rows.

    A failed table with no running stage may have been wrongly flagged as done, so its last transfer is retried.
    """
    is_interrupted = any_flag_set(*DONE_FLAG_BY_RUNNING_FLAG)
    is_failed_and_idle = all_flags_set("error") & ~is_interrupted
    reset_conditions = {
        flag: all_flags_set(running)
        for running, done in DONE_FLAG_BY_RUNNING_FLAG.items()
        for flag in (running, done)
    }
    reset_conditions["imported"] |= is_failed_and_idle & all_flags_set("imported")
    reset_conditions["uploaded"] |= is_failed_and_idle & ~all_flags_set("imported")
    reset_conditions["error"] = is_interrupted | all_flags_set("error")
    reset_exprs = {
        flag: _set_if(condition, flag, "N")
        for flag, condition in reset_conditions.items()
    }
    return status.withColumns({**reset_exprs, "requeued": reset_conditions["error"]})


def resume_stage() -> Column:
    """Return a table's first unfinished stage, or null if all stages are complete."""
    return first_label(
        {
            "dump": ~all_flags_set("dumped", "compressed"),
            "upload": ~all_flags_set("uploaded"),
            "import": ~all_flags_set("imported"),
        }
    )


def find_constraint_violations(status: DataFrame) -> DataFrame:
    """Return one row per status row and violated rule, covering constraints that file storage cannot enforce."""
    stages = list(DONE_FLAG_BY_RUNNING_FLAG.items())
    rules = {
        "bad_flag": any_of(
            F.expr(f"coalesce({flag}, '') NOT IN ('Y', 'N')") for flag in FLAGS
        ),
        "bad_name": any_of(
            is_blank(name) | (F.length(name) > MAX_NAME_LENGTH) for name in TABLE_KEY
        ),
        "negative_rows": F.col("row_count") < 0,
        "running_and_done": any_of(all_flags_set(*flags) for flags in stages),
        "skipped_stage": any_of(
            any_flag_set(*flags) & ~all_flags_set(prev_done_flag)
            for (_, prev_done_flag), flags in pairwise(stages)
        ),
    }
    return explode_labels(status, "rule", rules).select("id", "rule", *TABLE_KEY)


def _with_boolean_flags(updates: DataFrame) -> DataFrame:
    """Convert flags to booleans (null means unchanged); fixed-width values allow hash aggregation with small state."""
    flag_exprs = (f"if({flag} = '', NULL, {flag} = 'Y') AS {flag}" for flag in FLAGS)
    return updates.selectExpr("seq", *TABLE_KEY, *flag_exprs, "row_count")


def _boolean_to_flag_sql(boolean_expr: str) -> str:
    return f"CASE {boolean_expr} WHEN true THEN 'Y' WHEN false THEN 'N' END"


def _set_if(condition: Column, flag: str, value: str) -> Column:
    return F.when(condition, value).otherwise(F.col(flag))
