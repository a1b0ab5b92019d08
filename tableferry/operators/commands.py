"""Analyze the exit codes of migration commands. Exit records may be delivered twice; duplicates are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import any_of
from tableferry.functions.flags import all_flags_set
from tableferry.functions.times import hour_start, whole_second
from tableferry.operators.queues import QUEUES
from tableferry.operators.skew import disable_broadcast
from tableferry.schemas import FAIL, TABLE_KEY

# Commands that transfer table data between migration stages.
TRANSFER_COMMANDS = ("dump", "upload", "import")


def succeeded(exit_code_col: str = "exit_code") -> Column:
    """Return a predicate that is true for exit code 0 and false otherwise, including null (a killed command)."""
    return F.col(exit_code_col).eqNullSafe(0)


def failure_records(exits: DataFrame) -> DataFrame:
    """Build a log record for each failed or killed command, using its exit ID as ``source_id``."""
    records = exits.filter(~succeeded()).select(
        F.col("exit_id").alias("source_id"),
        whole_second("finished").alias("created"),
        *TABLE_KEY,
        F.upper("command").alias("category"),
        F.lit(FAIL).alias("action"),
        F.col("error_text").alias("message"),
    )
    return records.distinct()


def failure_rates(exits: DataFrame) -> DataFrame:
    """Compute run, failure and kill counts, failure rate and most frequent first error line per day and command."""
    is_failed = F.col("exit_code") != 0
    runs = exits.select(
        "exit_id",
        F.col("finished").cast("date").alias("exit_date"),
        "command",
        is_failed.alias("failed"),
        F.when(is_failed, F.substring_index("error_text", "\n", 1)).alias("error"),
    ).distinct()
    counts_by_error = runs.groupBy("exit_date", "command", "error").agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failures"),
        F.count_if(F.isnull("failed")).alias("killed"),
    )
    error_sort_key = F.when(F.isnotnull("error"), F.struct(-F.col("runs"), "error"))
    return counts_by_error.groupBy("exit_date", "command").agg(
        *(F.sum(name).alias(name) for name in ("runs", "failures", "killed")),
        ((F.sum("failures") + F.sum("killed")) / F.sum("runs")).alias("failure_rate"),
        F.min(error_sort_key)["error"].alias("top_error"),
    )


def false_completions(status: DataFrame, exits: DataFrame) -> DataFrame:
    """Find uploads and imports that are marked complete although their latest command did not succeed."""
    latest_attempts = (
        exits.filter(F.col("command").isin([queue.name for queue in QUEUES]))
        .groupBy(*TABLE_KEY, F.col("command").alias("stage"))
        .agg(
            F.max(F.struct("finished", "exit_id", "exit_code")).alias("last"),
            F.count_distinct("exit_id").alias("tries"),
        )
    )
    is_marked_done = any_of(
        (F.col("stage") == queue.name) & all_flags_set(queue.done_flag)
        for queue in QUEUES
    )
    return (
        status.join(
            disable_broadcast(latest_attempts.filter(~succeeded("last.exit_code"))),
            TABLE_KEY,
        )
        .filter(is_marked_done)
        .select(
            *TABLE_KEY,
            "stage",
            "last.exit_code",
            "last.finished",
            "tries",
            "error",
            "row_count",
        )
    )


def first_import_results(exits: DataFrame) -> DataFrame:
    """Return whether each table's first import attempt ``failed``."""
    attempt = F.struct("finished", "exit_id", (~succeeded()).alias("failed"))
    imports = exits.filter(F.col("command") == "import")
    return imports.groupBy(*TABLE_KEY).agg(F.min(attempt)["failed"].alias("failed"))


def hourly_throughput(distinct_exits: DataFrame, status: DataFrame) -> DataFrame:
    """Count successes, failures and successfully transferred rows per clock hour and command."""
    counts_by_table = distinct_exits.groupBy(
        hour_start("finished").alias("hour_start"), "command", *TABLE_KEY
    ).agg(
        F.count_if(succeeded()).alias("succeeded"),
        F.count_if(~succeeded()).alias("failed"),
    )
    return (
        counts_by_table.join(status.select(*TABLE_KEY, "row_count"), TABLE_KEY, "left")
        .groupBy("hour_start", "command")
        .agg(
            F.sum("succeeded").alias("succeeded"),
            F.sum("failed").alias("failed"),
            F.sum(F.col("succeeded") * F.coalesce("row_count", F.lit(0))).alias(
                "rows_moved"
            ),
        )
    )
