"""Query the status table for the pending, running and remaining work in each database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import first_label
from tableferry.functions.flags import no, all_flags_set
from tableferry.functions.numbers import trunc_div
from tableferry.operators.ordering import with_row_number
from tableferry.schemas import FLAGS


@dataclass(frozen=True)
class Queue:
    """A stage downstream of the dump, defined by its own flags and its prerequisite done flags."""

    name: str
    running_flag: str
    done_flag: str
    needs: tuple[str, ...]

    def eligible(self) -> Column:
        """True for a table that is ready for this stage."""
        return all_flags_set(*self.needs) & no(
            "error", self.running_flag, self.done_flag
        )

    def running(self) -> Column:
        """True for a table that this stage is processing."""
        return all_flags_set(self.running_flag) & no("error")


UPLOADS = Queue("upload", "uploading", "uploaded", needs=("dumped", "compressed"))
IMPORTS = Queue(
    "import", "importing", "imported", needs=("dumped", "compressed", "uploaded")
)
QUEUES = (UPLOADS, IMPORTS)


def needs_dump() -> Column:
    """True for a table that is neither dumped nor being dumped, regardless of its error flag."""
    return ~all_flags_set("dumping") & no("dumped")


def first_running_value(running_flag: str, value_col: str) -> Column:
    """Return an aggregate that selects ``value_col`` from the lowest-id row with ``running_flag`` set."""
    return F.min_by(value_col, F.when(all_flags_set(running_flag), F.col("id")))


def pending_dumps(status: DataFrame) -> DataFrame:
    """Return each database's tables that still need dumping, numbered by ascending row count."""
    pending = status.filter(needs_dump()).select(
        "id", "schema_name", "table_name", "row_count"
    )
    return with_row_number(
        pending, ["schema_name"], ["row_count", "id"], "queue_position"
    ).drop("id")


def in_progress_counts(status: DataFrame) -> DataFrame:
    """Count the running uploads and imports per database, and flag whether another may start."""
    running_counts = {queue.name: F.count_if(queue.running()) for queue in QUEUES}
    return status.groupBy("schema_name").agg(
        *(count.alias(f"{name}s_running") for name, count in running_counts.items()),
        *((count == 0).alias(f"may_{name}") for name, count in running_counts.items()),
    )


def get_next_tables(status: DataFrame, queue: Queue) -> DataFrame:
    """Return each database's smallest eligible table, and whether the stage is free to start it."""
    candidates = (
        status.filter(queue.eligible() | queue.running())
        .groupBy("schema_name")
        .agg(
            F.min(
                F.when(queue.eligible(), F.struct("row_count", "id", "table_name"))
            ).alias("next"),
            F.count_if(queue.eligible()).alias("eligible_tables"),
            (F.count_if(queue.running()) == 0).alias("may_start"),
        )
    )
    return candidates.filter(F.col("eligible_tables") > 0).select(
        "schema_name",
        "next.table_name",
        "next.row_count",
        "eligible_tables",
        "may_start",
    )


def remaining_counts(status: DataFrame) -> DataFrame:
    """Count the remaining uploads and imports per database, and how many of them are blocked by an error."""
    pending = {queue.name: no(queue.done_flag) for queue in QUEUES}
    return status.groupBy("schema_name").agg(
        *(
            F.count_if(is_pending).alias(f"{name}s_left")
            for name, is_pending in pending.items()
        ),
        *(
            (F.count_if(is_pending) == 0).alias(f"{name}_done")
            for name, is_pending in pending.items()
        ),
        *(
            F.count_if(is_pending & all_flags_set("error")).alias(f"{name}s_stuck")
            for name, is_pending in pending.items()
        ),
    )


def has_pending_tables(status: DataFrame, queue: Queue) -> bool:
    """Return whether a stage should keep waiting: a table may still reach it, or none is registered yet.

    Failed tables are excluded. Once a dump has failed, so are tables whose dump has not started.
    """
    is_pending = no(queue.done_flag, "error")
    dump_failed = F.count_if(all_flags_set("error") & no("dumped")) > 0
    pending_count = F.when(
        dump_failed, F.count_if(is_pending & ~needs_dump())
    ).otherwise(F.count_if(is_pending))
    return status.agg((F.count("*") == 0) | (pending_count > 0)).first()[0]


def get_running_tables(status: DataFrame, running_flag: str) -> DataFrame:
    """Return the table that a stage is processing in each database, or nulls if there is none."""
    return status.groupBy("schema_name").agg(
        *(
            first_running_value(running_flag, name).alias(name)
            for name in ("table_name", "row_count")
        )
    )


def progress_funnel(status: DataFrame) -> DataFrame:
    """Count tables and rows by database and phase; totals across all databases have a null ``schema_name``."""
    phase = first_label(
        {flag: all_flags_set(flag) for flag in reversed(FLAGS)}, "waiting"
    )
    per_database = status.groupBy("schema_name", phase.alias("phase")).agg(
        F.count("*").alias("table_count"), F.sum("row_count").alias("total_rows")
    )
    funnel = per_database.groupingSets(
        [["schema_name", "phase"], ["phase"]], "schema_name", "phase"
    ).agg(
        F.sum("table_count").alias("table_count"),
        F.sum("total_rows").alias("total_rows"),
    )
    # Each window partition holds only one row per phase.
    total_tables = F.sum("table_count").over(Window.partitionBy("schema_name"))
    return funnel.withColumn("table_share", F.col("table_count") / total_tables)


def assign_import_lanes(status: DataFrame, num_lanes: int = 4) -> DataFrame:
    """Assign each database's remaining imports, sorted by size, round-robin to parallel import lanes.

    Lanes differ in table count by at most one, and in row count by at most the size of the largest table.
    """
    pending = status.filter(no("imported", "error")).select(
        "id", "schema_name", "table_name", "row_count"
    )
    queue_index = F.col("position") - 1
    return with_row_number(
        pending, ["schema_name"], ["row_count", "id"], "position"
    ).select(
        "schema_name",
        "table_name",
        "row_count",
        (queue_index % num_lanes + 1).cast("int").alias("lane"),
        (trunc_div(queue_index, num_lanes) + 1).alias("lane_position"),
    )
