"""Streaming status, import queue and throughput jobs. Late rows are never dropped, and arrival order does not matter.

Each job stores its checkpoint and results under ``folder``, resumes from there on restart, and returns the
stored result. See ``runner.run`` for the trigger interval ``every``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.operators.commands import TRANSFER_COMMANDS, hourly_throughput
from tableferry.operators.staged_files import ready_for_import
from tableferry.operators.status import (
    is_valid_update,
    get_latest_values,
    merge_latest_values,
)
from tableferry.schemas import TABLE_KEY
from tableferry.session import checkpoint_to_parquet
from tableferry.sources.stored import VersionedTable
from tableferry.streaming.runner import foreach_batch_writer, run
from tableferry.streaming.sinks import (
    DailyPartitionedArchive,
    UpsertSink,
    needs_compaction,
    overwrite_and_vacuum,
)

_HOURLY_TOTALS_SCHEMA = "hour_start timestamp_ntz, command string, succeeded long, failed long, rows_moved long"


def track_status(
    updates: DataFrame, status: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Apply partial updates to the status table, routing invalid updates to ``<folder>/quarantine``.

    The streaming state is one row per table, holding each column's value and the ``seq`` that set it.
    """
    status_sink = UpsertSink(
        VersionedTable(status.sparkSession, folder, "status"), ["id"], status.schema
    )

    def upsert_status(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the whole batch so that all state is committed; the join could otherwise skip part of it.
        status_sink.upsert(
            merge_latest_values(status, checkpoint_to_parquet(batch_df), how="inner")
        )

    status_sink.start_with(status)
    invalid_df = updates.filter(~is_valid_update()).withColumn(
        "reason", F.lit("invalid_flag")
    )
    run(
        foreach_batch_writer(
            get_latest_values(updates), f"{folder}/checkpoint/status", upsert_status
        ).outputMode("update"),
        invalid_df.writeStream.format("parquet").options(
            path=f"{folder}/quarantine",
            checkpointLocation=f"{folder}/checkpoint/quarantine",
        ),
        every=every,
    )
    return status_sink.read()


def queue_imports(
    listing: DataFrame, status: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append each table to the import queue exactly once, when its dump first appears in the bucket listing."""
    queue = VersionedTable(status.sparkSession, folder, "queue")

    def enqueue(batch_df: DataFrame, batch_id: int) -> None:
        queue.append(
            ready_for_import(status, batch_df).join(
                queue.read(), TABLE_KEY, "left_anti"
            )
        )
        if needs_compaction(queue):
            overwrite_and_vacuum(queue, queue.read())

    queue.create(ready_for_import(status, listing).schema)
    run(foreach_batch_writer(listing, f"{folder}/checkpoint", enqueue), every=every)
    return queue.read()


def total_by_hour(
    exits: DataFrame, status: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain hourly totals of dump, upload and import commands; each batch recomputes only the affected hours."""
    spark = status.sparkSession
    transfers_df = exits.filter(F.col("command").isin(*TRANSFER_COMMANDS)).drop(
        "error_text"
    )
    archive = DailyPartitionedArchive(
        spark, f"{folder}/exits", transfers_df.schema, "finished"
    )
    totals_sink = UpsertSink(
        VersionedTable(spark, folder, "totals"),
        ["hour_start", "command"],
        _HOURLY_TOTALS_SCHEMA,
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        hours = archive.hours_of(batch_df)
        archive.add_new(batch_df.distinct(), ["exit_id"], hours)
        totals_sink.upsert(hourly_throughput(archive.read(hours), status))

    run(
        foreach_batch_writer(transfers_df, f"{folder}/checkpoint", update_totals),
        every=every,
    )
    return totals_sink.read()
