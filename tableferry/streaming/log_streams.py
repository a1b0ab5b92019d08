"""Streaming jobs over the operation log. Late rows are never dropped, and arrival order does not matter.

Each job stores its checkpoint and results under ``folder``, resumes from there on restart, and returns the
stored result. See ``runner.run`` for the trigger interval ``every``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.times import epoch_micros, add_seconds
from tableferry.operators import pairing, reports
from tableferry.operators.skew import hot_key_join
from tableferry.schemas import END, IMPORT_DATA, OPERATION_KEY, START, TABLE_KEY
from tableferry.session import ScratchSpace
from tableferry.sources.stored import VersionedTable
from tableferry.streaming.runner import foreach_batch_writer, run
from tableferry.streaming.sinks import (
    AppendSink,
    DailyPartitionedArchive,
    UpsertSink,
    around,
    to_epoch_hour,
    needs_compaction,
    get_last_write_metadata,
    note,
    overwrite_and_vacuum,
)

SECONDS_PER_DAY = 86_400

# Number of hash buckets for stored events, keyed by table. A batch reads only the buckets of its own tables.
_TABLE_RANGES = 4096

_EVENT_COLUMNS = ["id", "created", *OPERATION_KEY, "action"]
_PAIRS_SCHEMA = "start_id long, end_id long, schema_name string, table_name string, category string, seconds_taken long"
_ESTIMATES_SCHEMA = "schema_name string, imported_tables long, imported_seconds long, remaining_tables long, seconds_remaining double"


def archive_log(log: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Archive the log to ``<folder>/archive/log_date=<day>``, deduplicating on all columns except ``id``."""
    dedup_cols = [name for name in log.columns if name != "id"]
    archive = DailyPartitionedArchive(
        log.sparkSession, f"{folder}/archive", log.schema, "created", day="log_date"
    )

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.add_new(
            pairing.deduplicate_log(batch_df), dedup_cols, archive.hours_of(batch_df)
        )

    run(foreach_batch_writer(log, f"{folder}/checkpoint", archive_batch), every=every)
    return archive.read()


def pair_operations(
    log: DataFrame,
    folder: str,
    within_seconds: int = SECONDS_PER_DAY,
    every: str | None = None,
) -> DataFrame:
    """Match STARTs to ENDs at most ``within_seconds`` later, appending each pair once both events have arrived."""
    events_df = pairing.table_events(log).select(*_EVENT_COLUMNS)
    archive = DailyPartitionedArchive(
        log.sparkSession, f"{folder}/marks", events_df.schema, "created"
    )
    pairs_sink = AppendSink(
        VersionedTable(log.sparkSession, folder, "pairs"), _PAIRS_SCHEMA
    )

    def find_new_pairs(new_df: DataFrame, archived_df: DataFrame) -> DataFrame:
        new_start_pairs_df = pairing.pair_events_within(
            new_df, new_df.unionByName(archived_df), within_seconds
        )
        return new_start_pairs_df.unionByName(
            pairing.pair_events_within(archived_df, new_df, within_seconds)
        )

    def pair_batch(batch_df: DataFrame, batch_id: int) -> None:
        hours = archive.hours_of(batch_df)
        archived_df = archive.read(
            around(hours, within_seconds, within_seconds)
        ).select(*_EVENT_COLUMNS)
        # Write the pairs first, so that events are archived only after their pairs are committed.
        pairs_sink.append(find_new_pairs(batch_df, archived_df), batch_id)
        archive.add_new(batch_df, ["id"], hours)

    run(
        foreach_batch_writer(events_df, f"{folder}/checkpoint", pair_batch), every=every
    )
    return pairs_sink.read()


def alert_on_stalls(
    log: DataFrame, folder: str, patience_seconds: int = 600, every: str | None = None
) -> DataFrame:
    """Maintain alerts for STARTs with no END within ``patience_seconds``, once event time passes their deadline.

    An alert is retracted if an END within the deadline arrives late. Events and alerts are partitioned by day. A batch
    reads only the hours its rows can affect and those with newly expired deadlines, and appends only the changes.
    """
    spark = log.sparkSession
    events_df = log.select(*_EVENT_COLUMNS)
    is_start = F.col("action") == START
    is_end = F.col("action") == END
    is_withdrawn = F.col("withdrawn")
    event_archive = DailyPartitionedArchive(
        spark, f"{folder}/marks", events_df.schema, "created"
    )
    alert_archive = DailyPartitionedArchive(
        spark,
        f"{folder}/alerts",
        events_df.withColumn("withdrawn", F.lit(False)).schema,
        "created",
    )
    watermark_table = VersionedTable(spark, folder, "clock")

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark = get_last_write_metadata(watermark_table, "micros")
        watermark = batch_df.agg(
            F.greatest(epoch_micros(F.max("created")), F.lit(prev_watermark))
        ).first()[0]
        if watermark is None:
            return
        new_events_df = pairing.table_events(batch_df)
        # A replayed batch appends duplicate events, which does not change whether a START is matched.
        event_archive.append(new_events_df)
        hours = around(
            {
                *event_archive.hours_of(new_events_df),
                to_epoch_hour(watermark if prev_watermark is None else prev_watermark),
            },
            patience_seconds,
            0,
        )
        due_starts_df = event_archive.read(hours).filter(
            is_start
            & (epoch_micros(add_seconds("created", patience_seconds)) < watermark)
        )
        ends_df = event_archive.read(around(hours, 0, patience_seconds)).filter(is_end)
        stalled_df = pairing.find_unmatched_starts(
            due_starts_df, ends_df, patience_seconds
        ).withColumn("stalled", F.lit(True))
        merged = stalled_df.unionByName(
            alert_archive.read(hours), allowMissingColumns=True
        ).groupBy(*_EVENT_COLUMNS)
        merged = merged.agg(
            F.max(is_withdrawn).alias("stored"),
            (F.count("stalled") == 0).alias("withdrawn"),
        )
        alert_archive.append(
            merged.filter(~is_withdrawn.eqNullSafe(F.col("stored"))).drop("stored")
        )
        note(watermark_table, micros=watermark)

    run(
        foreach_batch_writer(events_df, f"{folder}/checkpoint", update_alerts),
        every=every,
    )
    active_alerts_df = (
        alert_archive.read()
        .groupBy(*_EVENT_COLUMNS)
        .agg(F.max(is_withdrawn).alias("withdrawn"))
        .filter(~is_withdrawn)
    )
    time_cols = F.col("created").alias("start_time"), add_seconds(
        "created", patience_seconds
    ).alias("deadline")
    return active_alerts_df.select(
        F.col("id").alias("start_id"), *OPERATION_KEY, *time_cols
    )


def estimate_remaining(
    log: DataFrame, status: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain each database's estimated remaining import time; a late START or END updates the affected import.

    State holds only the events that can still affect an import, usually two per table. A batch pairs events for only
    its own tables, with and without the new rows, and adds the delta to the per-database totals.
    """
    spark = log.sparkSession
    events_df = pairing.table_events(log, IMPORT_DATA).select(*_EVENT_COLUMNS)
    state_table = VersionedTable(spark, folder, "marks")
    estimates_table = VersionedTable(spark, folder, "estimates")
    estimates_sink = UpsertSink(estimates_table, ["schema_name"], _ESTIMATES_SCHEMA)
    total_cols = ["imported_tables", "imported_seconds"]

    def compact_and_bucket(df: DataFrame, batch_id: int) -> DataFrame:
        state_cols = {
            "range": F.pmod(F.hash(*TABLE_KEY), F.lit(_TABLE_RANGES)),
            "batch": F.lit(batch_id).cast("long"),
        }
        return (
            pairing.compact_events(df)
            .withColumns(state_cols)
            .sortWithinPartitions("range")
        )

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return pairing.operations(df).select(
            *TABLE_KEY, F.lit(sign), sign * F.col("seconds_taken")
        )

    def update_estimates(batch_df: DataFrame, batch_id: int) -> None:
        if get_last_write_metadata(estimates_table, "batch", -1) >= batch_id:
            return
        batch_keys_df = (
            state_table.append(compact_and_bucket(batch_df, batch_id))
            .read()
            .select(*TABLE_KEY, "range")
            .distinct()
        )
        bucket_ids = (
            ", ".join(
                str(row.range)
                for row in batch_keys_df.select("range").distinct().collect()
            )
            or "NULL"
        )
        with ScratchSpace(spark) as scratch:
            candidates_df = state_table.read().filter(f"range IN ({bucket_ids})")
            affected_df = scratch.written(
                hot_key_join(
                    candidates_df, batch_keys_df, TABLE_KEY, ["id"], "left_semi"
                )
            )
            deltas_df = compute_deltas(affected_df, 1).union(
                compute_deltas(affected_df.filter(F.col("batch") < batch_id), -1)
            )
            deltas_df = (
                deltas_df.toDF(*TABLE_KEY, *total_cols)
                .join(status.select(*TABLE_KEY), TABLE_KEY)
                .drop("table_name")
            )
            prev_totals_df = estimates_sink.read().join(
                batch_keys_df.select("schema_name").distinct(), "schema_name"
            )
            totals = deltas_df.union(prev_totals_df.select(*deltas_df.columns)).groupBy(
                "schema_name"
            )
            totals = totals.agg(*(F.sum(name).alias(name) for name in total_cols))
            estimates_sink.upsert(
                reports.eta_from_totals(totals, status), batch=batch_id
            )
        if needs_compaction(state_table):
            overwrite_and_vacuum(
                state_table, compact_and_bucket(state_table.read(), batch_id)
            )

    run(
        foreach_batch_writer(events_df, f"{folder}/checkpoint", update_estimates),
        every=every,
    )
    return estimates_sink.read()


def archive_totals(archive_df: DataFrame) -> DataFrame:
    """Summarize the log archive by day and category."""
    return archive_df.groupBy("log_date", "category").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("schema_name").alias("database_count"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
    )
