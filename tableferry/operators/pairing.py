"""Pair the START and END events of the operation log to compute durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import all_of, first_label
from tableferry.functions.names import blank_to_empty, is_blank
from tableferry.functions.times import (
    format_duration,
    micros_between,
    period_number,
    add_seconds,
    seconds_between,
)
from tableferry.operators.ordering import (
    NearestNonNull,
    RunningSum,
    with_running_aggregates,
)
from tableferry.operators.skew import (
    hot_key_join,
    build_bloom_filter,
    salted_join,
    two_sided_salted_join,
    with_group_aggregates,
)
from tableferry.schemas import END, OPERATION_KEY, START

_BOUNDS_PER_PERIOD = 8


def table_events(log: DataFrame, *categories: str) -> DataFrame:
    """Return the table-level START and END events, optionally filtered to the given categories."""
    events = _filter_start_end_events(log).filter(~is_blank("table_name"))
    return events.filter(F.col("category").isin(*categories)) if categories else events


def operations(log: DataFrame, *categories: str) -> DataFrame:
    """Return one row per finished table operation, with its earliest START and the earliest END at or after it."""
    return _first_spans(table_events(log, *categories), OPERATION_KEY)


def table_summary(log: DataFrame) -> DataFrame:
    """Return the start, end and duration of every table's count, dump, upload and import."""
    return _with_time_taken(operations(log))


def database_summary(log: DataFrame) -> DataFrame:
    """Return the start, end and wall time of every database's runs; a restarted run is timed from its first START."""
    return _with_time_taken(
        _first_spans(
            _filter_start_end_events(log).filter(is_blank("table_name")),
            ["schema_name", "category"],
        )
    )


def all_event_pairs(log: DataFrame) -> DataFrame:
    """Pair every START with every END of the same operation or run at or after it.

    The result grows quadratically with an operation's retries, which is why no report is built on it.
    """
    events = log.withColumn("table_name", blank_to_empty("table_name"))
    return pair_events_within(events, events)


def pair_events_within(
    start_rows: DataFrame, end_rows: DataFrame, within_seconds: int | None = None
) -> DataFrame:
    """Pair the STARTs in ``start_rows`` with the matching ENDs in ``end_rows`` at most ``within_seconds`` later."""
    starts = _select_action_events(start_rows, START, "start")
    ends = _select_action_events(end_rows, END, "end")
    join_keys = OPERATION_KEY
    in_range = F.col("end_time") >= F.col("start_time")
    if within_seconds is not None:
        # Bin the range join by period. The few ENDs near the start of a period are replicated to the previous one.
        period_seconds = _BOUNDS_PER_PERIOD * within_seconds
        end_periods = (
            period_number(ts, period_seconds)
            for ts in ("end_time", add_seconds("end_time", -within_seconds))
        )
        starts = starts.withColumn(
            "period", period_number("start_time", period_seconds)
        )
        ends = ends.withColumn(
            "period", F.explode(F.array_distinct(F.array(*end_periods)))
        )
        join_keys = [*join_keys, "period"]
        in_range &= F.col("end_time") <= add_seconds("start_time", within_seconds)
    return (
        two_sided_salted_join(starts, ends, join_keys, "start_id", "end_id")
        .filter(in_range)
        .select(
            "start_id",
            "end_id",
            *OPERATION_KEY,
            seconds_between("start_time", "end_time").alias("seconds_taken"),
        )
    )


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in their id, keeping the smallest id."""
    return log.groupBy(*(name for name in log.columns if name != "id")).agg(
        F.min("id").alias("id")
    )


def attempts(log: DataFrame) -> DataFrame:
    """Return one row per START of a table operation, with its attempt number, next END and outcome."""
    events = with_running_aggregates(
        table_events(log).select("id", *OPERATION_KEY, "created", "action"),
        OPERATION_KEY,
        ["created", "id"],
        before={"earlier_starts": RunningSum((F.col("action") == START).cast("int"))},
        after={
            "end_time": NearestNonNull(_action_time(END)),
            "next_action": NearestNonNull("action"),
        },
    )
    next_action = F.col("next_action")
    return events.filter(F.col("action") == START).select(
        F.col("id").alias("start_id"),
        *OPERATION_KEY,
        (F.col("earlier_starts") + 1).alias("attempt"),
        F.col("created").alias("start_time"),
        "end_time",
        seconds_between("created", "end_time").alias("seconds_taken"),
        first_label(
            {"finished": next_action == END, "aborted": next_action == START}, "open"
        ).alias("outcome"),
    )


def find_unmatched_starts(
    start_rows: DataFrame, end_rows: DataFrame, within_seconds: int
) -> DataFrame:
    """Return the START rows not followed by an END of the same operation within ``within_seconds``.

    Events are binned into periods of that length. A START is matched by the last END of its own period or the
    first END of the next, so it joins to at most one row regardless of the number of retries.
    """
    period = period_number("created", within_seconds)
    ends = end_rows.filter(F.col("action") == END).select(
        *OPERATION_KEY,
        "created",
        F.posexplode(F.array(period, period - 1)).alias("periods_ahead", "period"),
    )
    ends_by_period = ends.groupBy(*OPERATION_KEY, "period").agg(
        F.max(F.when(F.col("periods_ahead") == 0, F.col("created"))).alias("last_end"),
        F.min(F.when(F.col("periods_ahead") == 1, F.col("created"))).alias("next_end"),
    )
    starts = start_rows.filter(F.col("action") == START).withColumn("period", period)
    is_matched = (F.col("last_end") >= F.col("created")) | (
        F.col("next_end") <= add_seconds("created", within_seconds)
    )
    return (
        hot_key_join(starts, ends_by_period, [*OPERATION_KEY, "period"], ["id"], "left")
        .filter(~F.coalesce(is_matched, F.lit(False)))
        .select(*start_rows.columns)
    )


def compact_events(events: DataFrame) -> DataFrame:
    """Keep only the START and END events that can still affect ``operations``, allowing for late-arriving rows.

    These are an operation's earliest START, the earliest END at or after it, and the ENDs before it, one of which a
    late-arriving START might match.
    """
    is_compactable = (F.col("action") == START) | (F.col("created") >= F.col("start"))
    return (
        with_group_aggregates(events, OPERATION_KEY, start=F.min(_action_time(START)))
        .groupBy(
            *OPERATION_KEY,
            "action",
            F.when(is_compactable, None).otherwise(F.col("created")),
        )
        .agg(F.min_by("id", "created").alias("id"), F.min("created").alias("created"))
        .select("id", "created", *OPERATION_KEY, "action")
    )


def _first_spans(events: DataFrame, keys: list[str]) -> DataFrame:
    """Find each key's earliest START and the earliest END at or after it, without generating all pairs.

    One aggregation resolves every key whose first END is not before its first START. Only out-of-order keys need a
    second pass over their END rows, and a Bloom filter keeps nearly all other ENDs out of that shuffle.
    """
    # Apply the not-null filter implied by the join below up front, so both uses of the bounds share one shuffle.
    events = events.filter(all_of(F.isnotnull(key) for key in keys))
    bounds = events.groupBy(*keys).agg(
        F.min(_action_time(START)).alias("start_time"),
        F.min(_action_time(END)).alias("end_time"),
    )
    in_order = F.col("end_time") >= F.col("start_time")
    out_of_order = bounds.filter(~in_order).drop("end_time")
    ends = events.filter(
        (F.col("action") == END) & build_bloom_filter(out_of_order, keys)
    ).select(*keys, "id", "created")
    corrected = (
        salted_join(ends, out_of_order, keys, ["id"])
        .filter(F.col("created") >= F.col("start_time"))
        .groupBy(*keys, "start_time")
        .agg(F.min("created").alias("end_time"))
    )
    spans = bounds.filter(in_order).unionByName(corrected)
    return spans.withColumn("seconds_taken", seconds_between("start_time", "end_time"))


def _filter_start_end_events(log: DataFrame) -> DataFrame:
    return log.filter(F.col("action").isin(START, END))


def _action_time(action: str) -> Column:
    return F.when(F.col("action") == action, F.col("created"))


def _select_action_events(log: DataFrame, action: str, prefix: str) -> DataFrame:
    events = log.filter(F.col("action") == action)
    return events.select(
        *OPERATION_KEY,
        F.col("id").alias(f"{prefix}_id"),
        F.col("created").alias(f"{prefix}_time"),
    )


def _with_time_taken(spans: DataFrame) -> DataFrame:
    with_micros = spans.withColumn(
        "time_taken", micros_between("start_time", "end_time")
    )
    return with_micros.withColumn(
        "time_taken", format_duration("time_taken", decimals=6)
    )
