"""Migration timing analysis: duration statistics, waits between stages, concurrency and ETA accuracy.

``operations`` arguments come from ``pairing``, ``imports`` from ``reports.finished_imports``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.times import micros_between, seconds_between
from tableferry.operators import pairing
from tableferry.operators.ordering import (
    NearestNonNull,
    RunningSum,
    exact_medians,
    with_running_aggregates,
)
from tableferry.operators.skew import HotKeys, salted_join
from tableferry.schemas import (
    DUMP_DATA,
    IMPORT_DATA,
    OPERATION_KEY,
    TABLE_KEY,
    UPLOAD_DATA,
)
from tableferry.session import checkpoint_to_parquet

STAGES = (DUMP_DATA, UPLOAD_DATA, IMPORT_DATA)

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def duration_percentiles(operations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate duration percentiles in seconds per category, within ``1 / accuracy`` of the true rank."""
    duration_stats = operations.groupBy("category").agg(
        F.count("*").alias("operations"),
        F.percentile_approx(
            "seconds_taken", list(_PERCENTILES.values()), accuracy
        ).alias("levels"),
        F.max("seconds_taken").alias("max_seconds"),
    )
    percentile_cols = [
        F.col("levels")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return duration_stats.select(
        "category", "operations", *percentile_cols, "max_seconds"
    )


def fit_import_time_regression(imports: DataFrame) -> DataFrame:
    """Fit a least-squares regression of import seconds on row count per database, and compute their correlation."""
    rows_col = "row_count"
    seconds_col = "seconds_taken"

    def has_variance(col_name: str) -> Column:
        # Comparing min and max is exact, whereas the floating-point variance of equal values may be nonzero.
        return F.min(col_name) < F.max(col_name)

    correlation = F.try_divide(
        F.covar_pop(rows_col, seconds_col),
        F.stddev_pop(rows_col) * F.stddev_pop(seconds_col),
    )
    slope = F.when(
        has_variance(seconds_col), F.regr_slope(seconds_col, rows_col)
    ).otherwise(0.0)
    return imports.groupBy("schema_name").agg(
        F.count("*").alias("imports"),
        F.when(has_variance(rows_col) & has_variance(seconds_col), correlation).alias(
            "correlation"
        ),
        F.when(has_variance(rows_col), slope).alias("seconds_per_row"),
        F.when(
            has_variance(rows_col), F.avg(seconds_col) - slope * F.avg(rows_col)
        ).alias("fixed_seconds"),
    )


def slow_small_imports(imports: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Return imports that exceeded ``threshold_seconds`` despite a row count at or below their database's median."""
    imports = checkpoint_to_parquet(
        imports.select(*TABLE_KEY, "row_count", "seconds_taken")
    )
    medians = exact_medians(
        imports,
        ["schema_name"],
        {"median_rows": "row_count", "median_seconds": "seconds_taken"},
    )
    slow_imports = imports.filter(F.col("seconds_taken") > threshold_seconds)
    return salted_join(slow_imports, medians, ["schema_name"], ["table_name"]).filter(
        F.col("row_count") <= F.col("median_rows")
    )


def retry_overhead(log: DataFrame) -> DataFrame:
    """Compute retry counts and unreported retry time for each database and category that had retries.

    Duplicate log rows do not count as retries. Reports measure an operation up to its first END, however many times
    it was started, so ``retry_seconds`` only includes finished attempts that started at or after that END.
    """
    events = checkpoint_to_parquet(
        pairing.deduplicate_log(pairing.table_events(log)).drop("message")
    )
    first_end_times = pairing.operations(events).select(
        *OPERATION_KEY, F.col("end_time").alias("first_end")
    )
    attempts = HotKeys.of(events, OPERATION_KEY).join(
        pairing.attempts(events), first_end_times, ["start_id"], "left"
    )
    is_retry = F.col("attempt") > 1
    is_unreported = F.col("start_time") >= F.col("first_end")
    finished_seconds = F.when(
        F.col("outcome") == "finished", F.col("seconds_taken")
    ).otherwise(0)
    totals = attempts.groupBy("schema_name", "category").agg(
        F.count_if(F.col("attempt") == 2).alias("retried_tables"),
        F.count_if(is_retry).alias("retries"),
        F.max("attempt").alias("most_attempts"),
        F.sum(F.when(is_unreported, finished_seconds).otherwise(0)).alias(
            "retry_seconds"
        ),
        F.sum(finished_seconds).alias("all_seconds"),
    )
    return totals.filter(F.col("retries") > 0)


def handoff_waits(operations: DataFrame) -> DataFrame:
    """Compute each dumped table's upload wait, import wait and end-to-end duration, in seconds."""

    def get_stage_time(category: str, time_col: str) -> Column:
        return F.min(F.when(F.col("category") == category, F.col(time_col)))

    waits = operations.groupBy(*TABLE_KEY).agg(
        F.bool_or(F.col("category") == DUMP_DATA).alias("dumped"),
        seconds_between(
            get_stage_time(DUMP_DATA, "end_time"),
            get_stage_time(UPLOAD_DATA, "start_time"),
        ).alias("upload_wait"),
        seconds_between(
            get_stage_time(UPLOAD_DATA, "end_time"),
            get_stage_time(IMPORT_DATA, "start_time"),
        ).alias("import_wait"),
        seconds_between(
            get_stage_time(DUMP_DATA, "start_time"),
            get_stage_time(IMPORT_DATA, "end_time"),
        ).alias("total_seconds"),
    )
    return waits.filter("dumped").drop("dumped")


def stage_overlap(operations: DataFrame) -> DataFrame:
    """Compute busy, idle and stage overlap time per database, in microseconds.

    Uses a sweep line over operation start and end times. Between consecutive timestamps, the number of active
    operations in each stage is the running sum of the preceding deltas.
    """
    events = _to_sweep_events(
        operations.filter(F.col("category").isin(*STAGES)),
        {1: "start_time", -1: "end_time"},
    )
    deltas = events.groupBy("schema_name", "moment").agg(
        *(
            F.sum(F.when(F.col("category") == stage, F.col("change"))).alias(
                f"{stage}_change"
            )
            for stage in STAGES
        )
    )
    running_counts = with_running_aggregates(
        checkpoint_to_parquet(deltas),
        ["schema_name"],
        ["moment"],
        before={
            "previous": NearestNonNull("moment"),
            **{stage: RunningSum(f"{stage}_change") for stage in STAGES},
        },
    )
    intervals = running_counts.select(
        "schema_name",
        F.coalesce(micros_between("previous", "moment"), F.lit(0)).alias("micros"),
        sum(F.col(stage) for stage in STAGES).alias("operations"),
        sum((F.col(stage) > 0).cast("int") for stage in STAGES).alias("stages"),
    )
    micros = F.col("micros")
    active_stages = F.col("stages")
    metric_conditions = {
        "busy_micros": active_stages >= 1,
        "idle_micros": active_stages == 0,
        "overlap_micros": active_stages >= 2,
    }
    return intervals.groupBy("schema_name").agg(
        F.sum(micros).alias("wall_micros"),
        F.sum(micros * F.col("operations")).alias("serial_micros"),
        *(
            F.sum(F.when(condition, micros).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def overlapping_operations(operations: DataFrame, category: str) -> DataFrame:
    """Return operations of one category that started while others were running in the same database.

    Each operation reads the running count at its start time, after all start and end events with that timestamp,
    which avoids a pairwise self-join.
    """
    intervals = checkpoint_to_parquet(
        operations.filter(F.col("category") == category).select(
            *TABLE_KEY, "start_time", "end_time"
        )
    )
    events = _to_sweep_events(
        intervals, {1: "start_time", -1: "end_time", 0: "start_time"}
    ).withColumn("reads", F.col("change") == 0)
    running_counts = with_running_aggregates(
        events,
        ["schema_name"],
        ["moment", "reads", "table_name"],
        before={"running": RunningSum("change")},
    )
    self_count = (F.col("end_time") > F.col("start_time")).cast("long")
    overlap_counts = running_counts.filter("reads").select(
        *intervals.columns, (F.col("running") - self_count).alias("others_running")
    )
    return overlap_counts.filter(F.col("others_running") > 0)


def eta_backtest(imports: DataFrame) -> DataFrame:
    """Backtest the table-based and row-based ETAs after each import, returning the mean absolute error per database."""
    metrics = {
        "tables": F.lit(1),
        "seconds": F.col("seconds_taken"),
        "rows": F.col("row_count"),
    }
    timeline = with_running_aggregates(
        checkpoint_to_parquet(imports.drop("table_name")),
        ["schema_name"],
        ["end_time", "id"],
        before={
            f"earlier_{name}": RunningSum(value) for name, value in metrics.items()
        },
        after={f"later_{name}": RunningSum(value) for name, value in metrics.items()},
    )
    running_totals = {
        name: F.col(f"earlier_{name}") + value for name, value in metrics.items()
    }

    def mean_absolute_error(metric: str) -> Column:
        estimate = F.try_divide(
            F.col(f"later_{metric}").cast("double") * running_totals["seconds"],
            running_totals[metric],
        )
        return F.avg(F.abs(estimate - F.col("later_seconds"))).alias(
            f"error_by_{metric}"
        )

    return (
        timeline.filter(F.col("later_tables") > 0)
        .groupBy("schema_name")
        .agg(
            F.count("*").alias("checkpoints"),
            mean_absolute_error("tables"),
            mean_absolute_error("rows"),
        )
    )


def _to_sweep_events(
    intervals: DataFrame, time_col_by_delta: dict[int, str]
) -> DataFrame:
    """Explode each interval into one event per mapping entry: a concurrency delta (``change``) at time ``moment``."""
    events = [
        F.struct(F.col(time_col).alias("moment"), F.lit(delta).alias("change"))
        for delta, time_col in time_col_by_delta.items()
    ]
    return intervals.select("*", F.inline(F.array(*events)))
