"""Progress reports: totals, import throughput and estimated time remaining.

``operations`` arguments come from ``pairing.operations`` and ``imports`` arguments from
``finished_imports``, so a job that writes several reports pairs the log events only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.flags import no, all_flags_set
from tableferry.functions.numbers import format_ratio, scaled_ratio
from tableferry.functions.times import format_duration, hour_start
from tableferry.operators.queues import first_running_value
from tableferry.schemas import DUMP_DATA, IMPORT_DATA, TABLE_KEY, UPLOAD_DATA


def finished_imports(operations: DataFrame, status: DataFrame) -> DataFrame:
    """Join the timings of imports logged as finished to their status rows, regardless of status flags."""
    import_timings = operations.filter(F.col("category") == IMPORT_DATA).select(
        *TABLE_KEY, "end_time", "seconds_taken"
    )
    return import_timings.join(status.select("id", *TABLE_KEY, "row_count"), TABLE_KEY)


def totals_by_category(operations: DataFrame) -> DataFrame:
    """Aggregate table count and total duration per database and category."""
    totals = operations.groupBy("schema_name", "category").agg(
        F.count("*").alias("table_count"), F.sum("seconds_taken").alias("total_seconds")
    )
    return totals.withColumn("total_time", format_duration("total_seconds"))


def total_rows(status: DataFrame) -> DataFrame:
    """Return the total number of rows to import per database."""
    return _aggregate_database_sizes(status).drop("table_count")


def rows_imported(imports: DataFrame) -> DataFrame:
    """Return the number of rows imported per database."""
    return _aggregate_import_totals(imports).select(
        "schema_name", F.col("imported_rows").alias("rows_imported")
    )


def import_times(imports: DataFrame) -> DataFrame:
    """Return each import with its throughput, shortest first. Throughput is null for zero-second imports."""
    throughput = F.try_divide("row_count", "seconds_taken").alias("rows_per_second")
    # Break ties on the table key so the many imports of equal duration can be sorted across multiple partitions.
    return imports.select(*TABLE_KEY, "seconds_taken", "row_count", throughput).orderBy(
        "seconds_taken", *TABLE_KEY
    )


def imported_summary(imports: DataFrame) -> DataFrame:
    """Summarize row count, duration and average throughput of finished imports per database."""
    return _aggregate_import_totals(imports).select(
        "schema_name",
        F.col("imported_rows").alias("rows_imported"),
        "imported_seconds",
        format_duration("imported_seconds").alias("imported_time"),
        F.try_divide("imported_seconds", "imported_tables").alias("avg_seconds"),
        F.try_divide("imported_rows", "imported_seconds").alias("avg_rows_per_second"),
    )


def eta_by_tables(imports: DataFrame, status: DataFrame) -> DataFrame:
    """Build the formatted progress report: remaining work per database and an ETA from average seconds per table."""
    eta_numerator = F.col("remaining_tables").cast("decimal(19,0)") * F.col(
        "imported_seconds"
    )
    progress = _get_in_progress_totals(imports, status).withColumn(
        "ticks", scaled_ratio(eta_numerator, "imported_tables", 4)
    )
    return progress.select(
        "schema_name",
        "remaining_tables",
        F.format_number("remaining_rows", 0).alias("remaining_rows"),
        F.format_number("imported_rows", 0).alias("imported_rows"),
        format_ratio(eta_numerator, "imported_tables", 0).alias("seconds_remaining"),
        F.replace(format_duration("ticks", decimals=4), F.lit(".0000")).alias(
            "time_remaining"
        ),
        format_duration("imported_seconds").alias("imported_time"),
        format_ratio("imported_seconds", "imported_tables", 2).alias(
            "avg_seconds_per_table"
        ),
        format_ratio("imported_rows", "imported_seconds", 2).alias(
            "avg_rows_per_second"
        ),
        "currently_importing",
    )


def eta_by_rows(imports: DataFrame, status: DataFrame) -> DataFrame:
    """Estimate the seconds remaining per database from its row throughput so far."""
    throughput = F.try_divide("imported_rows", "imported_seconds")
    return _get_in_progress_totals(imports, status).select(
        "schema_name",
        "remaining_tables",
        "remaining_rows",
        "imported_rows",
        "imported_seconds",
        throughput.alias("rows_per_second"),
        F.try_divide("remaining_rows", throughput).alias("seconds_remaining"),
    )


def eta_from_totals(totals: DataFrame, status: DataFrame) -> DataFrame:
    """Compute each database's ETA from its logged ``imported_tables`` and ``imported_seconds``; flags may lag."""
    remaining_tables = F.col("table_count") - F.col("imported_tables")
    return totals.join(_aggregate_database_sizes(status), "schema_name").select(
        "schema_name",
        "imported_tables",
        "imported_seconds",
        remaining_tables.alias("remaining_tables"),
        (
            remaining_tables.cast("double")
            * F.col("imported_seconds")
            / F.col("imported_tables")
        ).alias("seconds_remaining"),
    )


def top_imports(imports: DataFrame, rank_by: str, limit: int = 10) -> DataFrame:
    """Return the top imports by ``rank_by`` ('seconds_taken' or 'row_count'); table and database name break ties."""
    sort_cols = [F.desc(rank_by), "table_name", "schema_name"]
    # The unpartitioned window runs after the limit, so it only processes the top rows.
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return (
        imports.orderBy(*sort_cols)
        .limit(limit)
        .select(rank, *TABLE_KEY, "seconds_taken", "row_count")
    )


def burndown(imports: DataFrame, status: DataFrame) -> DataFrame:
    """Count the tables and rows imported per database and clock hour, and those remaining after each hour."""
    hourly_totals = imports.groupBy(
        "schema_name", hour_start("end_time").alias("hour_start")
    ).agg(F.count("*").alias("tables_done"), F.sum("row_count").alias("rows_done"))
    # With one row per hour, window partitions are bounded by elapsed time regardless of database size.
    cumulative_window = Window.partitionBy("schema_name").orderBy("hour_start")
    return hourly_totals.join(_aggregate_database_sizes(status), "schema_name").select(
        *hourly_totals.columns,
        (F.col("table_count") - F.sum("tables_done").over(cumulative_window)).alias(
            "tables_left"
        ),
        (F.col("total_rows") - F.sum("rows_done").over(cumulative_window)).alias(
            "rows_left"
        ),
    )


def overview(operations: DataFrame, imports: DataFrame, status: DataFrame) -> DataFrame:
    """Return one row per registered database with its size, stage durations, and completed and remaining work."""

    def sum_stage_seconds(category: str) -> Column:
        return F.sum(F.when(F.col("category") == category, F.col("seconds_taken")))

    stages = {
        "dump_seconds": DUMP_DATA,
        "upload_seconds": UPLOAD_DATA,
        "import_seconds": IMPORT_DATA,
    }
    durations = operations.groupBy("schema_name").agg(
        *(sum_stage_seconds(stage).alias(name) for name, stage in stages.items())
    )
    sizes = _aggregate_database_sizes(
        status,
        F.count_if(no("imported")).alias("remaining_tables"),
        F.count_if(all_flags_set("error")).alias("error_tables"),
    )
    log_metric_cols = [*stages, "imported_tables", "imported_rows"]
    return (
        sizes.join(durations, "schema_name", "left")
        .join(_aggregate_import_totals(imports), "schema_name", "left")
        .fillna(0, log_metric_cols)
        .select(
            "schema_name",
            "table_count",
            "total_rows",
            *log_metric_cols,
            "remaining_tables",
            "error_tables",
        )
    )


def _aggregate_database_sizes(
    status: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    return status.groupBy("schema_name").agg(
        F.count("*").alias("table_count"),
        F.sum("row_count").alias("total_rows"),
        *extra_aggregates,
    )


def _aggregate_import_totals(imports: DataFrame) -> DataFrame:
    return imports.groupBy("schema_name").agg(
        F.count("*").alias("imported_tables"),
        F.sum("row_count").alias("imported_rows"),
        F.sum("seconds_taken").alias("imported_seconds"),
    )


def _get_in_progress_totals(imports: DataFrame, status: DataFrame) -> DataFrame:
    """Return imported and remaining totals for partially imported databases."""
    remaining_totals = status.groupBy("schema_name").agg(
        F.count_if(no("imported")).alias("remaining_tables"),
        F.sum(F.when(no("imported"), F.col("row_count"))).alias("remaining_rows"),
        first_running_value("importing", "table_name").alias("currently_importing"),
    )
    return remaining_totals.filter(F.col("remaining_tables") > 0).join(
        _aggregate_import_totals(imports), "schema_name"
    )
