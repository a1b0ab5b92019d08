"""Validation of staged files in the dump folder and the bucket, based on file listings and dump contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import first_label
from tableferry.functions.flags import no, all_flags_set
from tableferry.functions.names import dump_path
from tableferry.functions.sql_literals import DUMP_TRAILER, INSERT_KEYWORDS
from tableferry.operators.catalog import catalog_tables
from tableferry.operators.skew import disable_broadcast
from tableferry.schemas import BUCKET, LOCAL, TABLE_KEY, UPLOAD_DATA


def bucket_files(listing: DataFrame) -> DataFrame:
    """Deduplicate the bucket listing, keeping the latest entry for each path."""
    bucket_listing = listing.filter(F.col("store") == BUCKET)
    return bucket_listing.groupBy("path").agg(
        F.max_by("size_bytes", "modified").alias("size_bytes"),
        F.max("modified").alias("modified"),
    )


def reconcile_files(listing: DataFrame) -> DataFrame:
    """Compare the local and bucket copies of each path, returning both sizes and the upload's ``verdict``."""
    verdict = first_label(
        {
            "local_only": F.isnull("bucket_bytes"),
            "bucket_only": F.isnull("local_bytes"),
            "size_differs": F.col("local_bytes") != F.col("bucket_bytes"),
            "unverified": F.isnull("local_checksum") | F.isnull("bucket_checksum"),
            "checksum_differs": F.col("local_checksum") != F.col("bucket_checksum"),
        },
        "same",
    )
    return _pivot_by_store(listing).select(
        "path", "local_bytes", "bucket_bytes", verdict.alias("verdict")
    )


def missing_from_bucket(status: DataFrame, listing: DataFrame) -> DataFrame:
    """Return tables flagged as uploaded whose dump is missing from the bucket, and whether a local copy exists."""
    return (
        status.filter(all_flags_set("uploaded"))
        .withColumn("path", dump_path())
        .join(disable_broadcast(_pivot_by_store(listing)), "path", "left")
        .filter(F.isnull("bucket_bytes"))
        .select(
            *TABLE_KEY,
            "path",
            "imported",
            "error",
            F.isnotnull("local_bytes").alias("has_local_copy"),
        )
    )


def ready_for_import(status: DataFrame, listing: DataFrame) -> DataFrame:
    """Return tables pending import whose dump is in the bucket, even if their upload flags are stale."""
    pending_tables = status.filter(no("error", "importing", "imported")).withColumn(
        "path", dump_path()
    )
    return pending_tables.join(bucket_files(listing), "path").select(
        *TABLE_KEY, "row_count", "size_bytes", F.col("modified").alias("available_at")
    )


def upload_bandwidth(
    operations: DataFrame, listing: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute bytes uploaded, throughput and the dump compression ratio per database."""
    uploads = (
        operations.filter(F.col("category") == UPLOAD_DATA)
        .join(catalog_tables(catalog, "data_length"), TABLE_KEY, "left")
        .withColumn("path", dump_path())
        .join(bucket_files(listing), "path")
    )
    dump_bytes_with_data_length = F.sum(
        F.when(F.isnotnull("data_length"), F.col("size_bytes"))
    )
    return uploads.groupBy("schema_name").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("uploaded_bytes"),
        F.sum("seconds_taken").alias("upload_seconds"),
        F.try_divide(F.sum("size_bytes"), F.sum("seconds_taken")).alias(
            "bytes_per_second"
        ),
        F.try_divide(F.sum("data_length"), dump_bytes_with_data_length).alias(
            "compression_ratio"
        ),
    )


def summarize_dump_files(lines: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Return each SQL dump's size, ``complete`` flag, and sums of the numeric or boolean per-line ``extra_metrics``.

    Lines are projected to a few metrics before deduplication, so their text is never shuffled.
    """
    line, line_no = F.col("line"), F.col("line_no")
    metric_exprs = {"insert_lines": line.startswith(INSERT_KEYWORDS), **extra_metrics}
    line_metrics = lines.select(
        "path",
        "line_no",
        F.octet_length(line).alias("bytes"),
        line.startswith(DUMP_TRAILER).alias("trailer"),
        *(expr.cast("int").alias(name) for name, expr in metric_exprs.items()),
    ).dropDuplicates(["path", "line_no"])
    file_metrics = line_metrics.groupBy("path").agg(
        F.count("*").alias("line_count"),
        F.sum("bytes").alias("text_bytes"),
        ((F.min(line_no) == 1) & (F.max(line_no) == F.count("*"))).alias("gapless"),
        F.max_by("trailer", line_no).alias("finished"),
        *(F.sum(name).alias(name) for name in metric_exprs),
    )
    return file_metrics.withColumn("complete", F.col("gapless") & F.col("finished"))


def check_dumps(lines: DataFrame, status: DataFrame) -> DataFrame:
    """Check each SQL dump for completeness, flagging incomplete dumps that the status table reports as successful."""
    reported_success_paths = (
        status.filter(all_flags_set("dumped") & no("error"))
        .select(dump_path().alias("path"))
        .distinct()
    )
    is_silent_failure = ~F.col("complete") & F.isnotnull("reported_fine")
    return (
        summarize_dump_files(lines)
        .join(
            reported_success_paths.withColumn("reported_fine", F.lit(True)),
            "path",
            "left",
        )
        .select(
            "path",
            "line_count",
            "insert_lines",
            "text_bytes",
            "complete",
            is_silent_failure.alias("silent_failure"),
        )
    )


def _pivot_by_store(listing: DataFrame) -> DataFrame:
    pivot_exprs = [
        F.max(F.when(F.col("store") == store, F.col(source_col))).alias(
            f"{store}_{suffix}"
        )
        for store in (LOCAL, BUCKET)
        for suffix, source_col in (("bytes", "size_bytes"), ("checksum", "checksum"))
    ]
    return (
        listing.filter(F.col("store").isin(LOCAL, BUCKET))
        .groupBy("path")
        .agg(*pivot_exprs)
    )
