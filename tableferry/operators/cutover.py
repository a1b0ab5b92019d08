"""Check whether databases are ready for cutover and identify dump files that are no longer needed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import first_label
from tableferry.functions.flags import no, all_flags_set
from tableferry.functions.names import database_from_path, dump_path
from tableferry.operators.catalog import catalog_tables, unregistered
from tableferry.operators.commands import false_completions
from tableferry.operators.log_audit import count_mismatches, flags_from_log
from tableferry.operators.skew import disable_broadcast
from tableferry.operators.staged_files import (
    summarize_dump_files,
    missing_from_bucket,
    reconcile_files,
)
from tableferry.operators.status import find_constraint_violations
from tableferry.schemas import TABLE_KEY


def check_readiness(
    status: DataFrame,
    log: DataFrame,
    exits: DataFrame,
    catalog: DataFrame,
    listing: DataFrame,
    dump_lines: DataFrame,
) -> DataFrame:
    """Count cutover blockers by type for each registered database and report whether it is ``ready``.

    Any of these blocks cutover: a table that is not imported or has failed; a status that conflicts with a command's
    exit code, the logged row count or the latest logged state; a dump that is truncated, corrupt in the bucket or
    missing from it; a status row that violates a constraint; or an unregistered source table.
    """
    status_with_path = status.withColumn("path", dump_path())
    corrupt_files = reconcile_files(listing).filter(
        F.col("verdict").isin("size_differs", "checksum_differs")
    )
    truncated_files = summarize_dump_files(dump_lines).filter("NOT complete")
    blockers = {
        "tables_left": status.filter(~all_flags_set("imported")),
        "error_tables": status.filter(all_flags_set("error")),
        "false_completions": false_completions(status, exits),
        "count_mismatches": count_mismatches(log, status),
        "damaged_uploads": status_with_path.join(
            disable_broadcast(corrupt_files), "path", "left_semi"
        ),
        "unregistered_tables": unregistered(catalog_tables(catalog), status),
        "cut_off_dumps": status_with_path.join(
            disable_broadcast(truncated_files), "path", "left_semi"
        ),
        "missing_uploads": missing_from_bucket(status, listing),
        "invalid_status_rows": find_constraint_violations(status)
        .select("id", "schema_name")
        .distinct(),
        "log_disagreements": flags_from_log(log, status).filter("NOT agrees"),
    }
    findings = {"table_count": status, **blockers}
    labeled_findings = (
        df.select("schema_name", F.lit(name).alias("finding"))
        for name, df in findings.items()
    )
    return (
        reduce(DataFrame.unionByName, labeled_findings)
        .groupBy("schema_name")
        .agg(*(F.count_if(F.col("finding") == name).alias(name) for name in findings))
        .filter(F.col("table_count") > 0)
        .withColumn("ready", F.greatest(*blockers) == 0)
    )


def summarize_dump_storage(
    status: DataFrame, exits: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count files and bytes per database, store and ``use``: 'reclaimable', 'needed' or 'stray' (no matching table).

    A dump is reclaimable once its table is imported without error, no exit code contradicts that status, and the
    imported file is known to match the dump. Both copies are therefore needed unless their sizes and checksums
    match, as is a local dump that was never uploaded to the bucket.
    """
    suspect_tables = false_completions(status, exits).select(
        *TABLE_KEY, F.lit(True).alias("doubted")
    )
    import_status = (
        status.join(suspect_tables, TABLE_KEY, "left")
        .groupBy(dump_path().alias("path"))
        .agg(
            F.bool_and(
                all_flags_set("imported") & no("error") & F.isnull("doubted")
            ).alias("arrived")
        )
    )
    is_reclaimable = F.col("arrived") & F.col("verdict").isin("same", "bucket_only")
    usage_category = first_label(
        {"stray": F.isnull("arrived"), "reclaimable": is_reclaimable}, "needed"
    )
    return (
        listing.groupBy("path", "store")
        .agg(F.max("size_bytes").alias("size_bytes"))
        .join(import_status, "path", "left")
        .join(reconcile_files(listing).select("path", "verdict"), "path", "left")
        .groupBy(
            database_from_path("path").alias("schema_name"),
            "store",
            usage_category.alias("use"),
        )
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )
