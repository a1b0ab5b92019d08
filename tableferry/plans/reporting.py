"""The reporting job, and temporary views for writing ad hoc reports in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableferry.operators import pairing, reports
from tableferry.plans.lanes import lanes
from tableferry.session import checkpoint_to_parquet
from tableferry.sources.stored import VersionedTable, TableVersion

_MAX_CONCURRENT_WRITES = 4


def publish_reports(
    log_df: DataFrame, status_df: DataFrame, report_folder: str
) -> DataFrame:
    """Overwrite both duration summaries and all progress reports, and return the overview.

    Table START and END records are paired once, and the reports read the persisted summary. No report is committed
    until all have been written.
    """
    spark = log_df.sparkSession
    staged_versions: dict[str, TableVersion] = {}

    def write_report(report: tuple[str, DataFrame]) -> None:
        name, df = report
        staged_versions[name] = (
            VersionedTable(spark, report_folder, name).draft(df.schema).write(df)
        )

    with lanes(spark, _MAX_CONCURRENT_WRITES, write_report) as submit:
        submit(("database_summary", pairing.database_summary(log_df)))
        submit(("total_rows", reports.total_rows(status_df)))
        write_report(("table_summary", pairing.table_summary(log_df)))
        operations_df = staged_versions["table_summary"].read()
        submit(("totals_by_category", reports.totals_by_category(operations_df)))
        imports_df = checkpoint_to_parquet(
            reports.finished_imports(operations_df, status_df)
        )
        submit(("overview", reports.overview(operations_df, imports_df, status_df)))
        submit(("eta_by_tables", reports.eta_by_tables(imports_df, status_df)))
        submit(("eta_by_rows", reports.eta_by_rows(imports_df, status_df)))
        submit(("import_times", reports.import_times(imports_df)))
        submit(("imported_summary", reports.imported_summary(imports_df)))
        submit(("rows_imported", reports.rows_imported(imports_df)))
    for version in staged_versions.values():
        version.commit()
    return staged_versions["overview"].read()


def register_views(log_df: DataFrame, status_df: DataFrame) -> None:
    """Register the status, the log and both duration summaries as temporary views for ``spark.sql``."""
    views = {
        "migration_log": log_df,
        "migration_status": status_df,
        "table_summary": pairing.table_summary(log_df),
        "database_summary": pairing.database_summary(log_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
