"""Upload and import each table as soon as its dump appears in the manifest."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.flags import no, all_flags_set
from tableferry.operators.queues import IMPORTS, QUEUES, UPLOADS
from tableferry.plans.lanes import lanes
from tableferry.plans.migration import Migration, JobResult, Table
from tableferry.schemas import LOCAL, TABLE_KEY
from tableferry.sources.files import encode_path_segment
from tableferry.streaming.runner import foreach_batch_writer, run


def deliver_dumps(migration: Migration, every: str | None = None) -> JobResult:
    """Upload and import tables by streaming the dump folder's manifest, instead of running the two jobs separately.

    The stored status determines the remaining steps for each entry, so duplicate entries are no-ops and an
    interrupted batch resumes at the step it was running. Failed tables are flagged and skipped.
    An uploaded view is retried in every batch until all of its dependencies have been imported.
    """
    migration.require_prepared()
    result = JobResult()
    upload_result = JobResult(failed=result.failed)

    def deliver_batch(batch_df: DataFrame, batch_id: int) -> None:
        (upload_turns, import_turns), pending_views = map(migration.turns, QUEUES), []

        def deliver_table(task: tuple[Table, bool]) -> None:
            table, is_uploaded = task
            if is_uploaded or upload_result.attempt(
                partial(migration.upload_table, turns=upload_turns), table
            ):
                if migration.uploaded_view(table):
                    pending_views.append(table)
                else:
                    result.attempt(
                        partial(migration.import_table, turns=import_turns), table
                    )

        pending_df = migration.status().filter(
            all_flags_set("dumped", "compressed") & no("imported", "error")
        )
        batch_keys_df = (
            batch_df.select(*TABLE_KEY).distinct().withColumn("announced", F.lit(True))
        )
        ready_df = pending_df.join(batch_keys_df, TABLE_KEY, "left").filter(
            F.col("announced") | all_flags_set("uploaded")
        )
        with lanes(migration.spark, migration.lanes, deliver_table) as submit:
            for row_count, name, is_uploaded in sorted(
                ready_df.select(
                    "row_count", "table_name", all_flags_set("uploaded")
                ).collect()
            ):
                submit((Table(row_count, name), is_uploaded))
        if upload_turns.overtaken:
            migration.work_off(UPLOADS, upload_result)
        if pending_views or upload_turns.overtaken or import_turns.overtaken:
            migration.work_off(IMPORTS, result)

    manifest_df = migration.books.manifest(LOCAL, migration.database, streaming=True)
    checkpoint_dir = (
        f"{migration.work_folder}/delivery/{encode_path_segment(migration.database)}"
    )
    run(foreach_batch_writer(manifest_df, checkpoint_dir, deliver_batch), every=every)
    return result
