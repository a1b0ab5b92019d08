"""Run streaming queries until the available input is processed, or on a recurring trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_WAIT_SECONDS = 1


def foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch. The last batch may be replayed on restart."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def run(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Process all available input or, given a trigger interval such as '1 minute', run until stopped.

    If any query fails, the others are stopped and its exception is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        active = queries
        while active:
            active = [
                query for query in active if not query.awaitTermination(_WAIT_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
