"""Shared helpers for document operators: size-bounded Arrow batches and joins that avoid shuffling text."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.arrays import lengths_to_offsets
from tableferry.operators.skew import BROADCAST_ROWS

# Target batch size. Vectorised code needs tens of bytes of memory per byte of text, so keep it small.
BATCH_BYTES = 1 << 20

# Lower than Spark's 64 MB default because each task holds several copies of a batch off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4 << 20

Columns = Mapping[str, Any]


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema to Arrow. Call this on the driver, since parsing DDL requires the session."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def split_batch(batch: pa.RecordBatch, by: str = "text") -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with about ``BATCH_BYTES`` bytes (or list elements) in column ``by``."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(batch[by].type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(length_fn(batch[by]).fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(row_offsets // BATCH_BYTES, prepend=-1))
    for start, end in pairwise([*slice_starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow``, lowering the session's Arrow batch size limit unless it is already set."""
    if rows.sparkSession.conf.get(_TRANSFER_SETTING, None) is None:
        rows.sparkSession.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return rows.mapInArrow(run, schema)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    columns_ddl: str,
    consuming: tuple[str, ...] = ("text",),
) -> DataFrame:
    """Replace the ``consuming`` columns with those in ``columns_ddl``, calling ``compute`` on each batch slice.

    Slices are sized by the first consumed column. Other columns pass through unless a new column has the same name.
    """
    computed_schema = StructType.fromDDL(columns_ddl)
    replaced_names = {*consuming, *computed_schema.names}
    passthrough_indices = [
        i for i, name in enumerate(rows.columns) if name.lower() not in replaced_names
    ]
    computed_arrow_schema = arrow_schema(computed_schema)

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, consuming[0]):
                old = chunk.select(passthrough_indices)
                new = pa.RecordBatch.from_pydict(compute(chunk), computed_arrow_schema)
                yield pa.record_batch(
                    [*old.columns, *new.columns], [*old.schema.names, *new.schema.names]
                )

    return map_batches(
        rows,
        compute_batches,
        StructType([*(rows.schema[i] for i in passthrough_indices), *computed_schema]),
    )


def document_key() -> Column:
    """Build a null-safe document join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.hash("text").alias("variant"))


def wrap_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and ``text``, nesting all other columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        key, "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def unwrap_rows(rows: DataFrame) -> DataFrame:
    """Restore the columns passed to ``wrap_rows``, using the current value of ``text``."""
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Deduplicate the output of ``wrap_rows``, deterministically keeping one row per key."""
    min_hash_row = F.min_by(
        F.struct("text", "row"), F.xxhash64("text", F.col("row").cast("string"))
    )
    return (
        rows.groupBy(rows.columns[0])
        .agg(min_hash_row.alias("chosen"))
        .select(rows.columns[0], "chosen.*")
    )


def broadcast_if_small(rows: DataFrame, array_column: str | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if the row count is at most ``BROADCAST_ROWS``.

    Expects materialised rows with a few numeric columns. Each element of ``array_column`` counts as an extra row.
    """
    count = (
        rows.agg(F.sum(F.size(array_column) + 1 if array_column else F.lit(1))).first()[
            0
        ]
        or 0
    )
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
