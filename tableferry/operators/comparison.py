"""Reconcile an imported table with its source, using checks that range from cheap profiles to an exact row diff.

Comparisons are null-safe, and strings and timestamps must match exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructType

from tableferry.functions.columns import as_column, first_label, labels
from tableferry.functions.numbers import floor_div
from tableferry.functions.text_values import hashable
from tableferry.operators.profiling import column_profiles

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def compare_profiles(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts per column on both sides, without shuffling input rows."""
    source_profiles = column_profiles(source).select(F.lit("source").alias("side"), "*")
    return source_profiles.unionByName(
        column_profiles(target).select(F.lit("target").alias("side"), "*")
    )


def compare_table_digests(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return one row with both row counts and whether the table digests, which include duplicate rows, match.

    The target must have the source's columns in the same order, each with the same type or a lossless upcast.
    """
    field_pairs = zip(source.schema, target.schema, strict=False)
    is_compatible = source.columns == target.columns and all(
        _is_safe_upcast(tgt.dataType, src.dataType) for src, tgt in field_pairs
    )
    if is_compatible:
        source = source.to(target.schema.toNullable())
    hashes = source.select(_row_hash(source.schema).alias("source")).unionByName(
        target.select(_row_hash(target.schema).alias("target")),
        allowMissingColumns=True,
    )
    return hashes.agg(
        F.count("source").alias("source_rows"),
        F.count("target").alias("target_rows"),
        (F.sum("source").eqNullSafe(F.sum("target")) & F.lit(is_compatible)).alias(
            "same"
        ),
    )


def compare_ranges(
    source: DataFrame, target: DataFrame, key: str, width: int
) -> DataFrame:
    """Compare source and target row counts and digests for each integer key range of size ``width``."""
    digest = F.concat_ws(":", F.count("*"), F.sum(_row_hash(source.schema)))

    def compute_range_digests(df: DataFrame, side: str) -> DataFrame:
        ranges = df.groupBy(floor_div(key, width).alias("range_no"))
        return ranges.agg(
            F.count("*").alias(f"{side}_rows"), digest.alias(f"{side}_digest")
        )

    return (
        compute_range_digests(source, "source")
        .join(compute_range_digests(target, "target"), "range_no", "full")
        .fillna(0, ["source_rows", "target_rows"])
        .select(
            "range_no", "source_rows", "target_rows", "source_digest", "target_digest"
        )
        .withColumn("same", F.col("source_digest").eqNullSafe(F.col("target_digest")))
    )


def rows_in_ranges(df: DataFrame, ranges: DataFrame, key: str, width: int) -> DataFrame:
    """Return the rows whose primary key falls in one of the ``ranges`` from ``compare_ranges``."""
    return df.join(ranges, floor_div(key, width) == ranges["range_no"], "left_semi")


def row_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the primary keys of 'missing', 'extra' and 'changed' target rows, with the changed column names."""
    change_conditions = {
        name: ~F.col("_source")[name].eqNullSafe(F.col("_target")[name])
        for name in _values(source, keys)
    }
    diff_type = _classify_difference("missing", "extra", "changed")
    return _find_mismatched_rows(source, target, keys).select(
        *map(as_column, keys),
        diff_type.alias("kind"),
        F.when(
            diff_type == "changed", F.concat_ws(",", *labels(change_conditions))
        ).alias("changed_columns"),
    )


def build_change_set(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes needed to sync the target with the source, as rows with new values and a ``change_kind``."""
    changes = _find_mismatched_rows(source, target, keys).select(
        *map(as_column, keys),
        "_source.*",
        _classify_difference(INSERTED, DELETED, UPDATED).alias("change_kind"),
    )
    return changes.select(*map(as_column, source.columns), "change_kind")


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from ``build_change_set`` to the target. The operation is idempotent."""
    upserts = changes.filter(F.col("change_kind") != DELETED).drop("change_kind")
    return upserts.unionByName(target.join(changes, list(keys), "left_anti"))


def label_changes(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table with its ``change_kind``, adding key-only rows for deletes."""
    change_kinds = changes.select(*map(as_column, keys), "change_kind")
    return merged.join(change_kinds, list(keys), "full").withColumn(
        "change_kind", F.coalesce("change_kind", F.lit(KEPT))
    )


def find_orphan_keys(
    child_tables: Mapping[str, DataFrame],
    key: str,
    source: DataFrame,
    target: DataFrame,
) -> DataFrame:
    """Find each child table's foreign keys missing from the target parent, flagging those in the source parent."""
    key_counts = (
        df.filter(as_column(key).isNotNull())
        .groupBy(F.lit(name).alias("child_table"), as_column(key))
        .agg(F.count("*").alias("child_rows"))
        for name, df in child_tables.items()
    )
    return (
        reduce(DataFrame.unionByName, key_counts)
        .join(target, key, "left_anti")
        .join(
            source.select(as_column(key), F.lit(True).alias("in_source")), key, "left"
        )
        .select(
            "child_table",
            as_column(key),
            "child_rows",
            F.isnotnull("in_source").alias("in_source"),
        )
    )


def _row_hash(schema: StructType) -> Column:
    """Return a 64-bit row hash, cast to a decimal wide enough to sum into an order-independent digest."""
    # xxhash64 skips nulls, so add a null indicator per column to distinguish (x, null) from (null, x).
    hash_inputs = [
        expr for value in map(hashable, schema) for expr in (value.isNull(), value)
    ]
    return F.xxhash64(*hash_inputs).cast("decimal(28,0)")


def _values(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in keys]


def _find_mismatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of mismatched rows with a struct of non-key columns per side (null if the row is absent)."""
    key_columns = [as_column(key) for key in keys]
    value_struct = F.struct(*map(as_column, _values(source, keys)))
    joined = source.select(*key_columns, value_struct.alias("_source")).join(
        target.select(*key_columns, value_struct.alias("_target")), list(keys), "full"
    )
    return joined.filter(~F.col("_source").eqNullSafe(F.col("_target")))


def _classify_difference(
    source_only_label: str, target_only_label: str, changed_label: str
) -> Column:
    return first_label(
        {
            source_only_label: F.isnull("_target"),
            target_only_label: F.isnull("_source"),
        },
        changed_label,
    )


def _is_safe_upcast(to_type: DataType, from_type: DataType) -> bool:
    """Return whether ``to_type`` can represent every value of ``from_type``."""
    type_names = to_type.simpleString(), from_type.simpleString()
    if type_names[1] in _INTEGER_DIGITS:
        if type_names[0] in _INTEGER_DIGITS:
            return _INTEGER_DIGITS[type_names[0]] >= _INTEGER_DIGITS[type_names[1]]
        from_type = DecimalType(_INTEGER_DIGITS[type_names[1]], 0)
    if isinstance(to_type, DecimalType) and isinstance(from_type, DecimalType):
        return (
            to_type.scale >= from_type.scale
            and to_type.precision - to_type.scale
            >= from_type.precision - from_type.scale
        )
    return type_names[0] == type_names[1] or type_names == ("double", "float")
