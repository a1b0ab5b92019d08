"""Verify imported tables against their source and reconcile any differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.operators.comparison import (
    apply_changes,
    build_change_set,
    compare_ranges,
    compare_table_digests,
    rows_in_ranges,
)
from tableferry.operators.profiling import union_table_results
from tableferry.session import checkpoint_to_parquet
from tableferry.sources.databases import Source
from tableferry.sources.stored import VersionedTable


def verify(source: Source, target: Source, tables: Sequence[str]) -> DataFrame:
    """Return source and target row counts and a ``same`` flag per table. Scans each side once and needs no key."""
    comparisons = {
        name: compare_table_digests(source.read(name), target.read(name))
        for name in tables
    }
    return union_table_results(comparisons)


def catch_up(
    source: DataFrame,
    target: VersionedTable,
    keys: Sequence[str],
    change_set_table: VersionedTable,
) -> DataFrame:
    """Upsert and delete by primary key so that ``target`` matches ``source``, and return the stored change set.

    The change set is written first and the target is replaced atomically, so a restart finds either the same
    changes or none. The target is not rewritten if there are no changes.
    """
    return _merge_changes(
        build_change_set(source, target.read(), keys), target, keys, change_set_table
    )


def repair_ranges(
    source: DataFrame,
    target: VersionedTable,
    key: str,
    range_size: int,
    change_set_table: VersionedTable,
) -> DataFrame:
    """Reconcile like ``catch_up``, for mismatches clustered in ranges of an integer key.

    Digests identify which ranges of ``range_size`` keys differ, and only rows in those ranges are compared.
    """
    target_df = target.read()
    mismatched_ranges = checkpoint_to_parquet(
        compare_ranges(source, target_df, key, range_size)
        .filter("NOT same")
        .select("range_no")
    )
    filtered_dfs = (
        rows_in_ranges(df, mismatched_ranges, key, range_size)
        for df in (source, target_df)
    )
    return _merge_changes(
        build_change_set(*filtered_dfs, [key]), target, [key], change_set_table
    )


def _merge_changes(
    changes: DataFrame,
    target: VersionedTable,
    keys: Sequence[str],
    change_set_table: VersionedTable,
) -> DataFrame:
    stored_changes = change_set_table.replace(changes).read()
    if not stored_changes.isEmpty():
        target.replace(apply_changes(target.read(), stored_changes, keys))
    return stored_changes
