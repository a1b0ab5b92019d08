"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by database sorts the largest database in a single task, so such a window is used only for
non-hot keys. Hot groups are range-partitioned into evenly sized slices. Windows run within each slice, and one
carry row per slice supplies the aggregate of the group's preceding or following slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.columns import as_column
from tableferry.operators.skew import HotKeys
from tableferry.session import checkpoint_to_parquet

_SLICE = "_slice"
_PIECE = "_piece"
_CARRY = "_carry"
_WHOLE = "_whole"


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``value`` over the preceding or following rows, or 0 if there are none."""

    value: Column | str

    def of_slice(self, sort_key: Column, ascending: bool) -> Column:
        """Return the partial aggregate of one slice, to be carried over to subsequent slices."""
        return F.sum(self.value)

    def of_frame(self, value: Column | str) -> Column:
        """Return the window function to apply over the preceding or following rows or slices."""
        return F.sum(value)

    def combine(self, *partials: Column) -> Column:
        """Merge partial results, ordered nearest first: the row's own slice, then the other slices."""
        return sum(F.coalesce(partial, F.lit(0)) for partial in partials)


@dataclass(frozen=True)
class NearestNonNull:
    """The nearest non-null ``value`` in the preceding or following rows, or null. See ``RunningSum`` for methods."""

    value: Column | str

    def of_slice(self, sort_key: Column, ascending: bool) -> Column:
        return (F.max_by if ascending else F.min_by)(
            self.value, F.when(as_column(self.value).isNotNull(), sort_key)
        )

    def of_frame(self, value: Column | str) -> Column:
        return F.last(value, ignorenulls=True)

    def combine(self, *partials: Column) -> Column:
        return F.coalesce(*partials)


class _RunningColumn(NamedTuple):
    name: str
    fold: RunningSum | NearestNonNull
    ascending: bool


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, RunningSum | NearestNonNull] | None = None,
    after: Mapping[str, RunningSum | NearestNonNull] | None = None,
) -> DataFrame:
    """Add columns computed from the rows strictly ``before`` or ``after`` each row in its group.

    With no ``keys``, all rows form one group. Rows that tie in ``order`` share a slice, so add an id as a tiebreaker
    or aggregate ties first. ``rows`` is evaluated more than once, so checkpoint it if it is expensive to compute.
    """
    specs = [_RunningColumn(name, agg, True) for name, agg in (before or {}).items()]
    specs += [_RunningColumn(name, agg, False) for name, agg in (after or {}).items()]
    if not keys:
        return _aggregate_in_slices(
            rows.withColumn(_WHOLE, F.lit(0)), [_WHOLE], order, specs
        ).drop(_WHOLE)
    hot_keys = HotKeys.of(rows, keys)
    if not hot_keys:
        return _aggregate_in_single_window(rows, keys, order, specs)
    non_hot_result = _aggregate_in_single_window(
        rows.filter(~hot_keys.holds()), keys, order, specs
    )
    return non_hot_result.unionByName(
        _aggregate_in_slices(rows.filter(hot_keys.holds()), keys, order, specs)
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows consecutively, starting at 1."""
    return with_running_aggregates(
        rows, keys, order, before={name: RunningSum(F.lit(1))}
    ).withColumn(name, F.col(name) + 1)


def exact_medians(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute exact medians per group; ``measures`` maps each output column to its source column."""
    values = rows.select(
        *keys, *(F.col(source).alias(name) for name, source in measures.items())
    )
    histogram = (
        values.unpivot(list(keys), list(measures), "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "measure", "value")
        .count()
    )
    running_counts = {
        "before": {"below": RunningSum("count")},
        "after": {"above": RunningSum("count")},
    }
    ranked = with_running_aggregates(
        checkpoint_to_parquet(histogram),
        [*keys, "measure"],
        ["value"],
        **running_counts,
    )
    middle_values = ranked.filter(
        F.abs(F.col("below") - F.col("above")) <= F.col("count")
    )
    return middle_values.groupBy(*keys).agg(
        *(
            F.avg(F.when(F.col("measure") == name, F.col("value"))).alias(name)
            for name in measures
        )
    )


def _aggregate_in_single_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: list[_RunningColumn],
) -> DataFrame:
    window_cols = _build_window_columns(keys, order, specs)
    return rows.withColumns(
        {name: agg.combine(window_cols[name]) for name, agg, _ in specs}
    )


def _aggregate_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: list[_RunningColumn],
) -> DataFrame:
    # Range boundaries are nondeterministic; checkpoint so that both reads below see the same slices.
    sliced = checkpoint_to_parquet(
        rows.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    slice_keys = [_SLICE, *keys]
    sort_key = F.struct(*order)

    # Slices are contiguous ranges, so there are fewer partials than slices plus hot groups: safe to broadcast.
    partials = sliced.groupBy(*slice_keys).agg(
        *(agg.of_slice(sort_key, asc).alias(name) for name, agg, asc in specs)
    )
    carry_specs = [
        _RunningColumn(name, type(agg)(name), ascending)
        for name, agg, ascending in specs
    ]
    carry_cols = [
        value.alias(name)
        for name, value in _build_window_columns(keys, [_SLICE], carry_specs).items()
    ]
    carries = partials.select(
        F.struct(*slice_keys).alias(_PIECE), F.struct(*carry_cols).alias(_CARRY)
    )

    windowed = sliced.withColumns(_build_window_columns(slice_keys, order, specs))
    return windowed.join(
        F.broadcast(carries), F.struct(*slice_keys) == F.col(_PIECE)
    ).select(
        *rows.columns,
        *(
            agg.combine(F.col(name), F.col(_CARRY)[name]).alias(name)
            for name, agg, _ in specs
        ),
    )


def _build_window_columns(
    keys: Sequence[str], order: Sequence[str], specs: list[_RunningColumn]
) -> dict[str, Column]:
    # Aggregate following rows by reversing the sort order, since Spark recomputes an unbounded-following frame
    # for every row.
    preceding = Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    windows = {
        True: preceding.orderBy(*order),
        False: preceding.orderBy(*map(F.desc, order)),
    }
    return {
        name: agg.of_frame(agg.value).over(windows[ascending])
        for name, agg, ascending in specs
    }
