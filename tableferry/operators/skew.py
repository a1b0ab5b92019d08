"""Joins and group aggregates that keep partitions balanced under data skew.

Hot key detection only affects partitioning, never results. Salts are hashes of row values rather than random
numbers, so partition assignment is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 16
ROWS_PER_SALT = 1000

# Groups below this row count are not worth splitting, regardless of their share of the data.
SMALL_GROUP = 5000

# Maximum number of narrow rows to sort in one task (tens of megabytes).
ROWS_PER_TASK = 250_000

# Group sizes are estimated by sampling one in this many rows.
ROWS_PER_PROBE = 50

# Maximum number of narrow rows to broadcast (at most tens of megabytes).
BROADCAST_ROWS = 500_000

# Bloom filter size: number of Spark bitmaps and bits per bitmap.
_FILTER_BITMAPS, _BITMAP_BITS = 16, 32_768

_SALT = "_salt"
_OTHER_SALT = "_other_salt"
_GROUP = "_group"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of keys with too many rows for one task, capped at the number of shuffle partitions."""

    keys: Sequence[str]
    salts_by_hash: Mapping[int, int]
    estimated_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        above_rows: int | None = None,
        task_rows: float = math.inf,
    ) -> HotKeys:
        """Sample the key columns in one scan to detect keys with more rows than an average shuffle partition.

        A key with more than ``task_rows`` rows is hot even if the average is higher.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sampled_hashes = (
            rows.select(*keys)
            .sample(1 / ROWS_PER_PROBE, seed=0)
            .select(F.xxhash64(*keys).alias("hash"))
        )
        top_counts = (
            sampled_hashes.rollup("hash")
            .count()
            .orderBy(F.desc("count"))
            .take(num_partitions + 1)
        )
        estimated_counts = {
            key_hash: count * ROWS_PER_PROBE for key_hash, count in top_counts
        }
        estimated_rows = estimated_counts.pop(None, 0)
        threshold = min(
            above_rows or max(SMALL_GROUP, estimated_rows / num_partitions), task_rows
        )
        salts_by_hash = {
            h: min(math.ceil(n / ROWS_PER_SALT), num_partitions)
            for h, n in estimated_counts.items()
            if n > threshold
        }
        return cls(keys, salts_by_hash, estimated_rows)

    def __bool__(self) -> bool:
        return bool(self.salts_by_hash)

    def holds(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return F.xxhash64(*self.keys).isin(list(self.salts_by_hash))

    def salts(self) -> Column:
        """Return the number of salt buckets for each row's key."""
        if not self:
            return F.lit(1)
        salt_counts = F.map_from_arrays(
            F.lit(list(self.salts_by_hash)), F.lit(list(self.salts_by_hash.values()))
        )
        return F.when(self.holds(), salt_counts[F.xxhash64(*self.keys)]).otherwise(1)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        spread_by: Sequence[Column | str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the key columns, salting only the hot keys."""
        if not self:
            return rows.join(lookup, list(self.keys), how)
        return _salted_join(rows, lookup, self.keys, spread_by, how, self.salts())


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the input.

    Spark estimates table size from compressed files. Names and definitions compress so well that millions of rows
    can be estimated at a few megabytes, and would all be collected on the driver for a broadcast.
    """
    return rows.hint("merge")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup``, such as one row per database or a list of exceptions.

    Every key is salted into ``SALTS`` buckets by hashing ``spread_by``, and the lookup is replicated to each bucket.
    Both sides are reshuffled, which lets adaptive query execution split any partitions that are still skewed.
    """
    return _salted_join(rows, lookup, keys, spread_by, how, F.lit(SALTS))


def hot_key_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that is too large to replicate, salting only the hot keys in ``rows``."""
    return HotKeys.of(rows, keys).join(rows, lookup, spread_by, how)


def anti_join_keys(
    rows: DataFrame,
    exclusions: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Anti-join ``rows`` to ``exclusions`` on narrow keys, broadcasting the exclusions only if their count is small."""
    excluded_keys = exclusions.select(*keys)
    if excluded_keys.count() > BROADCAST_ROWS:
        return hot_key_join(
            rows, disable_broadcast(excluded_keys), keys, spread_by, "left_anti"
        )
    return rows.join(F.broadcast(excluded_keys), list(keys), "left_anti")


def build_bloom_filter(build_side: DataFrame, keys: Sequence[str]) -> Column:
    """Build a fixed-size Bloom filter predicate that matches every key in ``build_side``, with few false positives.

    Apply it before a join to avoid shuffling non-matching rows. The false positive rate grows with the number of
    keys, to about one in six at 100,000 keys, but never affects the join result.
    """
    bit_index_sql = (
        f"pmod(xxhash64({', '.join(keys)}), {_FILTER_BITMAPS * _BITMAP_BITS})"
    )
    segment_template = f"bitmap_construct_agg(if(bit DIV {_BITMAP_BITS} = {{}}, bit % {_BITMAP_BITS}, NULL))"
    segment_exprs = map(segment_template.format, range(_FILTER_BITMAPS))
    bitmap = (
        build_side.selectExpr(f"{bit_index_sql} AS bit")
        .selectExpr(f"concat({', '.join(segment_exprs)})")
        .scalar()
    )
    byte = F.conv(
        F.hex(F.substr(bitmap, F.expr(f"int({bit_index_sql} DIV 8) + 1"), F.lit(1))),
        16,
        10,
    ).cast("int")
    return F.bit_get(byte, F.expr(f"int({bit_index_sql} % 8)")) == 1


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed.

    Each hot key is split into a grid of salt pairs. Each pair joins one bucket of left rows to one bucket
    of right rows, so no task receives either side in full.
    """
    if not HotKeys.of(
        left.select(*keys).unionByName(right.select(*keys)),
        keys,
        above_rows=ROWS_PER_SALT,
    ):
        return left.join(right, list(keys))
    # Size each side's salt count independently, so a large side is not replicated just to split a small one.
    num_left_salts, num_right_salts = (
        HotKeys.of(side, keys, above_rows=ROWS_PER_SALT).salts()
        for side in (left, right)
    )
    salted_left = left.withColumn(
        _SALT, _hash_salt([left_id], num_left_salts)
    ).withColumn(_OTHER_SALT, _explode_salts(num_right_salts))
    salted_right = right.withColumn(
        _OTHER_SALT, _hash_salt([right_id], num_right_salts)
    ).withColumn(_SALT, _explode_salts(num_left_salts))
    return salted_left.join(salted_right, [*keys, _SALT, _OTHER_SALT]).drop(
        _SALT, _OTHER_SALT
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row, treating null as a regular key value.

    Regular groups use a single window. Hot groups avoid the shuffle: each is aggregated to one row and joined back
    with a broadcast, which is safe because there are no more hot groups than shuffle partitions.
    """
    hot_keys = HotKeys.of(rows, keys)
    window_exprs = {
        name: aggregate.over(Window.partitionBy(*keys))
        for name, aggregate in aggregates.items()
    }
    if not hot_keys:
        return rows.withColumns(window_exprs)
    hot_rows = rows.filter(hot_keys.holds()).withColumn(_GROUP, F.struct(*keys))
    hot_aggregates = hot_rows.groupBy(_GROUP).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    regular_rows = rows.filter(~hot_keys.holds()).withColumns(window_exprs)
    return regular_rows.unionByName(
        hot_rows.join(F.broadcast(hot_aggregates), _GROUP, "left").drop(_GROUP)
    )


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str,
    num_salts: Column,
) -> DataFrame:
    salted_rows = rows.withColumn(_SALT, _hash_salt(spread_by, num_salts))
    return salted_rows.join(
        lookup.withColumn(_SALT, _explode_salts(num_salts)), [*keys, _SALT], how
    ).drop(_SALT)


def _hash_salt(spread_by: Sequence[Column | str], num_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))
