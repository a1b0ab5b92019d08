"""Profile the contents of a table before or after migration."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField

from tableferry.functions.columns import as_column, backticked
from tableferry.functions.names import collation_key
from tableferry.functions.text_values import hashable
from tableferry.operators.skew import with_group_aggregates

# The quantile sketch's rank error is at most 1 / accuracy, as a fraction of the rows.
_SKETCH_ACCURACY = 10_000

# The fraction of rows by which a split point may undershoot its target, with ample margin for the sketch's error.
_SPLIT_TOLERANCE = 5 / _SKETCH_ACCURACY

# A sketch with 2 ** 14 entries is exact up to that many distinct values and has a standard error of 0.8% above that.
_DISTINCT_SKETCH_BITS = 14


def union_table_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results that share a schema, labelling their rows with ``table_name``."""
    labelled = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def content_totals(df: DataFrame) -> DataFrame:
    """Return one row of control totals for validating a copy: row count, null cells, text bytes and binary bytes."""

    def build_total_sql(template: str, data_type: type[DataType]) -> str:
        return " + ".join(
            [
                "0L",
                *(
                    template.format(backticked(name))
                    for name in _columns_of_type(df, data_type)
                ),
            ]
        )

    byte_count_sql = "coalesce(sum(octet_length({})), 0)"
    return df.selectExpr(
        "count(*) AS row_count",
        build_total_sql("count(*) - count({})", DataType) + " AS null_cells",
        build_total_sql(byte_count_sql, StringType) + " AS text_bytes",
        build_total_sql(byte_count_sql, BinaryType) + " AS blob_bytes",
    )


def column_profiles(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count and a distinct estimate that depends only on the set of values."""

    def build_profile_metrics(column: Column) -> dict[str, Column]:
        sketch = F.theta_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _DISTINCT_SKETCH_BITS
        )
        return {
            "null_count": F.count_if(column.isNull()),
            "distinct_values": F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)),
        }

    return _aggregate_per_column(df, df.columns, build_profile_metrics)


def text_hazards(df: DataFrame) -> DataFrame:
    """Count the values in each string column that a plain CSV dump or a three-byte character set would corrupt."""

    def build_hazard_metrics(text: Column) -> dict[str, Column]:
        return {
            "null_count": F.count_if(text.isNull()),
            "empty_count": F.count_if(text == ""),
            "null_lookalikes": F.count_if(text.isin("NULL", r"\N")),
            "needs_quotes": F.count_if(text.rlike(r'[,"\n\r]')),
            "padded": F.count_if(text.startswith(" ") | text.endswith(" ")),
            "wide": F.count_if(text.rlike(r"[\x{10000}-\x{10FFFF}]")),
            "max_bytes": F.max(F.octet_length(text)).cast("long"),
        }

    return _aggregate_per_column(
        df, _columns_of_type(df, StringType), build_hazard_metrics
    )


def collation_collisions(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return the rows whose ``text_col`` equals another row's, ignoring ASCII case and trailing spaces."""
    normalized = df.select(
        key_col, text_col, collation_key(text_col).alias(f"folded_{text_col}")
    )
    group_aggs = {"group_size": F.count("*"), f"first_{key_col}": F.min(key_col)}
    return with_group_aggregates(
        normalized, [f"folded_{text_col}"], **group_aggs
    ).filter(F.col("group_size") > 1)


def column_contents(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count, null count, exact distinct count and text or binary bytes.

    Each column is scanned and aggregated separately, so a wide table's rows are not expanded once per column.
    """

    def profile_column(position: int, field: StructField) -> DataFrame:
        column = as_column(field.name)
        byte_length = (
            F.octet_length(column)
            if isinstance(field.dataType, (StringType, BinaryType))
            else F.lit(0)
        )
        return df.agg(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_distinct(hashable(field)).alias("distinct_values"),
            F.coalesce(F.sum(byte_length), F.lit(0)).alias("value_bytes"),
        )

    return reduce(
        DataFrame.union,
        (profile_column(*indexed_field) for indexed_field in enumerate(df.schema, 1)),
    )


def approximate_split_points(df: DataFrame, key_col: str, num_ranges: int) -> list[int]:
    """Return at most ``num_ranges - 1`` ascending integer keys that split the rows into roughly equal ranges."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = (
        df.agg(
            F.percentile_approx(as_column(key_col), quantiles, _SKETCH_ACCURACY)
        ).first()[0]
        if quantiles
        else None
    )
    return sorted(set(bounds or []))


def split_points(df: DataFrame, key_col: str, num_ranges: int) -> DataFrame:
    """Return the keys that split the rows into ``num_ranges`` roughly equal ranges, with exact cumulative row counts.

    A sketch estimates the boundaries and a second scan counts the rows at and between them, so no input row is
    shuffled. The sketch uses doubles, which merge adjacent keys beyond 2 ** 53; those keys are counted individually.
    """
    key = as_column(key_col)
    bounds = [
        float(bound) for bound in approximate_split_points(df, key_col, num_ranges)
    ]
    key_as_double = key.cast("double")
    bucket_index = sum(
        ((key_as_double > bound).cast("int") for bound in bounds), F.lit(0)
    )
    boundary_key = F.when(key_as_double.isin(bounds), key)
    buckets = (
        df.filter(key.isNotNull())
        .groupBy(bucket_index.alias("cuts_below"), boundary_key.alias("on_cut"))
        .agg(F.max(key).alias("split_key"), F.count("*").alias("size"))
    )
    # The unpartitioned window holds only a few buckets per boundary, regardless of table size.
    running_window = Window.orderBy("split_key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = buckets.select(
        "split_key",
        F.sum("size").over(running_window).alias("rows_up_to"),
        F.sum("size").over(full_window).alias("total_rows"),
    ).withColumn("split_no", F.explode(F.sequence(F.lit(1), F.lit(num_ranges))))
    reaches_quantile = (
        F.col("rows_up_to") / F.col("total_rows")
        >= F.col("split_no") / num_ranges - _SPLIT_TOLERANCE
    )
    return (
        candidates.filter((F.col("split_no") < num_ranges) & reaches_quantile)
        .groupBy("split_no")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("split_key", "rows_up_to", "total_rows")
            )
        )
    )


def _columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Aggregate the given columns in a single scan and return one row per column."""

    def build_struct(name: str, column: Column) -> Column:
        metrics = (
            metric.alias(metric_name)
            for metric_name, metric in build_metrics(column).items()
        )
        return F.struct(
            F.lit(name).alias("column_name"), F.count("*").alias("row_count"), *metrics
        )

    structs = [build_struct(name, hashable(df.schema[name])) for name in columns]
    if not structs:
        return (
            df.agg(build_struct("", F.lit("")).alias("entry"))
            .select("entry.*")
            .limit(0)
        )
    return df.agg(F.array(*structs).alias("entries")).select(F.inline("entries"))
