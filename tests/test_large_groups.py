"""Test that skew-aware aggregates and joins match reference results and distribute hot keys across partitions."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableferry.operators.ordering import (
    NearestNonNull,
    RunningSum,
    exact_medians,
    with_row_number,
    with_running_aggregates,
)
from tableferry.operators.skew import (
    hot_key_join,
    salted_join,
    two_sided_salted_join,
    with_group_aggregates,
)
from tableferry.sources.local_rows import create_local_dataframe
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spread_out")

SCHEMA = "key string, id long, value long"


@pytest.fixture(scope="module")
def records():
    rng = random.Random(3)
    keys = rng.choices(["hot", None, "a", "z"], [30, 20, 1, 1], k=6000) + ["single"]
    # Leave the middle of the ID range null so that some slices contain only null values.
    return [
        (key, n, rng.randint(-5, 5) if n < 200 or n > 5900 else None)
        for n, key in enumerate(keys)
    ]


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_aggregates_match_sequential_scan(spark, records):
    def scan(rows):
        totals, last_non_null, aggregates = {}, {}, {}
        for key, row_id, value in rows:
            aggregates[row_id] = totals.get(key, 0), last_non_null.get(key)
            if value is not None:
                totals[key], last_non_null[key] = totals.get(key, 0) + value, value
        return aggregates

    preceding = scan(records)
    following = scan(reversed(records))
    result_df = with_running_aggregates(
        create_local_dataframe(spark, records, SCHEMA),
        ["key"],
        ["id"],
        before={
            "sum_before": RunningSum("value"),
            "last_before": NearestNonNull("value"),
        },
        after={
            "sum_after": RunningSum("value"),
            "first_after": NearestNonNull("value"),
        },
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, *preceding[row[1]], *following[row[1]]) for row in records
    )


def test_row_numbers_without_partition_keys_are_consecutive(spark, records):
    numbered_df = with_row_number(
        create_local_dataframe(spark, records, SCHEMA), [], ["id"], "position"
    )
    assert collect_sorted_rows(numbered_df) == sort_rows(
        (*row, row[1] + 1) for row in records
    )


def test_group_aggregates_match_window_function(spark, records):
    df = create_local_dataframe(spark, records, SCHEMA)
    expected_df = df.withColumn("least", F.min("id").over(Window.partitionBy("key")))
    assert collect_sorted_rows(
        with_group_aggregates(df, ["key"], least=F.min("id"))
    ) == collect_sorted_rows(expected_df)


def test_row_numbering_distributes_hot_key_across_partitions(spark):
    df = create_local_dataframe(spark, [("hot", n, None) for n in range(8000)], SCHEMA)
    assert (
        largest_partition_share(
            with_row_number(df, ["key"], ["id"], "position").filter("position > 0")
        )
        < 0.8
    )


def test_medians_are_exact(spark, records):
    def median(key, index):
        return float(
            statistics.median(
                row[index]
                for row in records
                if row[0] == key and row[index] is not None
            )
        )

    result_df = exact_medians(
        create_local_dataframe(spark, records, SCHEMA),
        ["key"],
        {"middle_id": "id", "middle_value": "value"},
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (key, median(key, 1), median(key, 2)) for key in {row[0] for row in records}
    )


@pytest.mark.parametrize("join", [salted_join, hot_key_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, records, join, how):
    df = create_local_dataframe(spark, records, SCHEMA)
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, label int",
    )
    expected_df = df.join(lookup_df, "key", how)
    assert collect_sorted_rows(
        join(df, lookup_df, ["key"], ["id"], how).select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("join", [salted_join, hot_key_join])
def test_join_distributes_hot_key_across_partitions(spark, join):
    df = create_local_dataframe(spark, [("hot", n, None) for n in range(8000)], SCHEMA)
    assert (
        largest_partition_share(
            join(
                df,
                create_local_dataframe(spark, [("hot",)], "key string"),
                ["key"],
                ["id"],
            )
        )
        < 0.8
    )


def test_two_sided_salted_join_returns_each_match_once(spark, records):
    left_df = create_local_dataframe(spark, records, SCHEMA).select(
        "key", F.col("id").alias("left_id")
    )
    right_df = create_local_dataframe(spark, records[::150], SCHEMA).select(
        "key", F.col("id").alias("right_id")
    )
    joined_df = two_sided_salted_join(left_df, right_df, ["key"], "left_id", "right_id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_partition_share(joined_df) < 0.6
