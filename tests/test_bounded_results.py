"""Use brute force to check the error bounds and invariants of queries with more than one valid result."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F

from tableferry.operators.comparison import (
    compare_profiles,
    compare_ranges,
    compare_table_digests,
)
from tableferry.queries import durations, progress, table_checks, work_queues
from tableferry.queries.common import OPERATIONS_SQL
from tableferry.sources.local_rows import create_local_dataframe
from tests.support import connect_duckdb, sort_rows, collect_sorted_rows


def assert_is_quantile(value, sorted_values, quantile):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank / len(sorted_values) <= quantile + 0.002
    assert upper_rank / len(sorted_values) >= quantile - 0.002


def test_duration_percentiles(spark, data_dir):
    sql = f"SELECT category, list(seconds_taken ORDER BY seconds_taken) FROM {OPERATIONS_SQL} GROUP BY ALL"
    durations_by_category = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    result = durations.duration_percentiles(spark, data_dir).collect()
    assert sorted(row.category for row in result) == sorted(durations_by_category)
    for row in result:
        sorted_durations = durations_by_category[row.category]
        assert (row.operations, row.max_seconds) == (
            len(sorted_durations),
            sorted_durations[-1],
        )
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_is_quantile(value, sorted_durations, quantile)


def test_key_split_points(spark, data_dir):
    keys = [
        key
        for (key,) in connect_duckdb(data_dir)
        .sql("SELECT entry_no FROM ledger_entry ORDER BY 1")
        .fetchall()
    ]
    result = sorted(table_checks.key_split_points(spark, data_dir).collect())
    assert [row.split_no for row in result] == list(range(1, 16))
    assert [row.split_key for row in result] == sorted(row.split_key for row in result)
    for row in result:
        assert_is_quantile(row.split_key, keys, row.split_no / 16)
        assert (row.rows_up_to, row.total_rows) == (
            bisect_right(keys, row.split_key),
            len(keys),
        )


def test_column_profiles(spark, data_dir):
    connection = connect_duckdb(data_dir)
    tables = {"source": "site_user", "target": "site_user_copy"}
    result = table_checks.compare_column_profiles(spark, data_dir).collect()
    assert len({(row.side, row.column_name) for row in result}) == len(result) == 16
    for side, column, row_count, null_count, approx_distinct in result:
        sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {tables[side]}"
        *expected_counts, exact_distinct = connection.execute(sql).fetchone()
        assert [row_count, null_count] == expected_counts
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_distinct_count_estimates_match_for_equal_high_cardinality_sets(spark):
    source = spark.range(200_000, numPartitions=1).withColumn(
        "nothing", F.lit(None).cast("string")
    )
    target = source.union(source).repartition(5)
    estimates = {
        (row.column_name, row.distinct_values)
        for row in compare_profiles(source, target).collect()
    }
    assert len(estimates) == 2
    assert dict(estimates)["nothing"] == 0
    assert abs(dict(estimates)["id"] - 200_000) <= 10_000


def test_range_checksums(spark, data_dir):
    sides = defaultdict(set), defaultdict(set)
    for side, table in zip(sides, ("site_user", "site_user_copy"), strict=True):
        for row in connect_duckdb(data_dir).sql(f"FROM {table}").fetchall():
            side[row[0] // 100].add(row)
    result = table_checks.compare_range_checksums(spark, data_dir).collect()
    assert sorted(row.range_no for row in result) == sorted({*sides[0], *sides[1]})
    assert {row.same for row in result} == {True, False}
    for row in result:
        source, target = (side[row.range_no] for side in sides)
        assert (row.source_rows, row.target_rows, row.same) == (
            len(source),
            len(target),
            source == target,
        )
        assert (row.source_digest is None, row.target_digest is None) == (
            not source,
            not target,
        )
        assert (row.source_digest == row.target_digest) == row.same


def test_digests_detect_values_moved_between_rows_or_columns(spark):
    schema = "id long, a string, b string"
    source = [
        (0, None, "x"),
        (10, "ab", "c"),
        (20, "p", "q"),
        (21, "r", "s"),
        (30, None, None),
    ]
    target = [
        (0, "x", None),
        (10, "a", "bc"),
        (20, "r", "q"),
        (21, "p", "s"),
        (30, "", None),
    ]
    result = compare_ranges(
        create_local_dataframe(spark, source, schema),
        create_local_dataframe(spark, target, schema),
        "id",
        10,
    )
    assert [row.same for row in result.collect()] == [False] * 4


def test_table_digests_account_for_nested_values_and_duplicate_rows(spark):
    row = ([None, 1], {"a": 1})
    swapped_row = ([1, None], {"a": 1})
    source, *targets = (
        create_local_dataframe(spark, rows, "list array<int>, pairs map<string,int>")
        for rows in (
            [row, row, swapped_row],
            [swapped_row, row, row],
            [row, swapped_row, swapped_row],
            [],
        )
    )
    results = [
        tuple(compare_table_digests(source, target).first()) for target in targets
    ]
    assert results == [(3, 3, True), (3, 3, False), (3, 0, False)]


def test_import_lanes_are_balanced(spark, data_dir):
    sql = "SELECT schema_name, table_name, row_count, id FROM migration_status WHERE imported = 'N' AND error = 'N'"
    pending_tables = {
        tuple(row[:3]): row[3] for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    result = collect_sorted_rows(work_queues.balance_import_lanes(spark, data_dir))
    assert sort_rows(row[:3] for row in result) == sort_rows(pending_tables)

    lanes_by_database = defaultdict(lambda: {lane: [] for lane in (1, 2, 3, 4)})
    for row in sorted(result, key=lambda row: (row[2], pending_tables[row[:3]])):
        lanes_by_database[row[0]][row[3]].append(max(row[2], 0))
        assert row[4] == len(lanes_by_database[row[0]][row[3]])
    for lanes in lanes_by_database.values():
        weights = [weight for lane in lanes.values() for weight in lane]
        table_counts = list(map(len, lanes.values()))
        assert max(table_counts) - min(table_counts) <= 1
        assert max(map(sum, lanes.values())) <= sum(weights) / 4 + max(weights)


def test_import_times_are_sorted_by_ascending_duration(spark, sample_dir):
    seconds = [
        row.seconds_taken for row in progress.import_times(spark, sample_dir).collect()
    ]
    assert seconds == sorted(seconds)
