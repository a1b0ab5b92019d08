"""Test START/END event pairing and the reports built on it against hand-calculated results."""

import pytest

from tableferry.operators import pairing, reports, timing
from tests.support import create_log_df, collect_sorted_rows, create_status_df

LOG_EVENTS = {
    "retried": [(0, "START"), (5, "END"), (10, "START"), (30, "END")],
    "aborted": [(0, "START"), (4, "START"), (9.9, "END"), (20, "START")],
    "instant": [(7, "END"), (7, "START")],
    "stray_end": [(0, "END"), (3, "START"), (50, "END"), (11, "END")],
    "backwards": [(0, "END"), (3, "START")],
    "end_only": [(0, "END")],
}


@pytest.fixture(scope="module")
def log(spark):
    return create_log_df(
        spark,
        [
            (offset, table, "IMPORT_DATA", action)
            for table, events in LOG_EVENTS.items()
            for offset, action in events
        ],
    )


def test_operation_duration_spans_first_start_to_next_end(log):
    seconds_by_table = dict(
        pairing.operations(log).select("table_name", "seconds_taken").collect()
    )
    assert seconds_by_table == {
        "retried": 5,
        "aborted": 9,
        "instant": 0,
        "stray_end": 8,
    }


def test_retries_produce_multiple_event_pairs(log):
    pairs_df = pairing.all_event_pairs(log).filter("table_name = 'retried'")
    assert sorted(row.seconds_taken for row in pairs_df.collect()) == [5, 20, 30]


def test_attempts_distinguish_aborted_from_open(log):
    attempts_df = (
        pairing.attempts(log)
        .filter("table_name = 'aborted'")
        .select("attempt", "seconds_taken", "outcome")
    )
    assert collect_sorted_rows(attempts_df) == [
        (1, 9, "aborted"),
        (2, 5, "finished"),
        (3, None, "open"),
    ]


def test_blank_table_names_are_grouped_into_one_run(spark):
    log_df = create_log_df(
        spark,
        [
            (0, "", "DUMP", "START"),
            (391.5, "  ", "DUMP", "END"),
            (1, "\t", "DUMP", "END"),
        ],
    )
    assert collect_sorted_rows(
        pairing.database_summary(log_df).select("seconds_taken", "time_taken")
    ) == [(391, "00:06:31.500000")]


def test_eta_reports_match_known_values(spark):
    durations = {"a": 10, "b": 10, "c": 12_081}
    events = [
        event
        for table, end in durations.items()
        for event in ((0, table, "START"), (end, table, "END"))
    ]
    log_df = create_log_df(
        spark,
        [(offset, table, "IMPORT_DATA", action) for offset, table, action in events],
    )
    completed = [
        (table, "NYNYNYNYN", row_count)
        for table, row_count in zip(durations, [1, 10, 12_221_300], strict=True)
    ]
    status_df = create_status_df(
        spark, [*completed, ("d", "NYNYNYYNN", 1_034_000), ("e", "NNNNNNNNY", 458)]
    )
    imports_df = reports.finished_imports(pairing.operations(log_df), status_df)

    assert collect_sorted_rows(reports.eta_by_tables(imports_df, status_df)) == [
        (
            "db",
            2,
            "1,034,458",
            "12,221,311",
            "8,067",
            "02:14:27.3333",
            "03:21:41",
            "4,033.67",
            "1,009.94",
            "d",
        )
    ]
    assert reports.eta_by_rows(
        imports_df, status_df
    ).first().seconds_remaining == pytest.approx(1024.2744, abs=5e-5)


def test_retry_overhead_counts_only_time_after_first_end_and_ignores_duplicates(spark):
    cases = {
        "doubled": [(0, "START"), (0, "START"), (5, "END"), (5, "END")],
        "restarted": [(0, "START"), (4, "START"), (9, "END")],
        "repeated": [
            (0, "START"),
            (5, "END"),
            (10, "START"),
            (10, "START"),
            (30, "END"),
            (40, "START"),
        ],
    }
    log_df = create_log_df(
        spark,
        [
            (offset, "t", category, action)
            for category, events in cases.items()
            for offset, action in events
        ],
    )
    overhead_df = timing.retry_overhead(log_df)
    assert collect_sorted_rows(overhead_df) == [
        ("db", "repeated", 1, 2, 3, 20, 25),
        ("db", "restarted", 1, 1, 2, 0, 5),
    ]
