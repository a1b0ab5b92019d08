"""Test column expressions against known values and exact Python arithmetic."""

from datetime import datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tableferry.functions import numbers, text_values, times
from tableferry.sources.local_rows import create_local_dataframe
from tests.awkward import EDGE_CASE_STRINGS, EDGE_CASE_TIMESTAMPS


def evaluate(spark, rows, schema, expression):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("ticks", "decimals", "text"),
    [
        (0, 0, "00:00:00"),
        (339, 0, "00:05:39"),
        (16_105, 0, "04:28:25"),
        (3_600_000, 0, "1000:00:00"),
        (-61, 0, "-00:01:01"),
        (5_429_949, 4, "00:09:02.9949"),
        (1, 6, "00:00:00.000001"),
        (None, 0, None),
    ],
)
def test_format_duration(spark, ticks, decimals, text):
    assert evaluate(
        spark, [(ticks,)], "ticks long", times.format_duration("ticks", decimals)
    ) == [text]


def test_scaled_ratio_rounds_once_half_away_from_zero(spark):
    cases = list(
        product(
            [0, 1, 5, -5, 25, 49_999_999, 2**63 - 1, -(2**63)],
            [1, 2, -2, 3, 1000, 10**10, 2**62],
        )
    )

    def exact_ratio(numerator, denominator):
        scaled = Fraction(numerator * 100, denominator)
        return int(abs(scaled) + Fraction(1, 2)) * (1 if scaled >= 0 else -1)

    assert evaluate(
        spark, cases, "a long, b long", numbers.scaled_ratio("a", "b", 2)
    ) == [exact_ratio(*c) for c in cases]


def test_format_ratio(spark):
    cases = [(12_221_311, 12_101), (1, 8), (-1, 1000), (7, 0)]
    formatted = evaluate(
        spark, cases, "a long, b long", numbers.format_ratio("a", "b", 2)
    )
    assert formatted == ["1,009.94", "0.13", "0.00", None]


def test_floor_div_is_exact_at_int64_bounds(spark):
    values = [-(2**63), -101, -100, -1, 0, 99, 2**63 - 1]
    result = evaluate(
        spark, [(value,) for value in values], "a long", numbers.floor_div("a", 100)
    )
    assert result == [value // 100 for value in values]


def test_seconds_between_truncates_toward_zero_across_dst_transition(spark):
    start = datetime(2025, 3, 9, 2, 30, 0, 100_000)
    end = datetime(2025, 3, 9, 3, 10, 0, 900_000)
    rows = [(start, end), (end, start)]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate(spark, rows, schema, times.seconds_between("a", "b")) == [
        2400,
        -2400,
    ]
    assert evaluate(spark, rows, schema, times.micros_between("a", "b")) == [
        2_400_800_000,
        -2_400_800_000,
    ]


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (times.hour_start, lambda ts: ts.replace(minute=0, second=0, microsecond=0)),
        (times.whole_second, lambda ts: ts.replace(microsecond=0)),
        (times.iso_text, lambda ts: ts.isoformat(timespec="seconds") + "+00:00"),
        (times.micros_text, lambda ts: ts.isoformat(" ", "microseconds")),
        (
            lambda column: times.from_epoch_micros(times.epoch_micros(column)),
            lambda ts: ts,
        ),
    ],
)
def test_time_expressions_ignore_session_time_zone(spark, function, in_python):
    result = evaluate(
        spark, [(ts,) for ts in EDGE_CASE_TIMESTAMPS], "t timestamp_ntz", function("t")
    )
    assert result == [ts and in_python(ts) for ts in EDGE_CASE_TIMESTAMPS]


def test_escape_round_trips_and_produces_single_line(spark):
    texts = [text for text in EDGE_CASE_STRINGS if text is not None] + [
        "".join(c) for c in product("\\n\n'0", repeat=4)
    ]
    escaped = text_values.escape(F.col("text"), also="'\"")
    rows = [(text,) for text in texts]
    assert evaluate(spark, rows, "text string", text_values.unescape(escaped)) == texts
    assert not any(
        set(line) & set("\n\r\0")
        for line in evaluate(spark, rows, "text string", escaped)
    )
