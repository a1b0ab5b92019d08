"""Arithmetic and formatting for timestamps without a time zone (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``date_format`` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import as_column
from tableferry.functions.numbers import floor_div, trunc_div

MICROS_PER_SECOND = 1_000_000

_MICROSECOND = "INTERVAL 1 MICROSECOND"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return as_column(time) + F.make_dt_interval(secs=F.lit(seconds))


def epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00."""
    return micros_between(_epoch(), time)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of ``epoch_micros``."""
    return _epoch() + micros * F.expr(_MICROSECOND)


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the epoch."""
    return floor_div(epoch_micros(time), period_seconds * MICROS_PER_SECOND)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    time = as_column(time)
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def whole_second(time: Column | str) -> Column:
    """Truncate a timestamp to the second."""
    time = as_column(time)
    return hour_start(time) + F.make_dt_interval(
        mins=F.minute(time), secs=F.second(time)
    )


def iso_text(time: Column | str) -> Column:
    """Format a UTC timestamp as '2025-03-09T02:30:00+00:00', dropping fractional seconds."""
    truncated = F.substring_index(as_column(time).cast("string"), ".", 1)
    return F.concat(F.translate(truncated, " ", "T"), F.lit("+00:00"))


def micros_text(time: Column | str) -> Column:
    """Format a timestamp as '2025-03-09 02:30:00.250000', always with six fractional digits."""
    text = as_column(time).cast("string")
    fraction = F.split_part(text, F.lit("."), F.lit(2))
    return F.concat(
        F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0")
    )


def format_duration(ticks: Column | str, decimals: int = 0) -> Column:
    """Format ``ticks``, in units of ``10 ** -decimals`` seconds, as HH:MM:SS[.f] with no limit on hours."""
    ticks = as_column(ticks).cast("long")
    seconds = trunc_div(F.abs(ticks), 10**decimals)
    hours = trunc_div(seconds, 3600)
    parts = [
        F.when(ticks < 0, "-").otherwise(""),
        F.when(hours < 10, "0").otherwise(""),
        hours.cast("string"),
        F.lit(":"),
        _zero_pad(trunc_div(seconds, 60) % 60, 2),
        F.lit(":"),
        _zero_pad(seconds % 60, 2),
    ]
    if decimals:
        parts += [F.lit("."), _zero_pad(F.abs(ticks) % 10**decimals, decimals)]
    return F.concat(*parts)


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
