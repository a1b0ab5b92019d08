"""Exact integer arithmetic for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import as_column

_WIDE_INTEGER = "decimal(38,0)"


def trunc_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity. Exact for all 64-bit values."""
    return trunc_div(dividend, divisor) - (as_column(dividend) % divisor < 0).cast(
        "long"
    )


def scaled_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return the ratio of two integers in units of ``10 ** -decimals``, or null if the denominator is zero.

    Rounds half away from zero using integer arithmetic. Spark's division already loses precision, so rounding its
    result could introduce a double-rounding error.
    """
    dividend = as_column(numerator).cast(_WIDE_INTEGER)
    divisor = F.nullif(as_column(denominator), F.lit(0)).cast(_WIDE_INTEGER)
    shifted = F.abs(dividend) * (2 * 10**decimals) + F.abs(divisor)
    step = F.abs(divisor) * 2
    magnitude = ((shifted - shifted % step) / step).cast(_WIDE_INTEGER)
    return F.when((dividend < 0) != (divisor < 0), -magnitude).otherwise(magnitude)


def format_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Format the ratio of two integers with thousands separators, such as '1,009.94'."""
    return F.format_number(
        scaled_ratio(numerator, denominator, decimals) / 10**decimals, decimals
    )
