"""Time arithmetic on zone-less timestamps.

Elapsed time is measured in microseconds and turned into 86,400-second days, not
calendar days: ``datediff`` would count midnights and ``timestampdiff(DAY)``
truncates towards zero, while the rules here floor (minus one hour is day -1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def elapsed_micros(start, end) -> Column:
    """``end - start`` in microseconds; null when either side is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_days(start, end) -> Column:
    """Fractional days between two times (seconds / 86,400)."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_DAY))


def day_floor(start, end) -> Column:
    """Whole elapsed days, floored (negative spans stay negative)."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def month_offset(month, first_month) -> Column:
    """Months from ``first_month`` to ``month``: 12 x year gap + month gap."""
    m, f = _c(month), _c(first_month)
    return ((F.year(m) - F.year(f)) * 12 + (F.month(m) - F.month(f))).cast("bigint")


def weekday_monday0(ts) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return (F.weekday(_c(ts))).cast("int")
