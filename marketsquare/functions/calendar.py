"""Date and time expressions for bar intervals, lookback periods and wall-clock arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback periods and bar intervals supported by a fetch. The "max" period has no lower bound.
LOOKBACK_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24}
UNLIMITED_LOOKBACK = "max"
LOOKBACKS = (*LOOKBACK_MONTHS, UNLIMITED_LOOKBACK)
INTERVALS = ("1d", "1wk", "1mo")
DEFAULT_LOOKBACK = "3mo"
DEFAULT_INTERVAL = "1d"


def day_of(time: Column) -> Column:
    """Return the date of a wall-clock timestamp."""
    return time.cast("date")


def month_start(time: Column) -> Column:
    """Truncate a date or wall-clock timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def month_label(time: Column) -> Column:
    """Format a date or wall-clock timestamp as ``yyyy-MM``."""
    return F.substring_index(day_of(time).cast("string"), "-", 2)


def bar_start(day: Column, interval: Column) -> Column:
    """Return the start date of the bar containing ``day``, or null for an unknown interval. Weeks start on Monday."""
    return (
        F.when(interval == "1d", day)
        .when(interval == "1wk", F.trunc(day, "week"))
        .when(interval == "1mo", F.trunc(day, "month"))
    )


def period_start(end_date: Column, lookback: Column) -> Column:
    """Return the start date of the lookback period ending on ``end_date``, or null for an unknown lookback."""
    start = F.when(lookback == UNLIMITED_LOOKBACK, F.expr("DATE '0001-01-01'"))
    for name, months in LOOKBACK_MONTHS.items():
        start = start.when(lookback == name, F.add_months(end_date, -months) + 1)
    return start


def seconds_between(start: Column, end: Column) -> Column:
    """Return wall-clock seconds from ``start`` to ``end`` as an exact decimal, ignoring daylight saving time."""
    return (end - start).cast("decimal(18,6)")


def clock_micros(time: Column) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return (
        seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), time) * 1_000_000
    ).cast("long")


def window_start(time: Column, minutes: int) -> Column:
    """Return the start of the ``minutes``-minute tumbling window containing ``time``, aligned to midnight."""
    minute_of_day = F.hour(time) * 60 + F.minute(time)
    return day_of(time).cast("timestamp_ntz") + (
        minute_of_day - minute_of_day % minutes
    ) * F.expr("INTERVAL 1 MINUTE")
