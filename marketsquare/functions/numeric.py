"""Column expressions for finite-value checks, returns and rolling statistics."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

TRADING_DAYS_PER_YEAR = 252


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_positive(value: Column) -> Column:
    """Check that the value is finite and greater than zero."""
    return value.isNotNull() & (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def simple_return(current: Column, base: Column) -> Column:
    """Compute ``current / base - 1`` as a fraction, or null if either input is null or the base is zero."""
    return F.try_divide(current, base) - 1


def annualize(
    stddev: Column, periods_per_year: float = TRADING_DAYS_PER_YEAR
) -> Column:
    """Annualise a single-period standard deviation."""
    return stddev * math.sqrt(periods_per_year)


def pct_change(value: Column, window: WindowSpec, periods: int = 1) -> Column:
    """Compute the simple return relative to the value ``periods`` rows earlier in the window."""
    return simple_return(value, F.lag(value, periods).over(window))


def moving_average(value: Column, window: WindowSpec, periods: int) -> Column:
    """Compute the mean of the last ``periods`` values, or null if any of them is missing."""
    frame = window.rowsBetween(1 - periods, 0)
    return F.when(F.count(value).over(frame) == periods, F.avg(value).over(frame))


def moving_stddev(
    value: Column, window: WindowSpec, periods: int, shift: int = 0
) -> Column:
    """Compute the sample standard deviation of ``periods`` values, or null if any of them is missing.

    The frame ends ``shift`` rows after the current row: -1 excludes the current row, and ``periods`` covers only
    the following rows.
    """
    frame = window.rowsBetween(shift + 1 - periods, shift)
    return F.when(
        F.count(value).over(frame) == periods, F.stddev_samp(value).over(frame)
    )
