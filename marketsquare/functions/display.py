"""Number formatting and colour scales for the report."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RGB hex colours for the minimum, median and maximum return.
LOW_COLOR = "F8696B"
MIDDLE_COLOR = "FFEB84"
HIGH_COLOR = "63BE7B"


def _round_two_decimals(value: Column) -> Column:
    """Round half away from zero. Rounding to eight decimals first removes floating-point error near ties."""
    return F.round(F.round(value, 8), 2)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. ``-12.34%``. Nulls are preserved."""
    return F.when(
        fraction.isNotNull(),
        F.format_string("%.2f%%", _round_two_decimals(fraction * 100)),
    )


def format_price(price: Column) -> Column:
    """Format a price with thousands separators, e.g. ``1,234.50``. Nulls are preserved."""
    return F.when(
        price.isNotNull(), F.format_string("%,.2f", _round_two_decimals(price))
    )


def scale_position(value: Column, low: Column, middle: Column, high: Column) -> Column:
    """Map a value to a piecewise linear scale that is 0 at ``low``, 0.5 at ``middle`` and 1 at ``high``."""
    return (
        F.when(value == middle, 0.5)
        .when(value < middle, 0.5 * F.try_divide(value - low, middle - low))
        .otherwise(0.5 + 0.5 * F.try_divide(value - middle, high - middle))
    )


def scale_color(position: Column) -> Column:
    """Return the RGB hex colour at a position on the red-yellow-green scale. Nulls are preserved."""

    def interpolate_channel(low: int, middle: int, high: int) -> Column:
        lower_half = low + (middle - low) * (position * 2)
        upper_half = middle + (high - middle) * (position * 2 - 1)
        return F.floor(F.when(position <= 0.5, lower_half).otherwise(upper_half) + 0.5)

    color_stops = (
        bytes.fromhex(color) for color in (LOW_COLOR, MIDDLE_COLOR, HIGH_COLOR)
    )
    return F.when(
        position.isNotNull(),
        F.format_string("%02X%02X%02X", *map(interpolate_channel, *color_stops)),
    )
