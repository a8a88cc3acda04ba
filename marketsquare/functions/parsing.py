"""Parse dates, timestamps and numbers from strings.

Spark's casts are too lenient for manually edited files: they accept ``2024-03-01 junk`` as a date and ``1d`` as a
number. Each parser here validates the format first and returns null for invalid input. Leading and trailing
whitespace is allowed. Custom ``formats`` are Spark datetime patterns, such as ``yyyy/MM/dd``. They are tried in
order before the default formats, so ``d/M/yyyy`` can be used to disambiguate 1/3/2024.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketsquare.functions.numeric import finite_or_null
from marketsquare.functions.text import WHITESPACE, strip

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def _anchor_pattern(pattern: str) -> str:
    """Anchor a regex, allowing surrounding whitespace as casts do. Stripping it instead would copy every string."""
    return rf"\A[{WHITESPACE}]*{pattern}[{WHITESPACE}]*\z"


ISO_DATE = _anchor_pattern(rf"{_YEAR}-\d\d-\d\d(?:{_TIME_OF_DAY}{_UTC_OFFSET}?)?")
US_DATE = _anchor_pattern(rf"(\d\d?)/(\d\d?)/({_YEAR})")
ISO_TIME = _anchor_pattern(rf"{_YEAR}-\d\d-\d\d{_TIME_OF_DAY}")
US_TIME = _anchor_pattern(rf"\d\d/\d\d/{_YEAR} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M")
NUMBER = _anchor_pattern(r"[+-]?(?>\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def _try_parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a timestamp or return null. ``to_timestamp_ntz`` has no try variant, so ``try_to_timestamp`` guards it."""
    args = strip(text), F.lit(pattern)
    return F.when(F.try_to_timestamp(*args).isNotNull(), F.to_timestamp_ntz(*args))


def read_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``M/d/yyyy`` date. A time or UTC offset after an ISO date is ignored."""
    iso = F.when(text.rlike(ISO_DATE), text).when(
        text.rlike(US_DATE), F.regexp_replace(text, US_DATE, "$3-$1-$2")
    )
    return F.coalesce(
        *(_try_parse_timestamp(text, pattern).cast("date") for pattern in formats),
        iso.try_cast("date"),
    )


def read_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a local timestamp in ``MM/dd/yyyy hh:mm:ss AM`` or ISO format as ``timestamp_ntz``."""
    first_slash = F.instr(text, "/")
    layout = "MM/dd/yyyy hh:mm:ss"
    year, month, day, hour, minute, second = (
        F.substring(
            text, first_slash + (layout.index(field) - layout.index("/")), len(field)
        ).try_cast("int")
        for field in ("yyyy", "MM", "dd", "hh", "mm", "ss")
    )
    hour_of_day = hour % 12 + F.when(text.contains("PM"), 12).otherwise(0)
    us_timestamp = F.try_make_timestamp_ntz(
        year, month, day, hour_of_day, minute, second
    )
    fallback = F.when(text.rlike(US_TIME), us_timestamp).when(
        text.rlike(ISO_TIME), text.try_cast("timestamp_ntz")
    )
    return F.coalesce(
        *(_try_parse_timestamp(text, pattern) for pattern in formats), fallback
    )


def read_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent. ``1,000``, ``$3``, ``NaN`` and ``inf`` return null."""
    return F.when(text.rlike(NUMBER), finite_or_null(text.try_cast("double")))
