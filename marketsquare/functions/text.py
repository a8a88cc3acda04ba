"""String helpers for whitespace, missing values, ticker symbols and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"

# Strings that spreadsheets and data tools use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks. ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_missing(text: Column) -> Column:
    """Check whether the string is null or exactly matches one of ``MISSING_MARKERS``."""
    return text.isNull() | text.isin(*MISSING_MARKERS)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_label(text: Column) -> Column:
    """Strip and uppercase a user-entered symbol or address for comparison."""
    return F.upper(strip(text))


def split_symbols(text: Column) -> Column:
    """Split a comma-separated list into normalised, non-empty symbols, preserving order and duplicates."""
    return F.array_remove(F.transform(F.split(text, ","), normalize_label), "")


def decode_path(text: Column) -> Column:
    """Decode a percent-encoded file path reported by Spark. Plus signs are preserved, not decoded as spaces."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
