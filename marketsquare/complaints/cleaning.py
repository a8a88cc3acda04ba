"""Validate and filter the complaint log. Labels are not normalized, so spelling variants remain distinct."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.calendar import seconds_between
from marketsquare.functions.parsing import read_time
from marketsquare.functions.text import is_missing, normalize_label
from marketsquare.operators.projection import with_pushdown_barrier

LABEL_COLUMNS = ("complaint_type", "borough", "status")
REQUIRED_COLUMNS = ("created_date", *LABEL_COLUMNS)


def has_labels() -> Column:
    """Check that complaint type, borough and status are all present."""
    return reduce(and_, (~is_missing(F.col(name)) for name in LABEL_COLUMNS))


def is_closed() -> Column:
    """Check whether the status is Closed (case-insensitive)."""
    return F.col("status").rlike(r"\A(?i)closed\z")


def with_created_at(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Add ``created_at``, which is null where ``created_date`` cannot be parsed."""
    return with_pushdown_barrier(
        raw_df, created_at=read_time(F.col("created_date"), date_formats)
    )


def clean_requests(raw_df: DataFrame) -> DataFrame:
    """Return rows with all labels and a parseable creation time, adding ``created_at``. Duplicates are kept."""
    return with_created_at(raw_df.filter(has_labels())).filter(
        F.isnotnull("created_at")
    )


def rejected_requests(raw_df: DataFrame) -> DataFrame:
    """Return the rows dropped by ``clean_requests``, each with its first validation error and the invalid value."""

    def build_error(reason: str, column: str) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.col(column).alias("bad_value"))

    missing = [
        F.when(is_missing(F.col(name)), build_error(f"missing_{name}", name))
        for name in REQUIRED_COLUMNS
    ]
    return (
        raw_df.filter(~has_labels() | read_time(F.col("created_date")).isNull())
        .withColumn(
            "fault",
            F.coalesce(*missing, build_error("bad_created_date", "created_date")),
        )
        .select("request_id", "exported_at", "fault.*")
    )


def get_latest_exports(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``request_id``, keeping ``exported_at`` and the given columns from the latest export."""
    return (
        raw_df.groupBy("request_id")
        .agg(F.max(F.struct("exported_at", *columns)).alias("last"))
        .select("request_id", "last.*")
    )


def current_requests(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest export of each request, dropping the request entirely if that export is invalid."""
    return clean_requests(get_latest_exports(raw_df, *REQUIRED_COLUMNS, *extra_columns))


def with_resolution_time(requests: DataFrame) -> DataFrame:
    """Add ``closed_at`` and ``hours`` to close; both are null if the close time is invalid or precedes creation."""
    created_at = F.col("created_at")
    parsed_closed_at = F.col("written")
    closed_at = F.when(parsed_closed_at >= created_at, parsed_closed_at)
    return (
        with_pushdown_barrier(requests, written=read_time(F.col("closed_date")))
        .withColumns(
            {
                "closed_at": closed_at,
                "hours": seconds_between(created_at, closed_at).cast("double") / 3600,
            }
        )
        .drop("written")
    )


def filter_with_address(requests: DataFrame) -> DataFrame:
    """Return requests that have an address, with the address trimmed and uppercased."""
    address = F.col("address")
    return requests.filter(~is_missing(address)).withColumn(
        "address", normalize_label(address)
    )
