"""Parse user-supplied price files into typed prices and report rejected files and records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.parsing import read_date, read_number
from marketsquare.functions.text import is_missing
from marketsquare.operators.joins import salted_join
from marketsquare.operators.projection import with_pushdown_barrier
from marketsquare.prices.cleaning import PRICE_COLUMNS
from marketsquare.sources.csv_folder import read_columns
from marketsquare.storage.scratch import materialize

# Maps each required CSV header to the column that holds its raw text.
PRICE_FILE_COLUMNS = {"Date": "date_text", "Ticker": "ticker", "Close": "close_text"}

# Only CSV files at the top level of the folder are treated as price files.
PRICE_FILE_PATTERN = r"\A[^/]*\.(?i)csv\z"


def parse_price_records(
    blocks: DataFrame, exact_names: bool = False, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Read a folder's price files with ``read_columns`` and add typed ``trade_date`` and ``close_price`` columns.

    With ``exact_names``, the file extension and the header names must match in case and spacing. See ``read_date``
    for ``date_formats``.
    """
    price_blocks = blocks.filter(F.col("file_path").rlike(PRICE_FILE_PATTERN))
    if exact_names:
        price_blocks = price_blocks.filter(F.col("file_path").endswith(".csv"))
    return _parse_typed_records(price_blocks, exact_names, date_formats)


def _parse_typed_records(
    blocks: DataFrame, exact_names: bool, date_formats: Sequence[str]
) -> DataFrame:
    return with_pushdown_barrier(
        read_columns(blocks, PRICE_FILE_COLUMNS, exact_names),
        trade_date=read_date(F.col("date_text"), date_formats),
        close_price=read_number(F.col("close_text")),
    )


def is_valid_record() -> Column:
    """Return a predicate that is true when a price record has both a date and a close."""
    return F.isnotnull("trade_date") & F.isnotnull("close_price")


def extract_valid_prices(records: DataFrame) -> DataFrame:
    """Return the valid records as a price table, without normalizing tickers or removing duplicates."""
    return records.filter(is_valid_record()).select(*PRICE_COLUMNS)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``extract_valid_prices`` drops, with their location and first validation error."""
    reason = (
        F.when(is_missing(F.col("date_text")), "missing_date")
        .when(F.isnull("trade_date"), "bad_date")
        .when(is_missing(F.col("close_text")), "missing_close")
        .otherwise("bad_close")
    )
    return records.filter(F.isnotnull("record_no") & ~is_valid_record()).select(
        "file_path",
        "record_no",
        reason.alias("reason"),
        "date_text",
        "ticker",
        "close_text",
    )


def audit_files(blocks: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Report the load status, missing columns, and total and valid record counts of every file in a folder."""
    is_price_file = F.col("file_path").rlike(PRICE_FILE_PATTERN)
    status = (
        F.when(~is_price_file, "ignored")
        .when(~F.col("has_header"), "empty")
        .when(F.isnotnull("absent_columns"), "missing_columns")
        .otherwise("loaded")
    )
    masked_blocks = blocks.withColumn(
        "records", F.when(is_price_file, F.col("records"))
    )
    return (
        _parse_typed_records(
            masked_blocks, exact_names=False, date_formats=date_formats
        )
        .groupBy("file_path", "has_header", "absent_columns")
        .agg(
            F.count("record_no").alias("n_records"),
            F.count_if(is_valid_record()).alias("n_kept"),
        )
        .select(
            "file_path",
            status.alias("verdict"),
            F.when(status == "missing_columns", F.col("absent_columns")).alias(
                "absent_columns"
            ),
            *(
                F.when(status == "loaded", F.col(name)).alias(name)
                for name in ("n_records", "n_kept")
            ),
        )
    )


class StrictLoadResult(NamedTuple):
    """Prices from the files that passed validation, and the rejected files with their rejection reasons."""

    prices: DataFrame
    refused: DataFrame


def load_prices_strict(
    blocks: DataFrame, date_formats: Sequence[str] = ()
) -> StrictLoadResult:
    """Load prices, rejecting an entire file if it lacks an exactly named column or has an unparseable date.

    From the remaining files, keep the valid records that have a non-null ticker.
    """
    reason = F.when(F.isnotnull("absent_columns"), "missing_columns").when(
        F.isnull("trade_date") & ~is_missing(F.col("date_text")), "bad_date"
    )
    parsed = parse_price_records(blocks, exact_names=True, date_formats=date_formats)
    records = materialize(
        parsed.withColumn("reason", reason).drop("date_text", "close_text")
    )
    rejected_files = materialize(
        records.filter(F.isnotnull("reason"))
        .groupBy("file_path", "reason", "absent_columns")
        .agg(F.min("record_no").alias("first_bad_record"))
    )
    candidates = records.filter(is_valid_record() & F.isnotnull("ticker")).select(
        "file_path", "record_no", *PRICE_COLUMNS
    )
    joined = salted_join(candidates, rejected_files, ["file_path"], "record_no", "left")
    return StrictLoadResult(
        joined.filter(F.isnull("reason")).select(*PRICE_COLUMNS), rejected_files
    )
