"""Parse CSV downloads of the complaint log into typed requests and report rejected records and files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import LABEL_COLUMNS, has_labels, with_created_at
from marketsquare.functions.calendar import month_start
from marketsquare.functions.text import is_missing
from marketsquare.sources.csv_folder import read_columns

# Required CSV header names (matched exactly), mapped to output column names.
REQUEST_FILE_COLUMNS = {
    "Created Date": "created_date",
    "Complaint Type": "complaint_type",
    "Borough": "borough",
    "Status": "status",
}


def _is_complete() -> Column:
    return has_labels() & ~is_missing(F.col("created_date"))


def parse_request_records(
    blocks: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return complete records with ``created_at``, plus marker rows for files missing a required column.

    The three functions below each select a disjoint subset of this result, so the CSV is parsed only once.
    """
    records = read_columns(blocks, REQUEST_FILE_COLUMNS, exact_names=True)
    return with_created_at(
        records.filter(F.isnotnull("absent_columns") | _is_complete()), date_formats
    )


def to_typed_requests(records: DataFrame) -> DataFrame:
    """Select ``created_at``, the label columns and ``month_start`` from records with a valid timestamp."""
    month = month_start(F.col("created_at")).alias("month_start")
    return records.filter(F.isnotnull("created_at")).select(
        "created_at", *LABEL_COLUMNS, month
    )


def unreadable_times(records: DataFrame) -> DataFrame:
    """Return otherwise complete records whose timestamp cannot be parsed."""
    invalid_records = records.filter(F.isnotnull("record_no") & F.isnull("created_at"))
    return invalid_records.select(
        "file_path", "record_no", *REQUEST_FILE_COLUMNS.values()
    )


def skipped_files(records: DataFrame) -> DataFrame:
    """Return the files that lack required columns, along with the missing column names."""
    return (
        records.filter(F.isnotnull("absent_columns"))
        .select("file_path", "absent_columns")
        .distinct()
    )


def audit_files(blocks: DataFrame) -> DataFrame:
    """Report each file's missing columns and its counts of incomplete, unparseable and valid records."""
    records = with_created_at(
        read_columns(blocks, REQUEST_FILE_COLUMNS, exact_names=True)
    )
    return records.groupBy("file_path", "absent_columns").agg(
        F.count_if(F.isnotnull("record_no") & ~_is_complete()).alias("n_incomplete"),
        F.count_if(_is_complete() & F.isnull("created_at")).alias("n_unreadable"),
        F.count_if(_is_complete() & F.isnotnull("created_at")).alias("n_kept"),
    )
