"""Readers that load the complaint log from a data directory as input for the analyses.

Counts include every valid row, so a request exported twice is counted twice. Request lifecycle analyses
deduplicate to the latest export of each request.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.complaints.cleaning import clean_requests, current_requests
from marketsquare.functions.calendar import month_start
from marketsquare.operators.frequency import count_by
from marketsquare.sources.tables import read_table


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid rows of the complaint log."""
    return clean_requests(read_table(spark, data_dir, "service_requests"))


def read_current_requests(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the latest export of each request, dropping requests whose latest export is invalid."""
    return current_requests(
        read_table(spark, data_dir, "service_requests"), *extra_columns
    )


def read_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    """Count valid rows grouped by ``keys``, which can be any log column or ``month_start``."""
    requests = read_clean_rows(spark, data_dir).withColumn(
        "month_start", month_start(F.col("created_at"))
    )
    return count_by(requests, *keys)
