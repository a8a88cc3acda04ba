"""Read a data directory's ``daily_prices`` table as either valid price rows or deduplicated daily closes."""

from pyspark.sql import DataFrame, SparkSession

from marketsquare.prices.cleaning import get_daily_closes, valid_prices
from marketsquare.sources.tables import read_table

BENCHMARK = "ZQIDX"
DEFAULT_WATCHLIST = (BENCHMARK, "ZQTEC", "ZQBNK")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored price rows that have a date and a finite close."""
    return valid_prices(read_table(spark, data_dir, "daily_prices"))


def read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored prices, deduplicated to one positive close per ticker and date."""
    return get_daily_closes(read_table(spark, data_dir, "daily_prices"))
