"""Input table schemas and readers. Each table is stored in the data directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

PACKED_FOLDER_SCHEMA = "file_path string, modified_at timestamp_ntz, file_text string"

SCHEMAS = {
    "daily_prices": "ticker string, trade_date date, close_price double, loaded_at timestamp_ntz",
    "quote_ticks": (
        "tick_id bigint, symbol string, quote_time timestamp_ntz, price double, volume bigint,"
        " published_at timestamp_ntz"
    ),
    "fetch_runs": (
        "run_id bigint, started_at timestamp_ntz, tickers string, lookback string, bar_interval string"
    ),
    "downloads": (
        "download_id bigint, run_id bigint, symbol string, fetched_at timestamp_ntz,"
        " column_names array<string>,"
        " bars array<struct<bar_date: date, bar_time: timestamp_ntz, close_price: double, adj_close: double>>"
    ),
    "service_requests": (
        "request_id bigint, created_date string, closed_date string, agency string, complaint_type string,"
        " details string, address string, borough string, x_coord int, y_coord int, status string,"
        " exported_at timestamp_ntz"
    ),
    "price_files": PACKED_FOLDER_SCHEMA,
    "request_files": PACKED_FOLDER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. The explicit schema avoids a Parquet footer scan and excludes unused columns."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
