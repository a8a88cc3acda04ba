"""Display names for the columns of reports and spreadsheet exports."""

from pyspark.sql import DataFrame

# Maps internal column names to the display names used in published files.
DISPLAY_NAMES = {
    "trade_date": "Date",
    "ticker": "Ticker",
    "close_price": "Close",
    "pct_change": "Pct_Change",
    "ma_10": "MA_10",
    "ma_30": "MA_30",
    "vol_10": "Vol_10",
    "total_return": "Total_Return",
    "return_5d": "Return_5D",
    "last_close": "Last_Close",
    "place": "Place",
    "color": "Color",
    "repeated_dates": "Repeated_Dates",
}


def to_display_names(df: DataFrame) -> DataFrame:
    """Rename columns from internal names to display names."""
    return df.withColumnsRenamed(DISPLAY_NAMES)


def from_display_names(df: DataFrame) -> DataFrame:
    """Rename columns from display names back to internal names."""
    return df.withColumnsRenamed(
        {display_name: name for name, display_name in DISPLAY_NAMES.items()}
    )
