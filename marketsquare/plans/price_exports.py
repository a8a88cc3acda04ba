"""CSV exports of a price table, in sorted long format or pivoted by ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.operators.ordering import add_global_row_number
from marketsquare.prices.cleaning import (
    PREVIEW_ROWS,
    PRICE_COLUMNS,
    price_cells,
    price_sort_order,
)
from marketsquare.prices.headings import to_display_names
from marketsquare.prices.pivot import TICKERS_PER_SHEET, WidePrices, require_unique_keys
from marketsquare.storage.publication import PublicationDraft, Publication
from marketsquare.storage.scratch import materialize


def export_sorted(prices: DataFrame, output: str) -> DataFrame:
    """Publish ``Prices`` as CSV files sorted by ticker and date when read in path order; return the numbered rows.

    Spark numbers output files by task, with too little zero-padding for a large job. Each input split is therefore
    written to a partition directory whose name encodes its position in the sorted table.
    """
    numbered_df = add_global_row_number(
        prices, price_sort_order(), "row_no", keep=materialize, part="part"
    )
    range_key = F.format_string(
        "%010d-%015d", "part", F.input_file_block_start()
    ).alias("range")
    sorted_df = numbered_df.select(
        *PRICE_COLUMNS, "row_no", range_key
    ).sortWithinPartitions("range", "row_no")
    with Publication(prices.sparkSession, output).new_version("Sorted prices") as draft:
        draft.write(
            "Prices",
            to_display_names(sorted_df.drop("row_no")),
            "csv",
            partition_by=["range"],
        )
    return numbered_df.select(
        "row_no", *PRICE_COLUMNS, (F.col("row_no") <= PREVIEW_ROWS).alias("in_preview")
    )


def write_price_trend(draft: PublicationDraft, wide_prices: WidePrices) -> None:
    """Write ``PriceTrend`` to a draft as one CSV file per sheet, with a row per date and a column per ticker."""
    draft.write(
        "PriceTrend", wide_prices.csv_lines(), "text", partition_by=["sheet_no"]
    )


def export_wide(
    prices: DataFrame,
    output: str,
    strict: bool = False,
    tickers_per_sheet: int = TICKERS_PER_SHEET,
) -> WidePrices:
    """Publish closing prices pivoted to one column per ticker. With ``strict``, a duplicate key fails the export."""
    if strict:
        require_unique_keys(prices)
    lazy_pivot = WidePrices.of(price_cells(prices), tickers_per_sheet)
    wide_prices = WidePrices(lazy_pivot.headers, materialize(lazy_pivot.rows))
    with Publication(prices.sparkSession, output).new_version("Wide prices") as draft:
        write_price_trend(draft, wide_prices)
    return wide_prices
