"""The price report: raw data, metrics, summary and the data for its two charts."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.operators.frequency import sum_counts_by
from marketsquare.operators.skew import aggregate_with_shared_shuffle
from marketsquare.plans.price_exports import write_price_trend
from marketsquare.plans.price_folder import (
    read_price_records,
    require_valid_price_files,
)
from marketsquare.prices.cleaning import PRICE_COLUMNS, ticker_window, price_cells
from marketsquare.prices.files import extract_valid_prices
from marketsquare.prices.headings import to_display_names, from_display_names
from marketsquare.prices.metrics import METRIC_COLUMNS
from marketsquare.prices.pivot import WidePrices
from marketsquare.prices.summary import (
    SUMMARY_COLUMNS,
    add_summary_inputs,
    add_return_colors,
    format_summary,
    rank_returns,
    aggregate_summary,
)
from marketsquare.session import run_concurrently
from marketsquare.storage.publication import PublicationDraft, Publication
from marketsquare.storage.scratch import materialize

REPORT_TITLE = "Price report"
MAIN_TABLES = ("RawData", "Metrics", "Summary")


def build_report_rows(cells_df: DataFrame) -> DataFrame:
    """Add the columns that the report tables are derived from to the output of ``price_cells``.

    A report must be unique by ticker and date, and there is no way to tell which of two closes is correct. A
    ticker with ``repeated_dates`` above zero is therefore excluded entirely.
    """
    full_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    duplicate_date_count = F.count_if(F.col("n_rows") > 1).over(full_window)
    helper_columns = {
        "repeated_dates": duplicate_date_count,
        "is_first": F.row_number().over(ticker_window()) == 1,
    }
    return add_summary_inputs(cells_df.withColumns(helper_columns), ticker_window())


def publish_price_report(
    prices: DataFrame,
    output: str,
    strict: bool = False,
    charts: bool = True,
    file_format: str = "parquet",
    generated_at: datetime | None = None,
) -> Publication:
    """Build a report from valid prices and publish it to ``output``, replacing the previous one.

    It contains ``RawData``, ``Metrics``, ``Summary``, their ``Manifest`` and the ``Withheld`` tickers. ``charts``
    adds ``PriceTrend``, ``ReturnRanking`` and the formatted, colour-coded ``SummaryDisplay``. With ``strict``,
    a ticker with duplicate dates fails the job and the previous report is left in place.
    """
    report_df = materialize(
        build_report_rows(
            aggregate_with_shared_shuffle(prices, ["ticker"], price_cells)
        )
    )
    report = Publication(prices.sparkSession, output)
    with report.new_version(REPORT_TITLE, generated_at) as draft:
        _write_report(draft, report_df, strict, charts, file_format)
    return report


def build_price_report(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    file_format: str = "parquet",
    date_formats: Sequence[str] = (),
) -> Publication:
    """Publish the report for a folder of price files; fail if no file has the required columns."""
    records_df = read_price_records(spark, folder, date_formats)
    # Detecting hot tickers would parse the files twice, so aggregate all rows by ticker and date first.
    report_df = materialize(
        build_report_rows(price_cells(extract_valid_prices(records_df)))
    )
    require_valid_price_files(records_df, report_df, folder)
    report = Publication(spark, output)
    with report.new_version(REPORT_TITLE) as draft:
        _write_report(draft, report_df, strict, charts=True, file_format=file_format)
    return report


def _write_report(
    draft: PublicationDraft,
    report_df: DataFrame,
    strict: bool,
    charts: bool,
    file_format: str,
) -> None:
    excluded_df = report_df.filter("repeated_dates > 0 AND is_first").select(
        "ticker", "repeated_dates"
    )
    if strict and (example := excluded_df.first()):
        raise InputError(
            f"{example.ticker!r} has {example.repeated_dates} repeated date(s)"
        )

    valid_df = report_df.filter("repeated_dates = 0")
    spark = report_df.sparkSession

    def write_tables(**tables: DataFrame) -> None:
        draft.write_all(
            {name: to_display_names(df) for name, df in tables.items()}, file_format
        )

    def write_ranking() -> None:
        ranked_df = rank_returns(from_display_names(draft.read("Summary")))
        display_df = format_summary(add_return_colors(ranked_df)).select(
            "ticker", *SUMMARY_COLUMNS, "color"
        )
        write_tables(
            ReturnRanking=ranked_df.select("ticker", "total_return", "place"),
            SummaryDisplay=display_df,
        )

    def write_report_tables() -> None:
        write_tables(
            Summary=aggregate_summary(valid_df, "trade_date", "ticker").select(
                "ticker", *SUMMARY_COLUMNS
            ),
            RawData=valid_df.select(*PRICE_COLUMNS),
            Metrics=valid_df.select(*PRICE_COLUMNS, *METRIC_COLUMNS),
            Withheld=excluded_df,
        )
        ranking_jobs = [write_ranking] if charts else []
        run_concurrently(
            spark,
            lambda: draft.write("Manifest", _build_manifest(draft), file_format),
            *ranking_jobs,
        )

    def write_trend() -> None:
        write_price_trend(
            draft,
            WidePrices.of(
                valid_df, tickers=valid_df.filter("is_first").select("ticker")
            ),
        )

    run_concurrently(spark, write_report_tables, *([write_trend] if charts else []))


def _build_manifest(draft: PublicationDraft) -> DataFrame:
    """Build the manifest by reading the main tables back, so that it reflects what was actually written."""

    def read_ticker_counts(name: str) -> DataFrame:
        df = draft.read(name)
        # Add a zero-count placeholder row so that an empty table still appears in the manifest.
        counts_df = df.selectExpr("Ticker", "1 AS n").union(
            df.sparkSession.sql("SELECT string(NULL), 0")
        )
        return counts_df.withColumns(
            {"table_name": F.lit(name), "column_list": F.lit(",".join(df.columns))}
        )

    keys = ("table_name", "column_list")
    return (
        sum_counts_by(
            reduce(DataFrame.union, map(read_ticker_counts, MAIN_TABLES)),
            *keys,
            "Ticker",
        )
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_rows"), F.count_if(F.col("n") > 0).alias("n_tickers"))
        .withColumns(
            {"generated_at": F.lit(draft.generated_at), "title": F.lit(draft.title)}
        )
    )
