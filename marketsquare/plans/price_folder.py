"""Jobs that process a folder of manually supplied price files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.plans.price_exports import write_price_trend
from marketsquare.plans.price_stores import TickerStore
from marketsquare.prices import files
from marketsquare.prices.cleaning import preview, price_cells
from marketsquare.prices.pivot import WidePrices
from marketsquare.prices.summary import rank_returns, compute_total_returns
from marketsquare.session import run_concurrently
from marketsquare.sources.csv_folder import read_folder
from marketsquare.storage.publication import Publication
from marketsquare.storage.scratch import materialize


def read_price_records(
    spark: SparkSession, folder: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Read a folder and parse it with ``parse_price_records``. See ``read_date`` for ``date_formats``."""
    return files.parse_price_records(
        read_folder(spark, folder, files.PRICE_FILE_PATTERN), date_formats=date_formats
    )


def require_valid_price_files(
    records_df: DataFrame, loaded_df: DataFrame, folder: str
) -> None:
    """Raise if no file has the required columns. The folder is rescanned only if ``loaded_df`` is empty."""
    if loaded_df.isEmpty() and records_df.filter(F.isnull("absent_columns")).isEmpty():
        raise InputError(
            f"No CSV file in {folder} has the columns {', '.join(files.PRICE_FILE_COLUMNS)}"
        )


def load_price_folder(
    spark: SparkSession, folder: str, output: str, date_formats: Sequence[str] = ()
) -> Publication:
    """Publish the folder's valid records as the typed table ``Prices``; fail if no file has the required columns."""
    records_df = read_price_records(spark, folder, date_formats)
    publication = Publication(spark, output)
    with publication.new_version("Loaded prices") as draft:
        draft.write("Prices", files.extract_valid_prices(records_df))
        require_valid_price_files(records_df, draft.read("Prices"), folder)
    return publication


def load_price_folder_to_store(
    spark: SparkSession,
    folder: str,
    store: TickerStore,
    date_formats: Sequence[str] = (),
) -> None:
    """Replace stored ticker histories with the folder's valid records; fail if no file has the required columns."""
    records_df = read_price_records(spark, folder, date_formats)
    prices_df = materialize(files.extract_valid_prices(records_df))
    require_valid_price_files(records_df, prices_df, folder)
    store.replace_histories(prices_df.select("ticker").distinct(), prices_df)


def quarantine_price_records(
    spark: SparkSession, folder: str, output: str, date_formats: Sequence[str] = ()
) -> Publication:
    """Publish the records dropped during loading as ``Rejects``, so that their source files can be fixed."""
    records_df = read_price_records(spark, folder, date_formats)
    quarantine = Publication(spark, output)
    with quarantine.new_version("Rejected price records") as draft:
        draft.write("Rejects", files.get_rejected_records(records_df))
    return quarantine


def explore_price_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    strict: bool = False,
    date_formats: Sequence[str] = (),
) -> Publication:
    """Publish an exploratory analysis of price files that are expected to be well-formed.

    A file with mismatched header names or an unparseable date is rejected entirely; with ``strict`` it fails the
    job. Publishes ``RefusedFiles``, a five-row ``Preview``, ``PriceTrend`` and the ``ReturnRanking`` of the
    tickers that have at least two rows.
    """
    prices_df, rejects_df = files.load_prices_strict(
        read_folder(spark, folder, files.PRICE_FILE_PATTERN), date_formats
    )
    if strict and (rejected_file := rejects_df.first()):
        raise InputError(
            f"{rejected_file.file_path} is refused: {rejected_file.reason}"
        )

    publication = Publication(spark, output)
    with publication.new_version("Price exploration") as draft:
        run_concurrently(
            spark,
            lambda: draft.write_all(
                {"RefusedFiles": rejects_df, "Preview": preview(prices_df)}
            ),
            lambda: write_price_trend(draft, WidePrices.of(price_cells(prices_df))),
            lambda: draft.write(
                "ReturnRanking",
                rank_returns(compute_total_returns(prices_df, min_rows=2)),
            ),
        )
    return publication
