"""Ingestion jobs for vendor data."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.functions.calendar import DEFAULT_INTERVAL, DEFAULT_LOOKBACK
from marketsquare.plans.price_report import publish_price_report
from marketsquare.plans.price_stores import TickerStore
from marketsquare.quotes.downloads import extract_normalized_bars, get_invalid_downloads
from marketsquare.quotes.vendor import fetch_prices, parse_ticker_input
from marketsquare.storage.publication import Publication
from marketsquare.storage.scratch import materialize

logger = logging.getLogger(__name__)


class IngestResult(NamedTuple):
    """The result of ``fetch_and_report``: the report, and the requested tickers with and without data."""

    report: Publication
    refreshed: DataFrame
    without_data: DataFrame


def fetch_and_report(
    quotes: DataFrame,
    tickers: str | Iterable[str] | DataFrame,
    store: TickerStore,
    output: str,
    period: str = DEFAULT_LOOKBACK,
    interval: str = DEFAULT_INTERVAL,
    strict: bool = False,
) -> IngestResult:
    """Refresh the requested tickers' stored histories from ``quotes``, then publish a report on the whole store.

    ``tickers`` is a user-entered list or a DataFrame of distinct ``ticker`` values. Tickers without data trigger a
    warning and keep their existing history. The job is idempotent: a rerun produces the same store and tables.
    """
    requested_df = (
        tickers
        if isinstance(tickers, DataFrame)
        else parse_ticker_input(quotes.sparkSession, tickers)
    )
    prices_df = materialize(fetch_prices(quotes, requested_df, period, interval))
    refreshed_df = prices_df.select("ticker").distinct()
    missing_df = requested_df.join(refreshed_df, "ticker", "left_anti")
    missing_count, example = missing_df.agg(F.count("*"), F.min("ticker")).first()
    if missing_count:
        logger.warning(
            "%d requested symbol(s), such as %s, have no quotes in the period",
            missing_count,
            example,
        )

    store.replace_histories(refreshed_df, prices_df)
    return IngestResult(
        publish_price_report(store.read(), output, strict), refreshed_df, missing_df
    )


def publish_normalized_downloads(
    downloads: DataFrame, output: str, strict: bool = False
) -> Publication:
    """Publish valid responses as normalised ``Bars`` and list the invalid ones in ``Unusable``.

    Empty responses only trigger a warning. With ``strict``, a response missing a time or close column fails the job.
    """
    publication = Publication(downloads.sparkSession, output)
    with publication.new_version("Normalised downloads") as draft:
        draft.write_all(
            {
                "Bars": extract_normalized_bars(downloads),
                "Unusable": get_invalid_downloads(downloads),
            }
        )
        problem_counts = dict(
            draft.read("Unusable").groupBy("problem").count().collect()
        )
        if "empty" in problem_counts:
            logger.warning("%d download(s) have no bars", problem_counts["empty"])
        malformed_count = problem_counts.get("no_time_column", 0) + problem_counts.get(
            "no_close_column", 0
        )
        if strict and malformed_count:
            raise InputError(
                f"{malformed_count} download(s) lack a time or close column"
            )
    return publication
