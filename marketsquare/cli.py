"""Command-line interface with one subcommand per job."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketsquare.catalog import QUERIES
from marketsquare.errors import InputError
from marketsquare.functions.calendar import (
    DEFAULT_INTERVAL,
    DEFAULT_LOOKBACK,
    INTERVALS,
    LOOKBACKS,
)
from marketsquare.plans.ingest import fetch_and_report
from marketsquare.plans.price_folder import (
    explore_price_folder,
    load_price_folder,
    load_price_folder_to_store,
)
from marketsquare.plans.price_report import build_price_report
from marketsquare.plans.price_stores import TickerStore
from marketsquare.plans.request_log import build_request_report, load_request_log
from marketsquare.prices.inputs import DEFAULT_WATCHLIST
from marketsquare.quotes.vendor_files import read_quotes
from marketsquare.session import build_session
from marketsquare.storage.publication import Publication
from marketsquare.storage.table import read_partitioned_table
from marketsquare.streaming.alerts import MoveAlerts
from marketsquare.streaming.complaints import (
    OpenRequests,
    RequestCounts,
    TrendingCategories,
)
from marketsquare.streaming.prices import (
    MetricsRefresh,
    PriceFileLoader,
    SnapshotRefresh,
)
from marketsquare.streaming.quotes import IntradayBars, QuoteArchive

# Jobs that read a CSV directory and write an output directory: name -> (function, help text, what --strict fails on).
BATCH_JOBS = {
    "price-report": (
        build_price_report,
        "build the price report from price files",
        "a repeated ticker and date",
    ),
    "load-prices": (load_price_folder, "load price files into one typed table", None),
    "explore": (
        explore_price_folder,
        "preview and rank well-formed price files",
        "a refused file",
    ),
    "complaint-report": (
        build_request_report,
        "build the complaint report from CSV downloads",
        "a bad file or time",
    ),
    "load-complaints": (
        load_request_log,
        "load CSV downloads into one typed table",
        "a bad file or time",
    ),
}

STREAM_JOBS = {
    "snapshots": SnapshotRefresh,
    "price-files": PriceFileLoader,
    "price-metrics": MetricsRefresh,
    "intraday-bars": IntradayBars,
    "quote-archive": QuoteArchive,
    "move-alerts": MoveAlerts,
    "request-counts": RequestCounts,
    "open-requests": OpenRequests,
    "trending-categories": TrendingCategories,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    action = options.pop("action")
    if action is None:
        print(
            "\n".join(f"{name:32} {query.__doc__}" for name, query in QUERIES.items())
        )
        return 0
    try:
        publication = action(build_session(), **options)
    except InputError as error:
        print(f"marketsquare: {error}", file=sys.stderr)
        return 1
    for name in publication.table_names() if publication else ():
        print(f"{name:18} {publication.location(name)}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marketsquare", description="Price and complaint analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, help_text: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        return subparser

    def add_date_formats(subparser: argparse.ArgumentParser) -> None:
        help_text = (
            "a further form of dates in the files, such as yyyy/MM/dd; may be repeated"
        )
        subparser.add_argument(
            "--date-format",
            dest="date_formats",
            action="append",
            default=[],
            help=help_text,
        )

    for name, (job, help_text, strict_condition) in BATCH_JOBS.items():
        batch_parser = add_command(name, job, help_text)
        batch_parser.add_argument(
            "folder",
            help="CSV file, folder of them, or packed folder ending in .parquet",
        )
        batch_parser.add_argument("output", help="folder to publish to")
        add_date_formats(batch_parser)
        if strict_condition:
            batch_parser.add_argument(
                "--strict", action="store_true", help=f"stop on {strict_condition}"
            )
        if job is build_price_report:
            batch_parser.add_argument(
                "--format",
                dest="file_format",
                choices=("parquet", "csv"),
                default="parquet",
            )

    fetch = add_command(
        "fetch",
        _run_fetch,
        "refresh tickers from the vendor's quotes, then build the price report",
    )
    fetch.add_argument(
        "quotes", help="table of quotes, or folder with a file of bars per symbol"
    )
    fetch.add_argument("store", help="folder of the price store")
    fetch.add_argument("output", help="folder to publish to")
    fetch.add_argument(
        "--tickers",
        default=",".join(DEFAULT_WATCHLIST),
        help="symbols separated by commas",
    )
    fetch.add_argument("--period", choices=LOOKBACKS, default=DEFAULT_LOOKBACK)
    fetch.add_argument("--interval", choices=INTERVALS, default=DEFAULT_INTERVAL)
    fetch.add_argument("--quotes-format", choices=("parquet", "csv"), default="parquet")
    fetch.add_argument(
        "--prices", help="folder of price files to put into the store first"
    )
    add_date_formats(fetch)
    fetch.add_argument(
        "--strict", action="store_true", help="stop on a repeated ticker and date"
    )

    stream = add_command(
        "stream", _run_stream, "fold what has landed in an inbox into a job's tables"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("inbox", help="folder in which the input lands")
    stream.add_argument("output", help="folder of the job's tables and checkpoint")
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help='keep running and poll at this interval, such as "1 minute"'
    )
    mode_group.add_argument(
        "--report",
        help="for snapshots: once caught up, publish the price report to this folder",
    )

    query = add_command("query", _run_query, "run a named query on a data folder")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help="folder that holds the input tables")
    query.add_argument(
        "--output", help="publish the result here instead of showing its first rows"
    )

    show = add_command(
        "show",
        _show_table,
        "show the first rows of a table that a job published or a stream keeps",
    )
    show.add_argument("output", help="output folder of the job or stream")
    show.add_argument("table")

    add_command("list", None, "list the named queries")
    return parser


def _run_fetch(
    spark: SparkSession,
    quotes: str,
    quotes_format: str,
    store: str,
    prices: str | None,
    date_formats: list,
    **options,
) -> Publication:
    quotes_df = read_quotes(spark, quotes, quotes_format)
    ticker_store = TickerStore(spark, store)
    if prices:
        load_price_folder_to_store(spark, prices, ticker_store, date_formats)
    return fetch_and_report(quotes_df, store=ticker_store, **options).report


def _run_stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    every: str | None,
    report: str | None,
) -> Publication | None:
    stream_job = STREAM_JOBS[job](spark, output)
    if report and not isinstance(stream_job, SnapshotRefresh):
        raise InputError("Only the snapshots job has a report")
    stream_job.start(inbox, every).awaitTermination()
    return stream_job.publish_report(report) if report else None


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> Publication | None:
    result = QUERIES[name](spark, data_dir)
    if output is None:
        result.show(truncate=False)
        return None
    publication = Publication(spark, output)
    with publication.new_version(name) as draft:
        draft.write(name, result)
    return publication


def _show_table(spark: SparkSession, output: str, table: str) -> None:
    partitioned_df = read_partitioned_table(spark, f"{output}/{table}")
    (
        Publication(spark, output).read(table)
        if partitioned_df is None
        else partitioned_df
    ).show(truncate=False)
