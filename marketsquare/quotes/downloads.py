"""Parse and audit vendor responses. Each is a snapshot of one symbol's history, and their schemas vary."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketsquare.functions.calendar import DEFAULT_INTERVAL
from marketsquare.functions.numeric import finite_or_null, is_finite
from marketsquare.functions.text import normalize_label
from marketsquare.operators.joins import salted_join
from marketsquare.operators.series import apply_series_window

SNAPSHOT_SORT_COLUMNS = ("fetched_at", "download_id")


def _has_column(name: str) -> Column:
    return F.array_position("column_names", name) > 0


def _is_valid_bar(bar: Column) -> Column:
    return bar["trade_date"].isNotNull() & is_finite(bar["close_price"])


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Normalize each response's ``ticker`` and ``bars`` schema, and set ``problem`` if it fails validation.

    ``Date`` takes precedence over ``Datetime``, and ``Close`` over ``Adj Close``. The choice applies to the whole
    response, because coalescing per bar would mix adjusted and unadjusted prices.
    """
    ticker = normalize_label(F.col("symbol"))
    validation_error = (
        F.when(ticker == "", "blank_symbol")
        .when(F.size("bars") == 0, "empty")
        .when(~_has_column("Date") & ~_has_column("Datetime"), "no_time_column")
        .when(~_has_column("Close") & ~_has_column("Adj Close"), "no_close_column")
    )
    dates = F.when(_has_column("Date"), F.col("bars.bar_date")).otherwise(
        F.col("bars.bar_time").cast("array<date>")
    )
    closes = F.when(_has_column("Close"), F.col("bars.close_price")).otherwise(
        F.col("bars.adj_close")
    )
    return downloads.select(
        "download_id",
        "run_id",
        ticker.alias("ticker"),
        "fetched_at",
        F.size("bars").cast("long").alias("n_bars"),
        validation_error.alias("problem"),
        F.arrays_zip(dates.alias("trade_date"), closes.alias("close_price")).alias(
            "bars"
        ),
    )


def get_valid_downloads(downloads: DataFrame) -> DataFrame:
    """Return the parsed responses that pass validation. Replayed responses are not deduplicated."""
    return parse_downloads(downloads).filter(F.isnull("problem"))


def get_invalid_downloads(downloads: DataFrame) -> DataFrame:
    """Return the distinct responses that fail validation, with the reason in ``problem``."""
    invalid = parse_downloads(downloads).filter(F.isnotnull("problem"))
    return invalid.select("download_id", "ticker", "problem").distinct()


def extract_normalized_bars(downloads: DataFrame) -> DataFrame:
    """Deduplicate the valid responses and explode them into one (date, ticker, close) row per bar."""
    deduped = (
        get_valid_downloads(downloads)
        .select("download_id", "ticker", "bars")
        .dropDuplicates(["download_id"])
    )
    return deduped.select(
        "download_id", "ticker", F.posexplode("bars").alias("index", "bar")
    ).select(
        "download_id",
        (F.col("index") + 1).cast("long").alias("bar_no"),
        "bar.trade_date",
        "ticker",
        finite_or_null(F.col("bar.close_price")).alias("close_price"),
    )


def get_latest_snapshots(downloads: DataFrame) -> DataFrame:
    """Return each ticker's latest valid response. Partial aggregation shuffles only each task's latest per ticker."""
    latest = F.max_by(
        F.struct("download_id", "fetched_at", "bars"), F.struct(*SNAPSHOT_SORT_COLUMNS)
    )
    return (
        get_valid_downloads(downloads)
        .groupBy("ticker")
        .agg(latest.alias("newest"))
        .select("ticker", "newest.*")
    )


def extract_snapshot_prices(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into the bars that have a date and a finite close, keeping ``ticker`` and ``download_id``."""
    bars = snapshots.select("ticker", "download_id", F.explode("bars").alias("bar"))
    return bars.filter(_is_valid_bar(F.col("bar"))).select(
        "ticker", "download_id", "bar.*"
    )


def has_duplicate_dates() -> Column:
    """Return a predicate that is true when two of a snapshot's valid bars share a date, as hourly bars do."""
    dates = F.filter("bars", _is_valid_bar)["trade_date"]
    return F.size(F.array_distinct(dates)) < F.size(dates)


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report every response's outcome and, for a valid one, the interval when it was its ticker's current snapshot."""
    parsed = parse_downloads(downloads).drop("run_id", "bars")

    def add_next_fetch_time(
        df: DataFrame, latest_first_window: WindowSpec
    ) -> DataFrame:
        return df.withColumn("next_at", F.lag("fetched_at").over(latest_first_window))

    keys = ["ticker", "problem"]
    order_by = [F.desc(name) for name in SNAPSHOT_SORT_COLUMNS]
    history = apply_series_window(
        parsed,
        keys,
        order_by,
        add_next_fetch_time,
        1,
        DataFrame.distinct,
        parsed.select("ticker"),
    )
    is_valid = F.isnull("problem")
    return history.select(
        "download_id",
        "ticker",
        "n_bars",
        F.coalesce(
            "problem", F.when(F.col("series_pos") == 0, "current").otherwise("replaced")
        ).alias("outcome"),
        F.when(is_valid, F.col("fetched_at")).alias("valid_from"),
        F.when(is_valid, F.col("next_at")).alias("valid_to"),
    )


def find_restated_closes(downloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Find daily closes that changed since the most recent earlier snapshot containing the same ticker and date."""
    daily_runs = runs.filter(
        F.coalesce("bar_interval", F.lit(DEFAULT_INTERVAL)) == "1d"
    ).select("run_id")
    bars = (
        get_valid_downloads(
            salted_join(downloads, daily_runs, ["run_id"], "download_id")
        )
        .select(
            "ticker", *SNAPSHOT_SORT_COLUMNS, F.posexplode("bars").alias("index", "bar")
        )
        .filter(_is_valid_bar(F.col("bar")))
        .select("ticker", *SNAPSHOT_SORT_COLUMNS, "index", "bar.*")
    )

    def deduplicate_bars(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("ticker", "trade_date", *SNAPSHOT_SORT_COLUMNS)
        return grouped.agg(F.max_by("close_price", "index").alias("new_close"))

    def add_previous_close(df: DataFrame, window: WindowSpec) -> DataFrame:
        lag_cols = {"previous_download_id": "download_id", "old_close": "new_close"}
        return df.withColumns(
            {name: F.lag(source).over(window) for name, source in lag_cols.items()}
        )

    tickers = parse_downloads(downloads).select("ticker")
    return (
        apply_series_window(
            bars,
            ["ticker", "trade_date"],
            SNAPSHOT_SORT_COLUMNS,
            add_previous_close,
            1,
            deduplicate_bars,
            tickers,
        )
        .filter("new_close != old_close")
        .select(
            "ticker",
            "trade_date",
            "download_id",
            "previous_download_id",
            "old_close",
            "new_close",
        )
    )
