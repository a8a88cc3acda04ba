"""Streaming jobs that incrementally update price tables from snapshots, files and daily closes."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsquare.plans.price_report import publish_price_report
from marketsquare.prices import files
from marketsquare.prices.cleaning import PRICE_COLUMNS, ticker_window, get_latest_closes
from marketsquare.prices.metrics import (
    METRIC_COLUMNS,
    METRICS_LOOKBACK_ROWS,
    add_metrics,
)
from marketsquare.prices.summary import (
    SUMMARY_COLUMNS,
    add_summary_inputs,
    merge_endpoint_aggs,
    total_return_from_endpoints,
    get_series_endpoints,
    aggregate_summary,
)
from marketsquare.quotes.downloads import (
    SNAPSHOT_SORT_COLUMNS,
    has_duplicate_dates,
    get_latest_snapshots,
    extract_snapshot_prices,
    get_invalid_downloads,
)
from marketsquare.session import run_concurrently
from marketsquare.sources.tables import SCHEMAS
from marketsquare.storage.layouts import (
    SINGLE_PARTITION,
    partition_by_days,
    partition_by_hash,
)
from marketsquare.storage.publication import Publication
from marketsquare.storage.scratch import materialize
from marketsquare.streaming.job import CsvStreamJob, StreamJob

_PRICE_POINT_TYPE = "struct<trade_date: date, close_price: double>"
_PRICE_SCHEMA = "ticker string, trade_date date, close_price double"
_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
_SUMMARY_SCHEMA = ", ".join(f"{name} double" for name in SUMMARY_COLUMNS)
_SNAPSHOT_ROW_BYTES = 1_000


class SnapshotRefresh(StreamJob):
    """Overwrite each ticker's history, metrics and summary row from its latest vendor snapshot.

    ``store`` holds the snapshots. A snapshot with duplicate dates is stored, but flagged ``withheld`` and excluded
    from ``metrics`` and ``summary``. Invalid responses are recorded in ``unusable`` and affect no other table.
    """

    input_schema = SCHEMAS["downloads"]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        key_schema = "ticker string, download_id bigint"
        snapshot_schema = f"{key_schema}, fetched_at timestamp_ntz, bars array<{_PRICE_POINT_TYPE}>, withheld boolean"
        self.store = self.table(
            "store",
            snapshot_schema,
            partition_by_hash("ticker", row_bytes=_SNAPSHOT_ROW_BYTES),
        )
        self.metrics = self.table(
            "metrics",
            f"{_PRICE_SCHEMA}, {_METRICS_SCHEMA}",
            partition_by_hash("ticker"),
        )
        self.summary = self.table(
            "summary", f"{key_schema}, {_SUMMARY_SCHEMA}", partition_by_hash("ticker")
        )
        self.unusable = self.table(
            "unusable",
            f"{key_schema}, problem string",
            partition_by_hash("download_id"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(self._take_snapshots, get_latest_snapshots(batch)),
            partial(
                self.unusable.merge, get_invalid_downloads(batch), DataFrame.distinct
            ),
        )

    def _take_snapshots(self, snapshots: DataFrame) -> None:
        stored_versions = self.store.read_around(snapshots).select(
            "ticker", F.struct(*SNAPSHOT_SORT_COLUMNS).alias("held")
        )
        # Compare with >= so that a replayed batch reselects its snapshots and finishes updating the other tables.
        latest_snapshots = materialize(
            snapshots.join(stored_versions, "ticker", "left")
            .filter(
                F.isnull("held") | (F.struct(*SNAPSHOT_SORT_COLUMNS) >= F.col("held"))
            )
            .withColumn("withheld", has_duplicate_dates())
        )
        tickers = latest_snapshots.select("ticker")

        def refresh_metrics_and_summary() -> None:
            metrics_df = materialize(
                add_summary_inputs(
                    extract_snapshot_prices(latest_snapshots.filter("NOT withheld")),
                    ticker_window(),
                )
            )
            run_concurrently(
                self.spark,
                partial(self.metrics.replace, tickers, metrics_df),
                partial(
                    self.summary.replace,
                    tickers,
                    aggregate_summary(
                        metrics_df, "trade_date", "ticker", "download_id"
                    ),
                ),
            )

        run_concurrently(
            self.spark,
            partial(self.store.replace, tickers, latest_snapshots),
            refresh_metrics_and_summary,
        )

    def publish_report(self, output: str) -> Publication:
        """Publish the full price report from the stored histories, with ranking, trend and generation time.

        Unlike a micro-batch, this scans every ticker, so call it once the job has caught up.
        """
        return publish_price_report(
            extract_snapshot_prices(self.store.read()).select(*PRICE_COLUMNS), output
        )

    def withheld_tickers(self) -> DataFrame:
        """Return the tickers whose current snapshot has duplicate dates."""
        return self.store.read().filter("withheld").select("ticker", "download_id")

    def result(self) -> DataFrame:
        return self.summary.read()


class PriceFileLoader(CsvStreamJob):
    """Append incoming price files to ``prices`` and update each ticker's ``coverage``.

    Coverage holds only counts and the first and last point of each series, so a batch never reads earlier prices.
    """

    file_pattern = files.PRICE_FILE_PATTERN

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        coverage_schema = f"ticker string, n_files bigint, n_rows bigint, first {_PRICE_POINT_TYPE}, last {_PRICE_POINT_TYPE}"
        self.prices = self.table("prices", _PRICE_SCHEMA, SINGLE_PARTITION)
        self.coverage = self.table(
            "coverage", coverage_schema, partition_by_hash("ticker")
        )

    def apply_blocks(self, blocks: DataFrame, batch_id: int) -> None:
        valid_prices = materialize(
            files.parse_price_records(blocks)
            .filter(files.is_valid_record())
            .select("file_path", *PRICE_COLUMNS)
        )
        file_coverage = (
            get_series_endpoints(valid_prices, "ticker", "file_path")
            .drop("file_path")
            .withColumn("n_files", F.lit(1))
        )

        def aggregate_coverage(df: DataFrame) -> DataFrame:
            return df.groupBy("ticker").agg(
                F.sum("n_files").alias("n_files"), *merge_endpoint_aggs()
            )

        run_concurrently(
            self.spark,
            partial(self.prices.append, valid_prices, batch_id),
            partial(self.coverage.merge, file_coverage, aggregate_coverage, batch_id),
        )

    def result(self) -> DataFrame:
        return self.coverage.read().select(
            "ticker",
            "n_files",
            "n_rows",
            F.col("first.trade_date").alias("first_date"),
            F.col("last.trade_date").alias("last_date"),
            F.col("last.close_price").alias("last_close"),
            total_return_from_endpoints(),
        )


class MetricsRefresh(StreamJob):
    """Incrementally update ``metrics`` from daily closes, late-arriving rows and corrections.

    A close affects only its own row and the next 29 rows of its ticker. The table is partitioned by period and
    ticker, and ``extents`` stores the row count per ticker and period. A batch therefore reads only the partitions
    needed for the affected rows' rolling windows, regardless of gaps in the series, and rewrites only the
    partitions that contain those rows.
    ``partition_days`` must not change for an existing output.
    """

    input_schema = SCHEMAS["daily_prices"]

    def __init__(self, spark: SparkSession, output: str, partition_days: int = 91):
        super().__init__(spark, output)
        period_expr = partition_by_days("trade_date", partition_days)
        self._period_start = F.expr(
            f"date_from_unix_date(int({period_expr} * {partition_days}))"
        ).alias("start")
        self.metrics = self.table(
            "metrics",
            f"{self.input_schema}, {_METRICS_SCHEMA}",
            partition_by_hash("ticker", within=period_expr),
        )
        self.extents = self.table(
            "extents",
            "ticker string, start date, n bigint",
            partition_by_hash("ticker"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_closes = materialize(get_latest_closes(batch))
        stored_closes = self._closes_around(new_closes).select(
            *new_closes.columns, F.lit(False).alias("is_new")
        )
        closes = (
            stored_closes.unionByName(new_closes.withColumn("is_new", F.lit(True)))
            .repartition("ticker")
            .groupBy("ticker", "trade_date")
            .agg(
                F.max(F.struct("loaded_at", "close_price")).alias("latest"),
                F.max("is_new").alias("is_new"),
            )
            .select("ticker", "trade_date", "latest.*", "is_new")
        )
        is_revised = F.max("is_new").over(
            ticker_window().rowsBetween(-METRICS_LOOKBACK_ROWS, 0)
        )
        metrics_df = materialize(
            add_metrics(closes.withColumn("is_revised", is_revised), ticker_window())
        )
        revised_df = metrics_df.filter("is_revised")
        self.metrics.replace(revised_df.select("ticker", "trade_date"), revised_df)
        # Write the counts last. If a crash leaves them stale, the replayed batch only reads more than it needs.
        counts = metrics_df.groupBy("ticker", self._period_start).agg(
            F.count("*").alias("n")
        )
        self.extents.merge(
            counts, lambda df: df.groupBy("ticker", "start").agg(F.max("n").alias("n"))
        )

    def _closes_around(self, new_closes: DataFrame) -> DataFrame:
        """Return the stored rows of periods within the lookback distance of a ticker's new closes, in either direction."""
        updated_periods = new_closes.select(
            "ticker", self._period_start, F.lit(True).alias("touched")
        ).distinct()
        extents = self.extents.read_around(new_closes).join(
            updated_periods, ["ticker", "start"], "full"
        )

        def is_within_lookback(order: Column) -> Column:
            window = Window.partitionBy("ticker").orderBy(order)
            row_count = F.zeroifnull("n")
            running_count = F.sum(row_count).over(window)
            return (
                running_count
                - row_count
                - F.max(F.when(F.col("touched"), running_count)).over(window)
                < METRICS_LOOKBACK_ROWS
            )

        required_periods = extents.withColumn(
            "needed",
            is_within_lookback(F.asc("start")) | is_within_lookback(F.desc("start")),
        )
        required_periods = materialize(
            required_periods.filter("needed AND n > 0").select("ticker", "start")
        )
        stored_df = self.metrics.read_around(
            required_periods.withColumnRenamed("start", "trade_date")
        )
        return stored_df.select("*", self._period_start).join(
            required_periods, ["ticker", "start"], "left_semi"
        )

    def result(self) -> DataFrame:
        return self.metrics.read().drop("loaded_at")
