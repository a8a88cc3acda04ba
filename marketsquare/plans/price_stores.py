"""Price stores that are updated by replacing whole ticker histories or by upserting individual closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.prices.headings import to_display_names, from_display_names
from marketsquare.quotes.downloads import get_latest_snapshots, extract_snapshot_prices
from marketsquare.storage.layouts import partition_by_days, partition_by_hash
from marketsquare.storage.scratch import materialize
from marketsquare.storage.table import PartitionedTable


class TickerStore:
    """Price histories stored as files with the columns Date, Ticker and Close, and replaced per ticker.

    The table is hash-partitioned by ticker. A file or folder per ticker would create millions of small files, and
    names such as ``007``, ``NA`` or ``A/B`` would not round-trip through a path.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "csv"):
        schema = "Date date, Ticker string, Close double"
        self.table = PartitionedTable(
            spark, root, schema, partition_by_hash("Ticker"), file_format
        )

    def read(self) -> DataFrame:
        """Return the stored price table."""
        return from_display_names(self.table.read())

    def reset(self, prices: DataFrame) -> None:
        """Overwrite the entire store with ``prices``."""
        self.table.overwrite(to_display_names(prices))

    def replace_histories(self, tickers: DataFrame, prices: DataFrame) -> None:
        """Replace all rows of the given distinct tickers with ``prices``, leaving other tickers unchanged."""
        self.table.replace(
            to_display_names(tickers.select("ticker")), to_display_names(prices)
        )

    def apply_downloads(self, downloads: DataFrame) -> None:
        """Replace each ticker's history with its latest valid download, even if the stored history is longer."""
        snapshots_df = materialize(get_latest_snapshots(downloads))
        self.replace_histories(snapshots_df, extract_snapshot_prices(snapshots_df))


class CloseStore:
    """One close per ticker and day, partitioned by date so that a daily upsert rewrites only recent partitions.

    Each row records the table version that last changed it and the close it had before that change.
    """

    def __init__(self, spark: SparkSession, root: str, partition_days: int = 91):
        schema = "ticker string, trade_date date, close_price double, old_close double, changed_in bigint"
        self.table = PartitionedTable(
            spark, root, schema, partition_by_days("trade_date", partition_days)
        )

    def upsert(self, closes: DataFrame) -> None:
        """Upsert ``closes``, which must be unique by ticker and date. Existing rows are never deleted."""
        version = self.table.current().number + 1
        updates_df = closes.select(
            "ticker", "trade_date", F.col("close_price").alias("new_close")
        )
        if version > 1:
            updates_df = materialize(updates_df)

        def merge_closes(existing_df: DataFrame) -> DataFrame:
            is_changed = F.isnotnull("new_close") & ~F.col("new_close").eqNullSafe(
                F.col("close_price")
            )
            return existing_df.join(
                updates_df, ["ticker", "trade_date"], "full"
            ).withColumns(
                {
                    "close_price": F.coalesce("new_close", "close_price"),
                    "old_close": F.when(is_changed, F.col("close_price")).otherwise(
                        F.col("old_close")
                    ),
                    "changed_in": F.when(is_changed, version).otherwise(
                        F.col("changed_in")
                    ),
                }
            )

        self.table.update(updates_df, merge_closes)

    def read(self) -> DataFrame:
        """Return every stored close, with its ``outcome`` in the last upsert and the value it replaced, if any."""
        is_changed = F.col("changed_in") == self.table.current().number
        outcome = (
            F.when(~is_changed, "unchanged")
            .when(F.isnull("old_close"), "inserted")
            .otherwise("updated")
        )
        old_close = F.when(is_changed, F.col("old_close"))
        return self.table.read().select(
            "ticker",
            "trade_date",
            "close_price",
            outcome.alias("outcome"),
            old_close.alias("old_close"),
        )
