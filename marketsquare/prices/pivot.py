"""Pivot closes to wide format, with one row per date, for the price trend chart.

A cell with a duplicate (ticker, date) key is set to null and counted in ``n_refused``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.functions import csv
from marketsquare.functions.arrays import (
    collect_sparse_entries,
    collect_in_order,
    to_dense_array,
)
from marketsquare.operators.joins import null_safe_join
from marketsquare.operators.ordering import add_global_row_number
from marketsquare.prices.cleaning import PRICE_COLUMNS, price_cells

TICKERS_PER_SHEET = 2_000
NULL_TICKER_LABEL = "(no ticker)"


def require_unique_keys(prices: DataFrame) -> None:
    """Raise ``InputError`` if any (ticker, date) key is duplicated."""
    duplicate = price_cells(prices).filter("n_rows > 1").first()
    if duplicate:
        raise InputError(
            f"{duplicate.ticker!r} has {duplicate.n_rows} closes on {duplicate.trade_date}"
        )


def column_names(tickers: Iterable[str | None]) -> list[str]:
    """Return a unique column name per ticker. Spark is case-insensitive, so collisions get ``~2``, ``~3``, ..."""
    used_names = {"", "trade_date", "n_refused"}
    names = []
    for ticker in tickers:
        name = base_name = NULL_TICKER_LABEL if ticker is None else ticker
        suffix = 1
        while name.casefold() in used_names:
            suffix += 1
            name = f"{base_name}~{suffix}"
        used_names.add(name.casefold())
        names.append(name)
    return names


def pivot_closes(
    prices: DataFrame, tickers: Sequence[str], strict: bool = False
) -> DataFrame:
    """Pivot to one row per date in ``prices`` and one column per requested ticker, in ascending ticker order.

    With ``strict``, raise ``InputError`` if a requested ticker has a duplicate date.
    """
    tickers = sorted(set(tickers))
    if strict:
        require_unique_keys(prices.filter(F.col("ticker").isin(tickers)))
    close_cols = [
        F.when(F.col("ticker") == ticker, F.col("close_price")) for ticker in tickers
    ]
    pivot_aggs = [F.when(F.count(close) == 1, F.max(close)) for close in close_cols]
    n_duplicate_keys = sum(
        ((F.count(close) > 1).cast("long") for close in close_cols),
        F.lit(0).cast("long"),
    )
    pivoted = prices.groupBy("trade_date").agg(*pivot_aggs, n_duplicate_keys)
    return pivoted.toDF("trade_date", *column_names(tickers), "n_refused")


@dataclass(frozen=True)
class WidePrices:
    """The closes of all tickers in wide format.

    A column per ticker does not scale to millions of tickers, so the sorted tickers are split into sheets
    of bounded width. ``headers`` holds each sheet's ``tickers``. ``rows`` has one row per sheet for every date in
    the table, with the sheet's ``first_ticker`` and ``last_ticker`` and a ``closes`` array in ticker order.
    """

    headers: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        tickers_per_sheet: int = TICKERS_PER_SHEET,
        tickers: DataFrame | None = None,
    ) -> "WidePrices":
        """Build the sheets from the output of ``price_cells``. Pass its distinct ``tickers`` if already computed."""
        tickers = cells.select("ticker").distinct() if tickers is None else tickers
        layout = add_global_row_number(
            tickers, [F.asc_nulls_last("ticker")], "number", size="n_tickers"
        ).selectExpr(
            "ticker",
            f"(number - 1) DIV {tickers_per_sheet} AS sheet_no",
            f"(number - 1) % {tickers_per_sheet} AS at",
            f"least({tickers_per_sheet}, n_tickers - sheet_no * {tickers_per_sheet}) AS width",
        )
        headers = layout.groupBy("sheet_no").agg(
            collect_in_order(F.col("at"), F.col("ticker")).alias("tickers")
        )
        # Emit each sheet's first and last ticker for every date, so the sheet has a row even on dates with no closes.
        boundary_rows = (
            layout.filter("at IN (0, width - 1)")
            .select("sheet_no", "width", F.struct("at", "ticker").alias("edge"))
            .withColumn("trade_date", cells.agg(F.collect_set("trade_date")).scalar())
            .withColumn("trade_date", F.explode("trade_date"))
        )
        rows = (
            null_safe_join(cells.select(*PRICE_COLUMNS, "n_rows"), layout, ["ticker"])
            .unionByName(boundary_rows, allowMissingColumns=True)
            .groupBy("sheet_no", "width", "trade_date")
            .agg(
                F.min("edge")["ticker"].alias("first_ticker"),
                F.max("edge")["ticker"].alias("last_ticker"),
                collect_sparse_entries(F.col("at"), F.col("close_price")).alias(
                    "cells"
                ),
                F.count_if(F.col("n_rows") > 1).alias("n_refused"),
            )
            .withColumn("closes", to_dense_array(F.col("cells"), F.col("width")))
        )
        return cls(
            headers,
            rows.select(
                "sheet_no",
                "first_ticker",
                "last_ticker",
                "trade_date",
                "closes",
                "n_refused",
            ),
        )

    def csv_lines(self) -> DataFrame:
        """Return each sheet's CSV lines as ``value``, within one partition: the header, then the rows by date."""
        tickers_csv = F.array_join(F.transform("tickers", csv.quote), ",", "")
        closes_csv = F.array_join(F.col("closes").cast("array<string>"), ",", "")
        header_lines = self.headers.select(
            "sheet_no", F.concat(F.lit("Date,"), tickers_csv).alias("value")
        )
        lines = self.rows.select(
            "sheet_no",
            "trade_date",
            F.concat_ws(",", "trade_date", closes_csv).alias("value"),
        )
        return (
            lines.unionByName(header_lines, allowMissingColumns=True)
            .repartition("sheet_no")
            .sortWithinPartitions("sheet_no", F.asc_nulls_first("trade_date"))
            .select("value", "sheet_no")
        )

    def sheet(self, sheet_no: int) -> DataFrame:
        """Return the sheet with the given zero-based index as a DataFrame with one column per ticker."""
        sheet_filter = F.col("sheet_no") == sheet_no
        header = self.headers.filter(sheet_filter).first()
        names = column_names(header.tickers if header else [])
        close_exprs = (f"closes[{position}]" for position in range(len(names)))
        pivoted = self.rows.filter(sheet_filter).selectExpr(
            "trade_date", *close_exprs, "n_refused"
        )
        return pivoted.toDF("trade_date", *names, "n_refused")
