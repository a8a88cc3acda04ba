"""Read vendor deliveries: either a table of intraday quotes or one file of bars per symbol."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.functions.parsing import read_number
from marketsquare.functions.text import normalize_label
from marketsquare.sources.csv_folder import read_columns, read_unpacked_files
from marketsquare.sources.real_files import FileScan
from marketsquare.storage.files import escape_glob
from marketsquare.storage.scratch import materialize

# Maps the vendor's column names for a bar's time and close, in order of preference, to raw string output columns.
BAR_COLUMNS = {("Date", "Datetime"): "time_text", ("Close", "Adj Close"): "close_text"}
_QUOTE_TYPES = {"tick_id": "bigint", "quote_time": "timestamp_ntz", "price": "double"}
_RAW_BAR_COLUMNS = ("uri", "absent_columns", *BAR_COLUMNS.values())
_DIR_AND_EXTENSION_PATTERN = r"\A.*/|(?i)(\.csv)?\.[^./]*\z"


def read_quotes(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet or CSV files into the quote schema that ``fetch_prices`` expects.

    For bar files, the symbol comes from the file name. The time and close columns are resolved per file, and a
    file that has bars but lacks either column raises ``InputError``.
    """
    options = {"header": True, "escape": '"', "enforceSchema": False}
    if "quote_time" in FileScan(spark, path, file_format, **options).rows().columns:
        quotes = spark.read.load(escape_glob(str(path)), file_format, **options)
        return quotes.withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in _QUOTE_TYPES.items()
            }
        )

    bars = materialize(
        _read_csv_bars(spark, path)
        if file_format == "csv"
        else _read_parquet_bars(spark, path)
    )
    if (
        invalid_row := bars.filter(F.isnotnull("absent_columns"))
        .orderBy("file_path")
        .first()
    ):
        raise InputError(
            f"{invalid_row.file_path} lacks the column(s) {invalid_row.absent_columns}"
        )
    symbol = F.regexp_replace("file_path", _DIR_AND_EXTENSION_PATTERN, "")
    return _parse_quote_columns(bars, symbol, F.col("time_text"), F.col("close_text"))


def bars_to_quotes(bars: DataFrame, symbol: str) -> DataFrame:
    """Convert one symbol's bars to the quote schema that ``fetch_prices`` expects."""
    resolved_columns, missing_columns = _resolve_columns(bars.columns)
    if missing_columns:
        raise InputError(f"The bars of {symbol} lack the column(s) {missing_columns}")
    return _parse_quote_columns(bars, F.lit(symbol), *map(F.col, resolved_columns))


def _parse_quote_columns(
    bars: DataFrame, symbol: Column, time: Column, close: Column
) -> DataFrame:
    """Parse bars into quotes. Timestamps keep their wall-clock time, ignoring any offset; invalid ones are an error.

    Bars have no ``tick_id``, so among bars with the same timestamp the highest price sorts last.
    """
    return bars.select(
        F.lit(None).cast("long").alias("tick_id"),
        normalize_label(symbol).alias("symbol"),
        time.cast("timestamp_ntz").alias("quote_time"),
        read_number(close.cast("string")).alias("price"),
    )


def _resolve_columns(
    available_columns: Sequence[str],
) -> tuple[list[str | None], str | None]:
    """Return the time and close column names, and a description of any that are missing."""
    resolved = [
        next((name for name in candidates if name in available_columns), None)
        for candidates in BAR_COLUMNS
    ]
    return (
        resolved,
        ",".join(
            " or ".join(candidates)
            for candidates, name in zip(BAR_COLUMNS, resolved)
            if name is None
        )
        or None,
    )


def _read_csv_bars(spark: SparkSession, path: str) -> DataFrame:
    records = read_columns(
        read_unpacked_files(spark, path), BAR_COLUMNS, exact_names=True
    )
    return records.filter(
        "record_no IS NOT NULL OR has_header AND absent_columns IS NOT NULL"
    )


def _read_parquet_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read each file with PyArrow, since Spark applies one schema to all files and reads missing columns as null."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, content in zip(batch["uri"], batch["content"]):
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                resolved_columns, missing_columns = _resolve_columns(
                    parquet_file.schema_arrow.names
                )
                if missing_columns is None:
                    column_batches = (
                        [bars[name].cast(pa.string()) for name in resolved_columns]
                        for bars in parquet_file.iter_batches()
                    )
                else:
                    column_batches = [
                        [pa.nulls(min(parquet_file.metadata.num_rows, 1), pa.string())]
                        * len(resolved_columns)
                    ]
                for text_arrays in column_batches:
                    metadata_arrays = (
                        pa.repeat(value, len(text_arrays[0]))
                        for value in (uri, pa.scalar(missing_columns, pa.string()))
                    )
                    yield pa.record_batch(
                        [*metadata_arrays, *text_arrays], _RAW_BAR_COLUMNS
                    )

    scan = FileScan(spark, path, "binaryFile")
    schema = ", ".join(f"{name} string" for name in _RAW_BAR_COLUMNS)
    return scan.named(
        scan.rows().select("uri", "content").mapInArrow(parse_files, schema)
    )
