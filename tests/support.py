"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketsquare.sources.tables import SCHEMAS
from marketsquare.storage.table import PartitionedTable

PRICES_SCHEMA = "ticker string, trade_date date, close_price double"


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from row tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from row tuples. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_inbox_file(inbox: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a new Parquet file in ``inbox``, using the schema of the given input table."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def write_text_files(directory: Path, files: dict[str, str]) -> str:
    """Write UTF-8 text files, preserving line endings, and return the directory path."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def weekdays(count: int, start: date = date(2024, 1, 1)) -> list[date]:
    """Return the first ``count`` weekdays on or after ``start``."""
    days = (start + timedelta(offset) for offset in range(2 * count + 2))
    return [day for day in days if day.weekday() < 5][:count]


def make_price_rows(ticker: str | None, closes: Iterable[float]) -> list[tuple]:
    """Build price rows from closing prices on consecutive weekdays."""
    closes = list(closes)
    return [
        (ticker, day, float(close)) for day, close in zip(weekdays(len(closes)), closes)
    ]


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock timestamp."""
    return datetime.fromisoformat(text)


def make_download_row(
    download_id: int,
    symbol: str,
    closes: Iterable[float],
    columns: Iterable[str] = ("Date", "Close"),
) -> tuple:
    """Build a ``downloads`` row. A higher ``download_id`` gets a later fetch timestamp."""
    bars = [
        {"bar_date": day, "close_price": close}
        for _, day, close in make_price_rows(symbol, closes)
    ]
    return (
        download_id,
        1,
        symbol,
        parse_timestamp("2024-06-01") + timedelta(download_id),
        list(columns),
        bars,
    )


def make_service_request_row(
    request_id: int, export_day: int, **overrides: str | None
) -> tuple:
    """Build a ``service_requests`` row, by default an open request exported on ``export_day`` of February 2024."""
    fields = {
        column.split()[0]: None for column in SCHEMAS["service_requests"].split(",")
    } | {
        "request_id": request_id,
        "created_date": "2024-01-01 10:00:00",
        "complaint_type": "Noise",
        "borough": "EAST",
        "status": "Open",
        "exported_at": datetime(2024, 2, export_day, 2),
    }
    return tuple((fields | overrides).values())


def count_rewritten_rows(table: PartitionedTable, update: Callable[[], object]) -> int:
    """Run ``update`` and count the table's rows that are stored in newly written files."""
    files_before = table.read().inputFiles()
    update()
    return (
        table.read()
        .select(F.input_file_name().alias("file"))
        .where(~F.col("file").isin(files_before))
        .count()
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the Spark jobs it triggers."""
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect(config={"temp_directory": ""})
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        conn.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted in an order that is insensitive to floating-point noise."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = list(
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for index, value in enumerate(row) if index not in float_indices
        ]
        return exact_values, [
            -math.inf if row[index] is None else round(row[index], 6)
            for index in sorted(float_indices)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. If both inputs are tables, also compare column names and types."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    else:
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(
            records, pa.schema(field.with_nullable(True) for field in actual.schema)
        )
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
