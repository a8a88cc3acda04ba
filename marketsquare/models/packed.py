"""Daily time series packed into one row per ticker, for models that need NumPy.

The calendar bounds the length of a daily series, so packed rows stay small. Each task processes a whole Arrow
batch of tickers at once instead of making one Python call per ticker.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kernels build a dense matrix with one row per ticker, so limit the number of tickers per call.
TICKERS_PER_SLICE = 1_024

ArrowRows = pa.RecordBatch | pa.Table


def pack_series(df: DataFrame, value: str, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per ticker with date-ordered ``dates`` and ``values`` arrays, plus any ``extra_aggs``."""
    points = F.sort_array(F.collect_list(F.struct("trade_date", value))).alias("points")
    packed = df.groupBy("ticker").agg(points, *extra_aggs)
    return packed.withColumns(
        {"dates": F.col("points.trade_date"), "values": F.col("points")[value]}
    ).drop("points")


def unpack_series(packed: DataFrame, **columns: str) -> DataFrame:
    """Explode packed series to one row per ticker and date. ``columns`` maps output columns to their source arrays."""
    arrays = (
        F.col(array).alias(name)
        for name, array in {"trade_date": "dates", **columns}.items()
    )
    return packed.select("ticker", F.inline(F.arrays_zip(*arrays)))


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of at most ``TICKERS_PER_SLICE`` rows."""
    for batch in batches:
        for start in range(0, len(batch), TICKERS_PER_SLICE):
            yield batch.slice(start, TICKERS_PER_SLICE)


def map_slices(
    packed: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each slice of packed series. It must return a dict of columns matching ``schema``."""
    return packed.mapInArrow(
        lambda batches: (
            pa.record_batch(kernel(batch)) for batch in iter_slices(batches)
        ),
        schema,
    )


def flatten_values(batch: ArrowRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all packed series and the row index of each value."""
    lengths = np.asarray(pc.list_value_length(batch["values"]))
    return np.asarray(pc.list_flatten(batch["values"])), np.repeat(
        np.arange(len(batch)), lengths
    )


def unflatten_values(batch: pa.RecordBatch, values: np.ndarray) -> pa.ListArray:
    """Invert ``flatten_values``: split a flat array into lists matching the series lengths in ``batch``."""
    offsets = batch["values"].offsets.to_numpy()
    return pa.ListArray.from_arrays(
        offsets - offsets[0], pa.array(values, from_pandas=True)
    )


def flatten_dates(batch: ArrowRows) -> np.ndarray:
    """Return the concatenated dates of all packed series, aligned with ``flatten_values``."""
    return np.asarray(pc.list_flatten(batch["dates"]))


def align_to_calendar(
    batch: ArrowRows, calendar: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Build a dense series-by-date matrix. ``calendar`` must be sorted and contain every date in ``batch``."""
    values, row_indices = flatten_values(batch)
    matrix = np.full((len(batch), len(calendar)), fill_value)
    matrix[row_indices, np.searchsorted(calendar, flatten_dates(batch))] = values
    return matrix
