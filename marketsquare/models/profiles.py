"""Normalized return profiles and their first principal component.

A ticker's profile is a vector over all dates: its mean-centered returns, zero-filled on missing dates and scaled
to unit L2 norm. Tickers far outnumber dates, so only matrices sized by the calendar are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.numeric import is_positive
from marketsquare.models.packed import (
    map_slices,
    align_to_calendar,
    pack_series,
    iter_slices,
)
from marketsquare.prices.cleaning import compute_daily_returns
from marketsquare.storage.scratch import checkpoint

# Maximum number of elements in a collected or broadcast matrix (64 MB).
MAX_MATRIX_CELLS = 2**23


@dataclass(frozen=True)
class Profiles:
    """Packed return profiles (``rows``), their ``count``, and the sorted dates they cover (``calendar``)."""

    rows: DataFrame
    count: int
    calendar: np.ndarray

    @classmethod
    def of(cls, closes: DataFrame, min_returns: int = 30) -> "Profiles":
        """Build profiles for tickers with at least ``min_returns`` returns and non-zero variance."""
        pct_change = F.col("pct_change")
        norm = F.stddev_pop(pct_change) * F.sqrt(F.count("*"))
        is_eligible = (
            (F.count("*") >= min_returns)
            & (F.min(pct_change) < F.max(pct_change))
            & is_positive(norm)
        )
        agg_exprs = (
            F.avg(pct_change).alias("mean"),
            norm.alias("length"),
            is_eligible.alias("qualifies"),
        )
        normalized = F.transform(
            "values", lambda value: (value - F.col("mean")) / F.col("length")
        )
        packed_df = pack_series(compute_daily_returns(closes), "pct_change", *agg_exprs)
        profiles_df = checkpoint(
            packed_df.filter("qualifies").select(
                "ticker", "dates", normalized.alias("values")
            )
        )

        date_counts = (
            profiles_df.select(F.posexplode("dates"))
            .groupBy("col")
            .agg(F.count_if(F.col("pos") == 0))
            .toArrow()
        )
        return cls(
            profiles_df,
            int(np.asarray(date_counts[1]).sum()),
            np.sort(np.asarray(date_counts[0])),
        )


def compute_factor_loadings(
    closes: DataFrame, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Compute each ticker's ``loading`` on the first principal component and the share of variance ``explained``."""
    profiles = Profiles.of(closes)
    schema = "ticker string, loading double, explained double"
    if profiles.count == 0:
        return closes.sparkSession.createDataFrame([], schema)
    eigenvector, eigenvalue = _compute_top_eigenpair(profiles, max_cells)
    calendar = profiles.calendar
    explained_ratio = eigenvalue / profiles.count

    def project_batch(batch: pa.RecordBatch) -> dict:
        loadings = (align_to_calendar(batch, calendar) @ eigenvector).clip(-1, 1)
        return {
            "ticker": batch["ticker"],
            "loading": loadings,
            "explained": np.full(len(batch), explained_ratio),
        }

    return map_slices(profiles.rows, project_batch, schema)


def _compute_top_eigenpair(
    profiles: Profiles, max_cells: int
) -> tuple[np.ndarray, float]:
    """Compute the top eigenvector and eigenvalue of ``P.T @ P`` by subspace iteration, where P is the profile matrix.

    If a full basis fits in ``max_cells`` (up to eleven years of trading days by default), the first pass over
    the profiles is exact. A longer calendar uses a lower-rank basis and needs more passes.
    """
    num_days = len(profiles.calendar)
    rank = min(num_days, max(2, max_cells // num_days))
    basis = (
        np.eye(num_days)
        if rank == num_days
        else np.linalg.qr(np.random.default_rng(0).normal(size=(num_days, rank))).Q
    )
    while True:
        product, profile_sum = _multiply_gram_matrix(profiles, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        top_eigenvalue = eigenvalues[-1]
        top_eigenvector = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(
                product @ eigenvectors[:, -1] - top_eigenvalue * top_eigenvector
            )
            <= 1e-10 * top_eigenvalue
        ):
            return (
                top_eigenvector
                if top_eigenvector @ profile_sum >= 0
                else -top_eigenvector
            ), float(top_eigenvalue)
        basis = np.linalg.qr(product).Q


def _multiply_gram_matrix(
    profiles: Profiles, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P.T @ P @ basis`` and the sum of all profiles. Per-partition partial sums are aggregated by date."""
    calendar = profiles.calendar
    is_identity = basis.shape[0] == basis.shape[1]
    broadcast_basis = profiles.rows.sparkSession.sparkContext.broadcast(
        None if is_identity else basis
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in iter_slices(batches):
            matrix = align_to_calendar(batch, calendar)
            projected = matrix if is_identity else matrix @ broadcast_basis.value
            batch_sums = matrix.T @ np.column_stack([projected, np.ones(len(batch))])
            sums = batch_sums if sums is None else sums + batch_sums
        if sums is not None:
            yield pa.record_batch({"day": np.arange(len(sums)), "sums": list(sums)})

    totals = (
        profiles.rows.mapInArrow(compute_partial_sums, "day bigint, sums array<double>")
        .groupBy("day")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
                "sums"
            )
        )
        .toArrow()
    )
    broadcast_basis.unpersist()
    matrix = np.stack(totals.sort_by("day")["sums"].to_numpy())
    return matrix[:, :-1], matrix[:, -1]
