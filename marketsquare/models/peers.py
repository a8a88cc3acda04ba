"""Approximate nearest-neighbour search for similar tickers, avoiding an all-pairs comparison.

Uses cluster pruning (Chierichetti et al., "Finding near neighbors through cluster pruning", 2007). About
2 * sqrt(n) profiles are sampled as leaders, and one k-means iteration moves each cell's centroid to the mean of its
members, which balances cell sizes and averages out the leaders' noise. Each profile is assigned to its nearest cell
and compared only with the members of its nearest few cells. The number of cells to probe is tuned empirically: a
sample of tickers is compared with all profiles, and the probe count is raised until the results are close enough
to their exact nearest neighbours.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.models.packed import ArrowRows, map_slices, align_to_calendar
from marketsquare.models.profiles import MAX_MATRIX_CELLS, Profiles
from marketsquare.operators.frequency import top_per_group
from marketsquare.storage.scratch import checkpoint

MAX_SIMILARITY_LOSS = 0.018
TUNING_SAMPLE_SIZE = 256
PROFILES_PER_SHARD = 2_048

_PEER_PAIR_SCHEMA = "ticker string, peer string, similarity double"


def find_similar_tickers(
    closes: DataFrame,
    k: int = 5,
    tolerance: float = MAX_SIMILARITY_LOSS,
    shard_size: int = PROFILES_PER_SHARD,
) -> DataFrame:
    """Return the approximate top ``k`` peers of each ticker that has a profile, with their exact similarities.

    The mean similarity of the results is expected to be at most ``tolerance`` below that of an exact search.
    """
    profiles = Profiles.of(closes)
    if profiles.count < 2:
        candidates = closes.sparkSession.createDataFrame([], _PEER_PAIR_SCHEMA)
    else:
        candidates = PeerSearch(profiles, k, tolerance).candidates(shard_size)
    pairs = candidates.groupBy("ticker", "peer").agg(
        F.max("similarity").alias("similarity")
    )
    top_peers = top_per_group(pairs, ["ticker"], [F.desc("similarity"), "peer"], k)
    return top_peers.select("ticker", "place", "peer", "similarity")


class PeerSearch:
    """A single peer search. Leaders and tuning tickers are sampled by hash, so results are deterministic."""

    def __init__(
        self, profiles: Profiles, k: int = 5, tolerance: float = MAX_SIMILARITY_LOSS
    ):
        self.k, self.calendar = k, profiles.calendar
        self.rows = profiles.rows.withColumn("draw", F.xxhash64("ticker"))
        target_cells = max(
            k + 1,
            min(math.isqrt(4 * profiles.count), MAX_MATRIX_CELLS // len(self.calendar)),
        )

        # Pre-filter by hash; otherwise every partition would send its own lowest hashes to the single limit task.
        fraction = 2 * (target_cells + TUNING_SAMPLE_SIZE) / profiles.count
        prefiltered_df = self.rows.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction)
        sample = (
            prefiltered_df.orderBy("draw")
            .limit(target_cells + TUNING_SAMPLE_SIZE)
            .toArrow()
            .combine_chunks()
        )
        self.cell_count = min(target_cells, len(sample))
        sc = self.rows.sparkSession.sparkContext
        self.leaders, self.trials = (
            sc.broadcast(
                (_get_tickers(subset), align_to_calendar(subset, self.calendar))
            )
            for subset in (sample[: self.cell_count], sample[-TUNING_SAMPLE_SIZE:])
        )
        self.centres = sc.broadcast(self._centres())
        self.routed = checkpoint(self._route(self._probes_needed(tolerance)))

    def candidates(self, shard_size: int) -> DataFrame:
        """Return candidate pairs: each ticker's top matches in each probed cell, plus its nearest cells' leaders.

        Including the leaders guarantees at least ``k`` candidates per ticker.
        """
        leader_pairs = self.routed.select(
            "ticker", F.inline(F.arrays_zip("peer", "similarity"))
        )
        return (
            self._search(shard_size).unionByName(leader_pairs).filter("ticker != peer")
        )

    def cell_sizes(self) -> DataFrame:
        """Count the ``members`` and queries (``askers``) per ``cell``. Their product is the number of comparisons."""
        probes_df = self.routed.select(F.posexplode("cells").alias("probe", "cell"))
        return probes_df.groupBy("cell").agg(
            F.count("*").alias("askers"), F.expr("count_if(probe = 0) AS members")
        )

    def _centres(self) -> np.ndarray:
        """Compute the unit-length centroid of the profiles nearest to each leader."""
        calendar, leaders = self.calendar, self.leaders

        def sum_by_cell(batch: pa.RecordBatch) -> dict:
            matrix = align_to_calendar(batch, calendar)
            assignments = _rank_cells_by_similarity(
                matrix, leaders.value[1], batch["draw"].to_numpy()
            )[:, 0]
            cells = np.unique(assignments)
            return {
                "cell": cells,
                "total": list((cells[:, None] == assignments) @ matrix),
            }

        total = vector_to_array(Summarizer.sum(array_to_vector(F.col("total")))).alias(
            "total"
        )
        sums = (
            map_slices(self.rows, sum_by_cell, "cell bigint, total array<double>")
            .groupBy("cell")
            .agg(total)
            .toArrow()
        )
        centroids = leaders.value[1].copy()
        centroids[sums["cell"].to_numpy()] = np.stack(sums["total"].to_numpy())
        return centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(1e-12)

    def _probes_needed(self, tolerance: float) -> int:
        """Return the smallest probe count whose mean similarity on the tuning sample is within tolerance of exact."""
        k = self.k
        calendar = self.calendar
        centroids = self.centres
        tuning_sample = self.trials
        probe_counts = sorted(
            {min(self.cell_count, math.ceil(1.4**step)) for step in range(40)}
        )

        def evaluate_probe_counts(batch: pa.RecordBatch) -> dict:
            matrix, (tickers, queries) = (
                align_to_calendar(batch, calendar),
                tuning_sample.value,
            )
            assignments = _rank_cells_by_similarity(
                matrix, centroids.value, batch["draw"].to_numpy()
            )[:, 0]
            probe_rank = _rank_cells_by_similarity(
                queries, centroids.value, np.zeros(len(queries), int)
            ).argsort(axis=1)[:, assignments]
            similarity = np.where(
                tickers[:, None] == _get_tickers(batch), -1.0, queries @ matrix.T
            )
            top_k = np.stack(
                [
                    np.sort(np.where(probe_rank < n, similarity, -1.0))[:, -k:]
                    for n in probe_counts
                ]
            )
            count_idx, query_idx, _ = np.indices(top_k.shape).reshape(3, -1)
            return {
                "probes": np.array(probe_counts)[count_idx],
                "trial": query_idx,
                "similarity": top_k.ravel(),
            }

        results_df = map_slices(
            self.rows,
            evaluate_probe_counts,
            "probes bigint, trial bigint, similarity double",
        )
        top_k_df = top_per_group(
            results_df, ["probes", "trial"], [F.desc("similarity")], k
        )
        mean_scores = dict(top_k_df.groupBy("probes").avg("similarity").collect()) or {
            self.cell_count: 0.0
        }
        return min(
            n
            for n, mean in mean_scores.items()
            if mean >= mean_scores[self.cell_count] - tolerance
        )

    def _route(self, n_probes: int) -> DataFrame:
        """Add the ``cells`` each profile probes (assigned cell first) and the leaders of its nearest cells."""
        k = self.k
        calendar = self.calendar
        leaders = self.leaders
        centroids = self.centres

        def assign_cells(batch: pa.RecordBatch) -> dict:
            matrix, (leader_tickers, leader_matrix) = (
                align_to_calendar(batch, calendar),
                leaders.value,
            )
            ranked_cells = _rank_cells_by_similarity(
                matrix, centroids.value, batch["draw"].to_numpy()
            )
            nearest_cells = ranked_cells[:, : k + 1]
            return dict(zip(batch.column_names, batch.columns)) | {
                "cells": list(ranked_cells[:, :n_probes]),
                "peer": leader_tickers[nearest_cells].tolist(),
                "similarity": list(
                    np.take_along_axis(matrix @ leader_matrix.T, nearest_cells, axis=1)
                ),
            }

        schema = (
            "ticker string, dates array<date>, values array<double>, draw bigint,"
            " cells array<bigint>, peer array<string>, similarity array<double>"
        )
        return map_slices(self.rows, assign_cells, schema)

    def _search(self, shard_size: int) -> DataFrame:
        """Compare each cell's members with the queries that probe it. Large cells are tiled across multiple tasks."""
        k, calendar = self.k, self.calendar
        probes_df = self.routed.selectExpr(
            "ticker", "dates", "values", "draw", "posexplode(cells) AS (probe, cell)"
        )
        shard_counts = self.cell_sizes().selectExpr(
            "cell",
            f"ceil(askers / {shard_size}) AS asker_shards",
            f"ceil(members / {shard_size}) AS member_shards",
        )
        # Replicate each query across one row of the cell's tile grid, and each member also down one column.
        tiles = F.expr(
            """concat(
                transform(sequence(0, member_shards - 1),
                          shard -> named_struct('row', pmod(draw, asker_shards), 'col', shard, 'asks', true)),
                IF(probe > 0, array(), transform(sequence(0, asker_shards - 1),
                   shard -> named_struct('row', shard, 'col', pmod(draw, member_shards), 'asks', false))))"""
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            is_query = tile["asks"].to_numpy()
            matrix = align_to_calendar(tile, calendar)
            tickers = _get_tickers(tile)
            similarity = matrix[is_query] @ matrix[~is_query].T
            top_indices = np.argsort(-similarity)[:, : k + 1]
            return pa.table(
                {
                    "ticker": pa.array(
                        tickers[is_query].repeat(top_indices.shape[1]), pa.string()
                    ),
                    "peer": pa.array(
                        tickers[~is_query][top_indices].ravel(), pa.string()
                    ),
                    "similarity": np.take_along_axis(
                        similarity, top_indices, axis=1
                    ).ravel(),
                }
            )

        return (
            probes_df.join(
                F.broadcast(shard_counts.filter("member_shards > 0")), "cell"
            )
            .select("cell", F.inline(tiles), "ticker", "dates", "values")
            .groupBy("cell", "row", "col")
            .applyInArrow(search_tile, _PEER_PAIR_SCHEMA)
        )


def _get_tickers(batch: ArrowRows) -> np.ndarray:
    return np.asarray(batch["ticker"])


def _rank_cells_by_similarity(
    matrix: np.ndarray, centroids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return all cell indices for each profile, in descending order of similarity.

    A negligible hash-based jitter breaks ties, so identical profiles are spread across equally similar cells.
    """
    jitter = (
        np.sin(np.outer(hashes % 1_000_003, np.arange(1, len(centroids) + 1))) * 1e-12
    )
    return np.argsort(-(matrix @ centroids.T + jitter))
