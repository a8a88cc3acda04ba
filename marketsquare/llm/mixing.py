"""Mix sources to target weights using balanced sampling (Deville and Tillé, "The cube method", 2004).

At a sampling rate of 1.4, every document in a source gets one copy, plus a second with probability 0.4. The
*flight phase* moves these inclusion probabilities to 0 or 1 while preserving the source's expected word and
document counts. It runs per block, merging undecided documents into new blocks until at most two per source
remain. The *landing phase* rounds the remaining probabilities.
"""

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.llm.frames import add_surrogate_key, store, unwrap_with_results
from marketsquare.llm.packed import split_words, rebatch_by_text_size
from marketsquare.operators.joins import broadcast_if_small, salted_join
from marketsquare.operators.ordering import add_global_row_number

Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_DOCUMENTS = 512
_SAMPLING_UNIT_SCHEMA = (
    "source_no long, block long, blocks long, key long, size long, chance double"
)
_PROBABILITY_TOLERANCE = 1e-9


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document so that each ``source`` meets its target word count.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a list that is cycled over the
    sources in code point order. Null counts as a source and sorts last. The word budget, ``share`` of all words, is
    allocated by weight. Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed to the other sources.

    Adds ``size`` (word count; 0 for a null text), ``source_size``, ``target`` and ``copies``. A source's sampled word
    count is within half of its longest document of the target, and usually within half of a short one. Its document
    count scales proportionally, preserving the mean document length. A source without words gets no copies.
    Duplicate rows are sampled separately. The result is deterministic for the same rows and seed.
    """
    records = add_surrogate_key(docs)
    plan_df = _build_mix_plan(records, weights, share, max_copies, seed)
    return unwrap_with_results(
        records.join(plan_df, "key"),
        **{name: F.col(name) for name in plan_df.columns[1:]},
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row the number of times computed by ``plan_mix``."""
    records = add_surrogate_key(docs)
    selected_df = (
        _build_mix_plan(records, weights, share, max_copies, seed)
        .select("key", "copies")
        .filter("copies > 0")
    )
    return records.join(broadcast_if_small(selected_df), "key").select(
        F.inline(F.array_repeat("record", "copies"))
    )


def _build_mix_plan(
    records: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    word_count = F.arrow_udf(_count_words, "long")("record.text")
    sizes_df = store(
        records.select(
            "key", F.struct("record.source").alias("origin"), word_count.alias("size")
        )
    )
    targets_df = _compute_source_targets(sizes_df, weights, share, max_copies)
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_copies)),
    )
    rates_df = store(
        salted_join(sizes_df, targets_df, ["origin"], "key")
        .withColumn("rate", rate)
        .drop("origin")
    )

    block_exprs = (
        f"ceil(documents / {BLOCK_DOCUMENTS}) AS blocks",
        f"pmod(xxhash64({seed}, key), blocks) AS block",
    )
    units_df = rates_df.selectExpr(
        "source_no", *block_exprs, "key", "size", "rate % 1 AS chance"
    )
    sampled_df = rates_df.join(_draw_balanced_sample(units_df, seed), "key")
    return sampled_df.selectExpr(
        "key", "size", "source_size", "target", "int(floor(rate) + chance) AS copies"
    )


def _count_words(texts: pa.Array) -> pa.Array:
    batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
    return pa.array(
        np.concatenate(
            [np.diff(split_words(batch["text"]).offsets) for batch in batches]
        )
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("origin.source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    return F.lit([float(value) for value in weights])[
        ((F.col("source_no") - 1) % len(weights)).cast("int")
    ]


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute one target per source by water-filling: raise the words per unit weight until no new source is capped."""
    totals_df = sizes_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources_df = add_global_row_number(
        totals_df, [F.col("origin.source").asc_nulls_last()], "source_no"
    )
    weight = _source_weight(weights)
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining_words = F.sum(
            F.col("source_size") * float(share) - F.when(is_capped, cap).otherwise(0)
        )
        (next_level,) = sources_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = next_level


def _draw_balanced_sample(units_df: DataFrame, seed: int) -> DataFrame:
    """Return each ``key`` with its inclusion probability (``chance``) resolved to 0 or 1."""
    merge_factor = BLOCK_DOCUMENTS // 2

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("key", "ascending")])
        sizes = block["size"].to_numpy()
        keys = block["key"].to_numpy()
        rng = np.random.default_rng(
            [seed, block["blocks"][0].as_py(), int(keys[0]) % 2**64]
        )
        probabilities = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        if block["blocks"][0].as_py() == 1:
            probabilities = run_landing_phase(probabilities, sizes)
        return block.drop_columns("chance").append_column(
            "chance", pa.array(probabilities)
        )

    stages = []
    while True:
        stages.append(
            store(
                units_df.groupBy("source_no", "block").applyInArrow(
                    sample_block, _SAMPLING_UNIT_SCHEMA
                )
            )
        )
        units_df = stages[-1].filter("chance NOT IN (0, 1)")
        if units_df.isEmpty():
            return (
                reduce(DataFrame.union, stages)
                .filter("chance IN (0, 1)")
                .select("key", "chance")
            )
        units_df = units_df.withColumns(
            {
                "block": F.expr(f"block div {merge_factor}"),
                "blocks": F.ceil(F.col("blocks") / merge_factor),
            }
        )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but at most two probabilities to 0 or 1, preserving expectations, sum and size-weighted sum.

    ``sizes`` must be sorted in descending order. Each step balances the longest undecided document against all the
    others, so that long documents are resolved while enough short ones remain to compensate.
    """
    probabilities = _snap_probabilities(probabilities)
    active = np.flatnonzero(probabilities % 1)
    while len(active) > 1:
        active_probs = probabilities[active]
        active_sizes = sizes[active]
        if active_sizes[0] != active_sizes[1] == active_sizes[-1]:
            active = active[1:]
            continue
        variance_weights = active_probs[1:] * (1 - active_probs[1:])
        variance_weights /= variance_weights.sum()
        centred_sizes = active_sizes - variance_weights @ active_sizes[1:]
        slope = (
            0.0
            if active_sizes[1] == active_sizes[-1]
            else centred_sizes[0] / (variance_weights @ centred_sizes[1:] ** 2)
        )
        direction = np.append(1.0, -variance_weights * (1 + slope * centred_sizes[1:]))
        rate_to_one = direction / (1 - active_probs)
        rate_to_zero = -direction / active_probs
        max_forward = 1 / max(rate_to_one.max(), rate_to_zero.max())
        max_backward = -1 / min(rate_to_one.min(), rate_to_zero.min())
        step = (
            max_forward
            if rng.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        probabilities[active] = active_probs = _snap_probabilities(
            active_probs + step * direction
        )
        active = active[active_probs % 1 > 0]
    return probabilities


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities to minimise the word count error, then the document count error."""
    undecided = np.flatnonzero(probabilities % 1)

    def compute_imbalance(assignment: tuple[float, ...]) -> tuple[float, float]:
        delta = np.array(assignment) - probabilities[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probabilities.copy()
    rounded[undecided] = min(
        itertools.product((0.0, 1.0), repeat=len(undecided)), key=compute_imbalance
    )
    return rounded


def _snap_probabilities(probabilities: np.ndarray) -> np.ndarray:
    nearest = np.rint(probabilities)
    return np.where(
        np.abs(probabilities - nearest) < _PROBABILITY_TOLERANCE,
        np.abs(nearest),
        probabilities,
    )
