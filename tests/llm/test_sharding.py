import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketsquare.llm.sharding import fisher_yates_positions, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import make_df


def apply_swaps_sequentially(swaps):
    items = list(range(len(swaps)))
    for i, j in enumerate(swaps):
        items[i], items[j] = items[j], items[i]
    return np.argsort(items).tolist()


def test_fisher_yates_positions_match_sequential_swaps(spark):
    rng = random.Random(0)
    cases = [
        swaps
        for size in range(1, 7)
        for swaps in itertools.product(*(range(step + 1) for step in range(size)))
    ]
    cases += [
        [rng.randint(0, step) for step in range(30_000)],
        [0, *range(1024)],
        [0] * 50,
    ]
    swaps_df = make_df(spark, "swaps array<long>", [(list(swaps),) for swaps in cases])
    for swaps, positions in swaps_df.select(
        "swaps", fisher_yates_positions(F.col("swaps"))
    ).collect():
        assert positions == apply_swaps_sequentially(swaps)


def test_shards_are_balanced_contiguous_shuffled_and_deterministic(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *["the same"] * 400,
        *(generate_text(seed, 5) for seed in range(600)),
    ]
    docs = make_documents_df(spark, texts)

    def write_and_collect(name, df, seed):
        return collect_sorted_by_id(
            write_shards(df, str(tmp_path / name), 7, seed, 100_000),
            "shard",
            "slot",
            "text",
        )

    rows = write_and_collect("first", docs, 0)
    shard_sizes = Counter(shard for shard, _, _ in rows)
    assert [text for _, _, text in rows] == texts
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    assert {row[:2] for row in rows} == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert (
        abs(
            np.corrcoef(
                range(len(rows)), [shard * 144 + slot for shard, slot, _ in rows]
            )[0, 1]
        )
        < 0.1
    )
    assert (
        write_and_collect("again", docs.repartition(5), 0)
        == rows
        != write_and_collect("reseeded", docs, 1)
    )
