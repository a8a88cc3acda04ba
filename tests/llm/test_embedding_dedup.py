import math

import numpy as np

from marketsquare.llm.embedding_dedup import cluster_embeddings, quantize
from tests.llm.corpus import collect_sorted_by_id
from tests.support import assert_same_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = "n_links", "component_id", "kept"


def test_tiled_similarity_search_matches_brute_force(spark, tiny_tasks):
    rng = np.random.default_rng(0)
    planes = np.linalg.qr(rng.normal(size=(40, 24, 2))).Q
    angles = math.acos(0.9) + np.resize([-1e-9, 1e-9], 40)[:, None]
    near_threshold = planes[:, :, 0] * np.cos(angles) + planes[:, :, 1] * np.sin(angles)
    cluster = rng.normal(size=24) + rng.normal(0, 0.4, (150, 24))
    vectors = rng.permutation(
        np.vstack(
            [
                planes[:, :, 0],
                7 * near_threshold,
                cluster,
                np.tile(cluster[0], (110, 1)),
            ]
        )
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = np.arange(len(vectors))
    for _ in vectors:
        component_ids = np.where(adjacency, component_ids, len(vectors)).min(axis=1)
    result = cluster_embeddings(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())),
        block_values=24 * 50,
    )
    expected = zip(
        adjacency.sum(axis=1) - 1,
        component_ids,
        component_ids == np.arange(len(vectors)),
    )
    assert collect_sorted_by_id(result, *RESULT_COLUMNS) == list(expected)


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    extreme_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (21, [1e-320, 1e-320]),
        (None, [1.0, 1.1]),
    ]
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            *enumerate(invalid_vectors),
            *extreme_rows,
            (30, [1.0, 1.0, 0.0]),
            (31, [-1.0, -1.0]),
        ],
    )
    result = cluster_embeddings(df.selectExpr("*", "'mine' AS key", "'old' AS kept"))
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 30, 31)]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert result.columns == ["vec_id", "embedding", "key", *RESULT_COLUMNS]
    assert_same_rows(result.select("vec_id", *RESULT_COLUMNS), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_embeddings(make_df(spark, EMBEDDINGS_SCHEMA, []))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )


def test_quantization_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(1).standard_cauchy((500, 16))
    codes, scales, errors = quantize(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    dequantized = codes * scales[:, None]
    assert codes.dtype == np.int8
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantized @ dequantized.T)
        <= errors[:, None] + errors + np.outer(errors, errors)
    ).all()
