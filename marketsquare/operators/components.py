"""Connected components of a graph of any size and diameter.

Components are first computed within each partition, leaving only cross-partition edges. The remaining graph is
reduced by randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020) until it fits in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.operators.joins import salted_join
from marketsquare.session import get_rows_per_task
from marketsquare.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``source``, ``target``; both strings or integers) with its ``component``.

    The label is one of the component's nodes. To include an isolated node, add a self-loop.
    """
    local_labels = checkpoint(
        _label_components_per_partition(edges.repartitionByRange("source", "target"))
        .groupBy("node")
        .agg(F.collect_set("component").alias("labels"))
    )
    leaders = local_labels.select("node", F.array_min("labels").alias("leader"))
    cross_partition_edges = local_labels.select(
        F.array_min("labels").alias("source"), F.explode("labels").alias("target")
    )
    return _resolve_components(leaders, cross_partition_edges, seed=0)


def _resolve_components(leaders: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Resolve each node's component from the node-to-leader mapping ``leaders`` and the edges between leaders."""
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    edges = checkpoint(edges.where("source != target").select(*endpoints).distinct())
    num_edges = edges.count()
    if num_edges == 0:
        return leaders.withColumnRenamed("leader", "component")
    if num_edges <= get_rows_per_task(edges.sparkSession):
        labels = _label_components_per_partition(edges.coalesce(1))
    else:
        labels = checkpoint(
            _resolve_components(*_contract_edges(edges, seed), seed + 1)
        )
    labeled_df = salted_join(
        leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "node", "left"
    )
    return labeled_df.select(
        "node", F.coalesce("component", "leader").alias("component")
    )


def _contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Merge each node into the node with the lowest hash among itself and its neighbors."""
    source, target = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    leaders = checkpoint(
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(source, target).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )
    source_mapped_df = checkpoint(
        salted_join(edges, leaders.toDF("source", "new_source"), ["source"], "target")
    )
    mapped_df = salted_join(
        source_mapped_df, leaders.toDF("target", "new_target"), ["target"], "source"
    )
    return leaders, mapped_df.select(
        F.col("new_source").alias("source"), F.col("new_target").alias("target")
    )


def _label_components_per_partition(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()
    return edges.select("source", "target").mapInPandas(
        _label_nodes, f"node {node_type}, component {node_type}"
    )


def _label_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    endpoints = [batch.to_numpy().ravel() for batch in batches]
    if endpoints:
        codes, nodes = pd.factorize(np.concatenate(endpoints))
        yield pd.DataFrame(
            {
                "node": nodes,
                "component": nodes[
                    union_find(np.arange(len(nodes)), codes[0::2], codes[1::2])
                ],
            }
        )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets in ``roots`` along the given edges in memory, and return the smallest node in each node's set."""
    roots = roots.copy()
    left, right = roots[left], roots[right]
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
