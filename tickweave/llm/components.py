"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickweave.llm.frames import materialise

EDGE_SCHEMA = "node long, parent long"
MAX_BUFFERED_EDGES = 1 << 19


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of a two-column integer edge list, with its smallest reachable node as `component`.

    Each iteration contracts the edges within each task to stars, then redirects each edge to its
    parent's smallest neighbour. The number of iterations is logarithmic in the longest path. The centre of
    a large star is a hot key, but only goes through partial aggregates and a join that AQE can split.
    """
    edges = edges_df.toDF("node", "parent").mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        edges = materialise(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        by_node = edges.union(edges.select("parent", "parent")).groupBy("node")
        labels = materialise(
            by_node.agg(
                F.min("parent").alias("component"), F.max("parent").alias("rival")
            )
        )
        if labels.filter("component != rival").isEmpty():
            return labels.drop("rival")
        relabelled = edges.join(
            labels.select(col("node").alias("parent"), "component"), "parent"
        )
        edges = relabelled.select("node", col("component").alias("parent"))


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with an edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffered.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        if sum(edges.shape[1] for edges in buffered) >= MAX_BUFFERED_EDGES:
            yield pa.record_batch(
                list(compute_star_edges(*np.hstack(buffered))), names=["node", "parent"]
            )
            # Carry over the last edge so that a node's edges are merged even if they span a flush.
            buffered = [buffered[-1][:, -1:]]
    yield pa.record_batch(
        list(compute_star_edges(*np.hstack(buffered))), names=["node", "parent"]
    )
