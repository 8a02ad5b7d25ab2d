"""Distributed connected components.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
until every component is a star centered on its smallest node. The edge count never grows. The small-star step contracts
all edges a task has buffered, rather than those of a single node, which eliminates most iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.operators.joins import join_skewed
from demandgrid.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` to its component's smallest node as ``root``, omitting roots. Edges need ``root < node``."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        nodes = roots = np.zeros(0, np.int64)
        for batch in batches:
            nodes = np.append(nodes, batch["node"])
            roots = np.append(roots, batch["root"])
            if len(nodes) > 2 * links_per_task:
                nodes, roots = contract_to_stars(nodes, roots)
                yield pa.record_batch({"node": nodes[:-1], "root": roots[:-1]})
                # Carry over the last node, since the next batch may contain more of its edges.
                nodes, roots = nodes[-1:], roots[-1:]
        yield pa.record_batch(
            list(contract_to_stars(nodes, roots)), names=["node", "root"]
        )

    while True:
        edges = materialize(edges)
        endpoints = edges.unionByName(
            edges.select(F.col("root").alias("node")), allowMissingColumns=True
        )
        degrees = endpoints.groupBy("node").agg(
            F.min("root").alias("lower"), F.count("*").alias("degree")
        )
        unconverged = materialize(
            degrees.filter(F.col("lower").isNotNull() & (F.col("degree") > 1))
        )
        if unconverged.isEmpty():
            return edges
        joined = join_skewed(
            edges,
            unconverged.select(F.col("node").alias("root"), "lower"),
            ["root"],
            "left",
        )
        edges = (
            joined.select("node", F.coalesce("lower", "root").alias("root"))
            .repartition(math.ceil(edges.count() / links_per_task), "node")
            .sortWithinPartitions("node")
            .mapInArrow(contract_partition, EDGE_SCHEMA)
        )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component, sorted by node."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_leaf = parents != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parents[is_leaf]]
