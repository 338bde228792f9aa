"""Distributed connected components for graphs that need not fit in a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from rotorlens.llm.kernels import (
    join_aggregate,
    columns_to_numpy,
    checkpoint_and_cleanup,
)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the smallest node reachable through that partition's edges."""
    if not (edge_batches := list(batches)):
        return
    nodes, endpoints = np.unique(
        np.stack(columns_to_numpy(pa.Table.from_batches(edge_batches), "node", "root")),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return join_aggregate(
        edges,
        edges.groupBy("node").agg(F.min(least("node", "root")).alias("least")),
        ["node"],
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run a large-star step followed by a small-star step (Kiveris et al. 2014)."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    large_star = (
        _with_min_neighbour(symmetric_edges)
        .where("root >= node")
        .selectExpr("root AS node", "least AS root")
    )
    return (
        _with_min_neighbour(large_star)
        .selectExpr("explode(array(node, root)) AS node", "least AS root")
        .distinct()
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` of a two-column edge list, with the smallest node in its component as `root`.

    Edges are partitioned evenly, regardless of node degree, and contracted within each partition. Large-star
    and small-star steps then shorten cross-partition paths until all partitions agree on every root.
    """
    edges = edges.toDF("node", "root")
    while True:
        checkpoint = checkpoint_and_cleanup(edges)
        n_tasks = max(1, math.ceil(checkpoint.n_rows / edges_per_task))
        stars = checkpoint_and_cleanup(
            checkpoint.table.repartition(n_tasks).mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        ).table
        if n_tasks == 1:
            return stars
        if (
            not stars.groupBy("node")
            .agg(expr("min(root) < max(root) AS disputed"))
            .where("disputed")
            .count()
        ):
            return stars.distinct()
        edges = _run_star_contraction(stars)
