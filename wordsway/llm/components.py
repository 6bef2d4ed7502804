"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordsway.llm.arrays import coalesce_batches, align_batches_to_groups
from wordsway.llm.staging import SaveFn

_BLOCK_EDGES = 1_000_000


def find_local_roots(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each vertex in ``range(num_vertices)`` to the smallest vertex in its component."""
    roots = np.arange(num_vertices)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs, preserving connectivity without increasing edge count."""
    aligned_batches = (
        batch for batch, _ in align_batches_to_groups(batches, ["child"])
    )
    for edges in coalesce_batches(aligned_batches, _BLOCK_EDGES, 16 * _BLOCK_EDGES):
        endpoints = np.concatenate(
            [edges["child"].to_numpy(), edges["parent"].to_numpy()]
        )
        vertices, local_ids = np.unique(endpoints, return_inverse=True)
        roots = vertices[find_local_roots(len(vertices), *np.split(local_ids, 2))]
        is_child = roots != vertices
        yield pa.record_batch({"child": vertices[is_child], "parent": roots[is_child]})


def connected_components(edges: DataFrame, save: SaveFn) -> DataFrame:
    """Label each ``vertex`` in ``edges`` with its ``component``, the smallest connected vertex.

    Each edge points from ``child`` to a smaller ``parent``. Every iteration contracts edges within
    each partition, then points each child at its grandparent (pointer jumping), until only disjoint
    stars remain. Edges are partitioned by child so that high-degree roots don't cause data skew.
    """
    while True:
        partitioned_edges = edges.select("child", "parent").repartition("child")
        partitioned_edges = partitioned_edges.sortWithinPartitions("child")
        edges = save(
            partitioned_edges.mapInArrow(_contract_edges, "child long, parent long")
        )
        endpoints = edges.select(
            F.expr("stack(2, child, parent, parent, NULL) AS (vertex, above)")
        )
        min_parent = F.min("above")
        has_children = F.bool_or(F.isnull("above"))
        is_active = min_parent.isNotNull() & (
            has_children | (min_parent != F.max("above"))
        )
        vertices = save(
            endpoints.groupBy("vertex").agg(
                min_parent.alias("above"), is_active.alias("open")
            )
        )
        active_vertices = vertices.filter("open")
        if active_vertices.isEmpty():
            return vertices.select(
                "vertex", F.coalesce("above", "vertex").alias("component")
            )
        edges = edges.join(active_vertices, F.col("parent") == F.col("vertex"), "left")
        edges = edges.withColumn("parent", F.coalesce("above", "parent"))
