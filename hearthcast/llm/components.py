"""Connected components of an edge list with 64-bit node ids."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.sources.scratch import ScratchSpace, checkpoint

_BATCHES_PER_CHUNK = 50


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps an index to its set's minimum."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the `(node, root)` edges to the smallest node in its component.

    The smallest node itself has no output row. Each task first contracts its local edges.
    Large-star and small-star steps (Kiveris et al., 2014) then alternate until the graph is a star
    forest, which takes a number of steps logarithmic in the longest path. A node's neighbours are
    only aggregated and joined, never collected, so a single node can have most of the edges.
    """
    edges = edges.select("node", "root").filter("node != root").distinct()
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.mapInArrow(_contract_edges, "node long, root long"))
        while not _is_star_forest(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return checkpoint(edges)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *np.split(indices, 2))
        is_child = nodes != nodes[roots]
        yield pa.record_batch({"node": nodes[is_child], "root": nodes[roots][is_child]})


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours.hint("rebalance"), "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    # Adaptive execution splits a skewed key only if both sides of the join come from a shuffle.
    min_neighbours = _get_min_neighbours(edges).hint("rebalance")
    return (
        edges.join(min_neighbours, "node")
        .select(source.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    flagged = endpoints.groupBy("end").agg(
        ((F.min("side") == 0) & (F.count("*") > 1)).alias("tangled")
    )
    return flagged.filter("tangled").isEmpty()
