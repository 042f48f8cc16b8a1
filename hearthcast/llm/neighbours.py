"""Approximate nearest neighbour search with a forest of random-projection trees.

The trees are fitted on a sample and broadcast. Each vector is assigned to one leaf per tree, and
each query traverses all trees using a single priority queue. Spark co-locates each leaf's vectors
with the queries that probe it, and the candidates are reranked by exact distance.

A large table may need more leaves than can be fitted from the sample. Below the fitted levels, all
nodes in a level share one random direction, so tree depth scales with the table while the broadcast
size barely grows.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthcast.llm.batches import to_list_array
from hearthcast.llm.frames import quoted_col
from hearthcast.llm.tiles import compare_in_tiles
from hearthcast.llm.vectors import (
    to_matrix,
    is_valid_vector,
    sample_rows,
    normalize_rows,
)
from hearthcast.sources.scratch import checkpoint

_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MIN_SAMPLES_PER_BRANCH = 8
# If the target recall needs more leaf probes than this, fewer and larger leaves are cheaper.
_LONG_WALK = 2048
_TRAVERSAL_BATCH_SIZE = 64


@dataclass(frozen=True)
class ForestSettings:
    """Index and search parameters for the forest.

    `sample_size` caps the number of vectors used to fit the trees, and hence the broadcast size.
    Each leaf holds about `leaf_rows` vectors, or more if the data has too little structure for
    small leaves to be efficient. `tuning_queries` caps the number of queries whose exact neighbours
    are computed to determine how many leaves must be probed to reach `target_recall`. `tile` is the
    number of vectors and the number of queries that a task compares at once.
    """

    trees: int = 8
    leaf_rows: int = 32
    sample_size: int = 32_768
    target_recall: float = 0.96
    tuning_queries: int = 200
    tile: tuple[int, int] = (16_384, 512)
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.trees,
            self.leaf_rows,
            self.sample_size,
            self.tuning_queries,
            *self.tile,
        )
        if min(counts) < 1 or not 0 < self.target_recall <= 1:
            raise ValueError(
                "Sizes must be positive, and the target recall within (0, 1]"
            )


class SearchResult(NamedTuple):
    """Neighbours, leaves probed per query (`visits`), total `leaves`, and tuning-set recall."""

    neighbours: DataFrame
    visits: int
    leaves: int
    recall: float


class _Forest(NamedTuple):
    """Complete binary trees in heap layout: node 1 is the root, `n` has children `2n` and `2n + 1`.

    Fitted levels store a direction and threshold per (tree, node); the subtrees below them are
    called branches. Lower levels store a direction per (tree, level) and a threshold per
    (tree, branch, level).
    """

    directions: np.ndarray
    thresholds: np.ndarray
    lower_directions: np.ndarray
    lower_thresholds: np.ndarray

    @property
    def lower_levels(self) -> int:
        return self.lower_directions.shape[1]

    @property
    def leaves(self) -> int:
        """Number of leaves per tree."""
        return self.thresholds.shape[1] << self.lower_levels

    def pruned(self, levels: int) -> _Forest:
        """Return a forest without the last `levels` lower levels; leaf `n` maps to `n >> levels`."""
        kept_levels = slice(self.lower_levels - levels)
        return self._replace(
            lower_directions=self.lower_directions[:, kept_levels],
            lower_thresholds=self.lower_thresholds[:, :, kept_levels],
        )

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return to_matrix(vectors, self.directions.shape[2])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id in each tree. Leaf ids are unique across the forest."""
        n_trees, n_branches = self.thresholds.shape
        nodes = np.ones((n_trees, len(points)), np.int64)
        for tree, tree_nodes in enumerate(nodes):
            for _ in range(n_branches.bit_length() - 1):
                projections = (points * self.directions[tree, tree_nodes]).sum(axis=1)
                tree_nodes[:] = 2 * tree_nodes + (
                    projections > self.thresholds[tree, tree_nodes]
                )
            projections = points @ self.lower_directions[tree].T
            for go_right in (
                projections > self.lower_thresholds[tree, tree_nodes - n_branches]
            ).T:
                tree_nodes[:] = 2 * tree_nodes + go_right
        return nodes.T + self.leaves * (np.arange(n_trees) - 1)

    def walk(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-first, by total squared distance to the hyperplanes crossed."""
        (n_trees, n_branches), n_leaves = self.thresholds.shape, self.leaves
        projections = self.lower_directions @ point

        def compute_margin(tree: int, node: int) -> float:
            if node < n_branches:
                return (
                    self.directions[tree, node].dot(point) - self.thresholds[tree, node]
                )
            level = node.bit_length() - n_branches.bit_length()
            branch = (node >> level) - n_branches
            return projections[tree, level] - self.lower_thresholds[tree, branch, level]

        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = float(compute_margin(tree, node))
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> SearchResult:
    """Find each query's `k` nearest vectors: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision Euclidean distance, with ties broken by the smaller id.
    Vectors with the same id as the query are excluded. A query with fewer than `k` candidates falls
    back to brute-force search, so it returns fewer than `k` only if the table has no more.

    Rows are skipped if the id is null or the vector is null, empty, zero or has non-finite values.
    Shorter vectors are zero-padded. Duplicate rows count once, and different vectors sharing an id
    count as one, at their minimum distance. Other columns are ignored. The result is empty if there
    are no vectors or no queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    valid_queries = checkpoint(
        _filter_valid_vectors(queries, id_col, vector_col).distinct()
    )
    (n_vectors, vector_width), (n_queries, query_width) = (
        rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        for rows in (valid_vectors, valid_queries)
    )
    if not n_vectors or not n_queries:
        return SearchResult(
            _merge_top_k(spark.createDataFrame(_CANDIDATE_SCHEMA.empty_table()), k),
            0,
            0,
            1.0,
        )

    sample = sample_rows(valid_vectors, n_vectors, settings.sample_size, settings.seed)
    forest = _fit_forest(
        to_matrix(sample["vector"], max(vector_width, query_width)), n_vectors, settings
    )
    forest_broadcast = spark.sparkContext.broadcast(tuple(forest))
    index = checkpoint(
        _limit_duplicate_vectors(valid_vectors, k).withColumn(
            "leaves", _assign_leaves(forest_broadcast)
        )
    )

    tuning_set = sample_rows(
        valid_queries, n_queries, settings.tuning_queries, settings.seed
    )
    ground_truth = _find_ground_truth_leaves(
        index, tuning_set, forest.matrix(tuning_set["vector"]), k
    )
    pruned_levels, n_probes, recall = _tune_search(
        forest, tuning_set, ground_truth, settings.target_recall
    )
    n_leaves = forest.leaves >> pruned_levels
    width = forest.directions.shape[2]
    index = index.withColumn(
        "leaves", F.transform("leaves", lambda leaf: F.shiftright(leaf, pruned_levels))
    )

    # Group adjacent leaves into cells of about half a tile, so a query is shuffled once per cell.
    leaves_per_cell = min(
        max(1, settings.tile[0] * n_leaves // (2 * n_vectors)), n_leaves
    )
    cells = _select_probe_leaves(
        forest_broadcast, pruned_levels, n_probes, leaves_per_cell
    )
    routed_queries = checkpoint(valid_queries.withColumn("cells", cells))
    approx_neighbours = checkpoint(
        _merge_top_k(
            _rerank(index, routed_queries, leaves_per_cell, width, k, settings.tile), k
        )
    )
    neighbours = _backfill_with_exact_search(
        approx_neighbours, index, valid_queries, width, k, settings.tile
    )
    return SearchResult(neighbours, n_probes, n_leaves * settings.trees, recall)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )
    return vectors.where(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest distinct ids per vector.

    Identical vectors tie on distance, so larger ids can never appear in a result.
    """
    vector_window = Window.partitionBy("vector").orderBy("id")
    return (
        vectors.withColumn("place", F.dense_rank().over(vector_window))
        .where(F.col("place") <= k + 1)
        .withColumn("before", F.lag("id").over(vector_window))
        .where("id IS DISTINCT FROM before")
        .select("id", "vector")
    )


def _fit_forest(sample: np.ndarray, n_rows: int, settings: ForestSettings) -> _Forest:
    """Fit the trees, splitting each node at the median along a line through two random points.

    Below the depth the sample supports, all hyperplanes pass through the mean of their branch.
    """
    sample = np.unique(sample, axis=0)
    depth = int(math.log2(max(n_rows / settings.leaf_rows, 2)))
    fitted_depth = min(
        depth, int(math.log2(max(len(sample) / _MIN_SAMPLES_PER_BRANCH, 2)))
    )
    n_trees = settings.trees
    n_branches = 1 << fitted_depth
    width = sample.shape[1]
    rng = np.random.default_rng(settings.seed)

    def sample_directions(count: int) -> np.ndarray:
        return normalize_rows(rng.normal(size=(n_trees * count, width))).reshape(
            n_trees, count, width
        )

    forest = _Forest(
        sample_directions(n_branches),
        np.zeros((n_trees, n_branches)),
        sample_directions(depth - fitted_depth),
        np.zeros((n_trees, n_branches, depth - fitted_depth)),
    )
    for tree in range(n_trees):
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if not len(points):
                continue
            if node >= n_branches:
                threshold = forest.lower_directions[tree] @ points.mean(axis=0)
                forest.lower_thresholds[tree, node - n_branches] = threshold
                continue
            direction = np.diff(points[rng.integers(len(points), size=2)], axis=0)
            if direction.any():
                forest.directions[tree, node] = normalize_rows(direction)[0]
            projections = (points * forest.directions[tree, node]).sum(axis=1)
            forest.thresholds[tree, node] = threshold = np.median(projections)
            stack += [
                (2 * node, points[projections <= threshold]),
                (2 * node + 1, points[projections > threshold]),
            ]
    return forest


def _assign_leaves(shared: Broadcast) -> Column:
    @F.arrow_udf("array<long>")
    def assign_leaves_udf(vectors: pa.Array) -> pa.Array:
        forest = _Forest(*shared.value)
        leaves = forest.leaves_of(forest.matrix(vectors))
        return to_list_array(leaves.ravel(), np.full(*leaves.shape))

    return assign_leaves_udf("vector")


def _select_probe_leaves(
    shared: Broadcast, pruned_levels: int, n_probes: int, leaves_per_cell: int
) -> Column:
    """Select the leaves that each query probes, grouped into one list per cell."""

    def group_by_cell(traversal: Iterator[int]) -> list[list[int]]:
        leaves = sorted(itertools.islice(traversal, n_probes))
        cells = itertools.groupby(leaves, lambda leaf: leaf // leaves_per_cell)
        return [list(cell) for _, cell in cells]

    @F.arrow_udf("array<array<long>>")
    def select_leaves_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forest = _Forest(*shared.value).pruned(pruned_levels)
        for vectors in batches:
            for points in itertools.batched(
                forest.matrix(vectors), _TRAVERSAL_BATCH_SIZE
            ):
                probe_leaves = [group_by_cell(forest.walk(point)) for point in points]
                yield pa.array(probe_leaves, pa.list_(pa.list_(pa.int64())))

    return select_leaves_udf("vector")


def _find_ground_truth_leaves(
    index: DataFrame, tuning_set: pa.Table, query_vectors: np.ndarray, k: int
) -> list:
    """Return `(query_id, leaves)` for each exact neighbour of a tuning query, in one full scan."""
    query_ids = tuning_set["id"].to_numpy()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], query_vectors.shape[1])
            approx_sq_distances = _approx_squared_distances(query_vectors, vectors)
            top_k = _exact_top_k(
                approx_sq_distances,
                query_ids,
                query_vectors,
                batch["id"].to_numpy(),
                vectors,
                k,
            )
            yield pa.record_batch(top_k, schema=_CANDIDATE_SCHEMA)

    exact_neighbours = _merge_top_k(
        index.select("id", "vector").mapInArrow(
            scan_partition, from_arrow_schema(_CANDIDATE_SCHEMA)
        ),
        k,
    )
    neighbour_leaves = index.join(
        F.broadcast(exact_neighbours), F.col("id") == F.col("vec_id")
    )
    return (
        neighbour_leaves.groupBy("query_id", "id")
        .agg(F.min("leaves"))
        .drop("id")
        .collect()
    )


def _tune_search(
    forest: _Forest, tuning_set: pa.Table, ground_truth: list, target: float
) -> tuple[int, int, float]:
    """Return the number of lower levels to prune, the probes per query, and the resulting recall.

    Levels are pruned two at a time until the target recall is met within `_LONG_WALK` probes. Once
    only the fitted levels remain, the probe count is uncapped.
    """
    for pruned_levels in [*range(0, forest.lower_levels, 2), forest.lower_levels]:
        neighbour_keys = [
            [(query_id, leaf >> pruned_levels) for leaf in leaves]
            for query_id, leaves in ground_truth
        ]
        recalls = _recall_by_visit(
            forest.pruned(pruned_levels), tuning_set, neighbour_keys
        )
        max_probes = _LONG_WALK if pruned_levels < forest.lower_levels else None
        for n_probes, recall in enumerate(itertools.islice(recalls, max_probes), 1):
            if recall >= target and n_probes >= len(forest.thresholds):
                return pruned_levels, n_probes, recall
    raise AssertionError("A walk through all leaves reaches every neighbour")


def _recall_by_visit(
    forest: _Forest, tuning_set: pa.Table, neighbour_keys: list
) -> Iterator[float]:
    """Yield cumulative recall after each probe, given each neighbour's `(query_id, leaf)` keys."""
    neighbours_by_key: dict[tuple[int, int], list[int]] = {}
    for neighbour, keys in enumerate(neighbour_keys):
        for key in keys:
            neighbours_by_key.setdefault(key, []).append(neighbour)
    query_ids = tuning_set["id"].to_pylist()
    retrieved: set[int] = set()
    for leaves in zip(*map(forest.walk, forest.matrix(tuning_set["vector"]))):
        for key in zip(query_ids, leaves):
            retrieved.update(neighbours_by_key.get(key, ()))
        yield len(retrieved) / len(neighbour_keys) if neighbour_keys else 1.0


def _backfill_with_exact_search(
    neighbours: DataFrame,
    index: DataFrame,
    queries: DataFrame,
    width: int,
    k: int,
    tile: tuple[int, int],
) -> DataFrame:
    """Brute-force queries with fewer than `k` results by placing all vectors in a single leaf."""
    complete_ids = neighbours.where(F.col("rank") == k).select(
        F.col("query_id").alias("id")
    )
    incomplete_queries = queries.join(complete_ids, "id", "left_anti")
    if incomplete_queries.isEmpty():
        return neighbours
    single_leaf = F.array(F.lit(0).cast("long"))
    index = index.withColumn("leaves", single_leaf)
    incomplete_queries = incomplete_queries.withColumn("cells", F.array(single_leaf))
    return _merge_top_k(
        neighbours.drop("rank").unionByName(
            _rerank(index, incomplete_queries, 1, width, k, tile)
        ),
        k,
    )


def _rerank(
    index: DataFrame,
    routed_queries: DataFrame,
    leaves_per_cell: int,
    width: int,
    k: int,
    tile: tuple[int, int],
) -> DataFrame:
    """Return the `k` nearest vectors in the probed leaves, per query and tile."""
    entries = index.select("id", "vector", F.explode("leaves").alias("leaf"))
    entries = entries.withColumn("cell", F.expr(f"leaf DIV {leaves_per_cell}"))
    probes = routed_queries.select("id", "vector", F.explode("cells").alias("leaves"))
    probes = probes.withColumn("cell", F.expr(f"leaves[0] DIV {leaves_per_cell}"))

    def rank_tile(entries: pa.Table, probes: pa.Table) -> list:
        entries = entries.sort_by("leaf")
        vectors = to_matrix(entries["vector"], width)
        query_vectors = to_matrix(probes["vector"], width)
        leaf_lists = probes["leaves"].combine_chunks()
        query_indices = pc.list_parent_indices(leaf_lists).to_numpy()
        probed_leaves = leaf_lists.flatten().to_numpy()
        approx_sq_distances = np.full((len(query_vectors), len(vectors)), np.inf)
        leaf_ranges = np.unique(
            entries["leaf"].to_numpy(), return_index=True, return_counts=True
        )
        for leaf, start, size in zip(*leaf_ranges):
            query_rows = query_indices[probed_leaves == leaf]
            leaf_slice = slice(start, start + size)
            approx_sq_distances[query_rows, leaf_slice] = _approx_squared_distances(
                query_vectors[query_rows], vectors[leaf_slice]
            )
        return _exact_top_k(
            approx_sq_distances,
            probes["id"].to_numpy(),
            query_vectors,
            entries["id"].to_numpy(),
            vectors,
            k,
        )

    return compare_in_tiles(entries, probes, rank_tile, _CANDIDATE_SCHEMA, tile)


def _approx_squared_distances(
    query_vectors: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute squared distances with one matrix product. Loses precision for nearby vectors."""
    return (
        (query_vectors**2).sum(axis=1)[:, None]
        + (vectors**2).sum(axis=1)
        - 2 * query_vectors @ vectors.T
    )


def _exact_top_k(
    approx_sq_distances: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return each query's `k` nearest vectors.

    Exact distances are computed for all candidates that could be in the top `k` given rounding.
    """
    results = []
    for query_id, query_vector, sq_distances in zip(
        query_ids, query_vectors, approx_sq_distances
    ):
        candidates = np.flatnonzero((sq_distances < np.inf) & (ids != query_id))
        if len(candidates) > k:
            cutoff = np.partition(sq_distances[candidates], k - 1)[k - 1]
            candidates = candidates[
                sq_distances[candidates]
                <= cutoff + 1e-11 * (abs(cutoff) + query_vector @ query_vector)
            ]
        distances = np.sqrt(((vectors[candidates] - query_vector) ** 2).sum(axis=1))
        top_k = np.lexsort((ids[candidates], distances))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return [np.concatenate(values) for values in zip(*results)]


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
    )
