"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells.

Each vector is a resident of its home cell, the one with the nearest centroid. If two matching
vectors have different home cells, the boundary between those cells lies between them, so one of the
two is within half the match distance of it. Each vector therefore also probes every cell whose
boundary is that close, which guarantees that no match is missed.

An oversized cell is split into subcells by a second k-means, fitted in a task. Its residents probe
the subcells by the same rule. Vectors from other cells cannot be probed in return, so they probe
every subcell whose boundary is within the full match distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from hearthcast.llm.batches import to_list_array
from hearthcast.llm.components import connected_components, union_pairs
from hearthcast.llm.frames import quoted_col
from hearthcast.llm.tiles import compare_within_cells
from hearthcast.llm.vectors import (
    to_matrix,
    is_valid_vector,
    sample_rows,
    seeded_uniform,
    normalize_rows,
)
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table

_DIGEST_TYPE = pa.struct({"high": pa.int64(), "low": pa.int32()})
_LINK_SCHEMA = pa.schema(
    {
        "digest": _DIGEST_TYPE,
        "n_links": pa.int64(),
        "node": pa.int64(),
        "root": pa.int64(),
    }
)
_CELL_ASSIGNMENT_TYPE = pa.struct({"home": pa.int64(), "near": pa.list_(pa.int64())})
_CHUNK_ROWS = 256
_MIN_SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class CellSettings:
    """Settings for partitioning vectors into cells. They do not affect the result.

    There is one centroid per `cell_rows` vectors of the most frequent label, and at most one per
    eight vectors of the training sample, which is limited by `sample_size`. A cell with more than
    `split_rows` residents is partitioned again in the same way, using its own sample. A task
    compares `tile_rows` x `tile_rows` vectors at a time.
    """

    cell_rows: int = 512
    sample_size: int = 16_384
    iterations: int = 10
    tile_rows: int = 4096
    seed: int = 0
    split_rows: int = 8192


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    settings: CellSettings = CellSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Link same-label vectors with cosine similarity >= `threshold` and keep one per component.

    For each row, returns its id, `n_links` (the number of directly linked rows), `component_id`
    (the smallest id in its connected component) and `kept` (whether that id is its own). With
    `label_col=None`, all vectors are compared.

    A row is never linked if its id or label is null, or if its vector is null, empty, zero or has
    non-finite values. Shorter vectors are zero-padded. Duplicate rows link to each other and get
    identical results; different vectors with the same id may share a component. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie within (0, 1]")
    rows = embeddings.select(
        quoted_col(id_col).cast("long").alias("id"),
        (quoted_col(label_col) if label_col else F.lit(0)).alias("label"),
        quoted_col(vector_col).alias("vector"),
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector(F.col("vector"))
    )
    digest = F.struct(
        F.xxhash64("label", "vector").alias("high"),
        F.hash("label", "vector").alias("low"),
    )
    deduplicated = checkpoint(
        rows.where(is_valid)
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumn("digest", digest)
    )

    links = _link_within_cells(deduplicated, threshold, settings)
    exact_duplicates = deduplicated.where("copies > 1").selectExpr(
        "digest", "copies - 1 n_links", "id node"
    )
    components = (
        links.drop("root")
        .unionByName(exact_duplicates)
        .groupBy("digest", "node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(links), "node", "left")
    )
    component_id = F.coalesce("root", "node", "id")
    return (
        rows.select("id", F.when(is_valid, digest).alias("digest"))
        .join(prepare_lookup_table(components), "digest", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def spherical_kmeans(
    unit_vectors: np.ndarray, cells: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit up to `cells` unit-length centroids using Lloyd's algorithm with cosine similarity."""
    centroids = unit_vectors[
        np.random.default_rng(seed).permutation(len(unit_vectors))[:cells]
    ]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        for chunk in _chunk_slices(len(unit_vectors)):
            np.add.at(
                sums,
                (unit_vectors[chunk] @ centroids.T).argmax(axis=1),
                unit_vectors[chunk],
            )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])
    return np.unique(centroids, axis=0)


def _link_within_cells(
    deduplicated: DataFrame, threshold: float, settings: CellSettings
) -> DataFrame:
    """Return a `_LINK_SCHEMA` row for each vector and each tile in which it has links."""
    spark = deduplicated.sparkSession
    n_rows, max_label_rows, width = (
        deduplicated.groupBy("label")
        .agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"))
        .agg(F.sum("n"), F.max("n"), F.max("width"))
        .first()
    )
    if not n_rows:
        return spark.createDataFrame(_LINK_SCHEMA.empty_table())

    sample = sample_rows(deduplicated, n_rows, settings.sample_size, settings.seed)
    centroids = _fit_centroids(
        to_matrix(sample["vector"], width), max_label_rows, threshold, settings
    )
    assignments = _assign_cells(
        spark.sparkContext.broadcast(centroids), _cosine_to_distance(threshold) / 2
    )
    assigned = checkpoint(deduplicated.withColumn("cells", assignments))

    is_home_cell = F.col("centroid") == F.col("cells.home")
    cell_members = assigned.withColumn("centroid", F.explode("cells.near")).select(
        "id",
        "vector",
        "copies",
        "digest",
        "cells.home",
        F.when(is_home_cell, F.col("cells.near")).alias("near"),
        F.struct("label", "centroid", F.lit(0).cast("long").alias("part")).alias(
            "cell"
        ),
        is_home_cell.alias("is_stored"),
        F.lit(True).alias("is_probe"),
    )
    cell_members = _split_skewed_cells(
        cell_members, len(centroids), threshold, width, settings
    )
    compare = partial(_link_tile, threshold=threshold, width=width)
    tile_shape = settings.tile_rows, settings.tile_rows
    return checkpoint(
        compare_within_cells(cell_members, compare, _LINK_SCHEMA, tile_shape)
    )


def _split_skewed_cells(
    rows: DataFrame, n_cells: int, threshold: float, width: int, settings: CellSettings
) -> DataFrame:
    """Explode each row of an oversized cell into one row per subcell that it probes.

    In a resident's `home` and `near`, subcell ids are offset by `n_cells`. The two columns can
    therefore still detect a pair that is compared twice, whether in two subcells or in two cells.
    """
    is_resident = F.col("is_stored")
    skewed_cells = prepare_lookup_table(
        rows.groupBy("cell")
        .agg(
            F.count_if(is_resident).alias("n_residents"),
            F.min(F.when(is_resident, F.col("id"))).alias("least_id"),
            F.ceil(F.count("*") / settings.sample_size).alias("n_slices"),
        )
        .where(F.col("n_residents") > settings.split_rows)
    )
    if skewed_cells.isEmpty():
        return rows
    assigned = checkpoint(
        _assign_subcells(rows.join(skewed_cells, "cell"), threshold, width, settings)
    )
    is_home_subcell = is_resident & (F.col("part") == F.col("parts.home"))
    near_subcells = F.transform("parts.near", lambda subcell: subcell + n_cells)
    subcell_members = assigned.withColumn("part", F.explode("parts.near")).withColumns(
        {
            "cell": F.col("cell").withField("part", F.col("part")),
            "home": F.when(is_resident, F.col("parts.home") + n_cells).otherwise(
                F.col("home")
            ),
            "near": F.when(is_home_subcell, F.concat("near", near_subcells)),
            "is_stored": is_home_subcell,
        }
    )
    return subcell_members.select(*rows.columns).unionByName(
        rows.join(skewed_cells, "cell", "left_anti")
    )


def _assign_subcells(
    rows: DataFrame, threshold: float, width: int, settings: CellSettings
) -> DataFrame:
    """Add a `parts` column with each row's subcell assignments.

    A cell's centroids are fitted on about `sample_size` of its residents, and always at least one.
    They are then replicated to each slice of its rows, so no process holds a whole cell or all
    centroids.
    """
    distance = _cosine_to_distance(threshold)

    def fit_cell(sample: pa.Table) -> pa.Table:
        vectors = to_matrix(sample.sort_by("draw")["vector"], width)
        centroids = _fit_centroids(
            vectors, sample["n_residents"][0].as_py(), threshold, settings
        )
        cell = sample.select(["cell", "n_slices"]).slice(0, 1)
        return cell.append_column("centroids", pa.array([centroids.tobytes()]))

    def assign_slice(batch: pa.Table, cell: pa.Table) -> pa.Table:
        centroids = np.frombuffer(cell["centroids"][0].as_py()).reshape(-1, width)
        radii = np.where(batch["is_stored"].to_numpy(), distance / 2, distance)
        return batch.append_column(
            "parts", _compute_cell_assignments(batch["vector"], centroids, radii)
        )

    is_sampled = F.col("draw") * F.col("n_residents") < settings.sample_size
    cell_centroids = checkpoint(
        rows.withColumn("draw", seeded_uniform(settings.seed))
        .where(F.col("is_stored") & (is_sampled | (F.col("id") == F.col("least_id"))))
        .select("cell", "n_slices", "n_residents", "draw", "vector")
        .groupBy("cell")
        .applyInArrow(
            fit_cell, rows.select("cell", "n_slices").schema.add("centroids", "binary")
        )
    )
    replicated = cell_centroids.withColumn(
        "slice", F.expr("explode(sequence(0L, n_slices - 1))")
    )
    sliced = rows.withColumn("slice", F.pmod("digest.high", "n_slices"))
    schema = StructType([*sliced.schema]).add(
        "parts", from_arrow_type(_CELL_ASSIGNMENT_TYPE)
    )
    key = ["cell", "slice"]
    return (
        sliced.groupBy(*key)
        .cogroup(replicated.groupBy(*key))
        .applyInArrow(assign_slice, schema)
    )


def _fit_centroids(
    sample: np.ndarray, n_rows: int, threshold: float, settings: CellSettings
) -> np.ndarray:
    """Fit centroids for a dataset of `n_rows` vectors from a sample of it.

    Centroids similar enough to link are deduplicated. A boundary through a cluster of near
    duplicates would be within the probe radius of them all, and only make them probe both sides.
    """
    n_cells = min(
        math.ceil(n_rows / settings.cell_rows), len(sample) // _MIN_SAMPLES_PER_CELL
    )
    centroids = spherical_kmeans(
        normalize_rows(sample), max(n_cells, 4), settings.iterations, settings.seed
    )
    selected_indices = []
    for i, cosines in enumerate(centroids @ centroids.T):
        if (cosines[selected_indices] < threshold).all():
            selected_indices.append(i)
    return centroids[selected_indices]


def _cosine_to_distance(threshold: float) -> float:
    return math.sqrt(2 - 2 * threshold)


def _assign_cells(shared: Broadcast, radius: float) -> Column:
    @F.arrow_udf(from_arrow_type(_CELL_ASSIGNMENT_TYPE))
    def assign_batch(vectors: pa.Array) -> pa.Array:
        return _compute_cell_assignments(
            vectors, shared.value, np.full(len(vectors), radius)
        )

    return assign_batch("vector")


def _compute_cell_assignments(
    vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray, radii: np.ndarray
) -> pa.Array:
    """Return each vector's `home` cell and the `near` cells whose boundary is within its radius."""
    unit_vectors = normalize_rows(to_matrix(vectors, centroids.shape[1]))
    assignments = []
    for chunk in _chunk_slices(len(unit_vectors)):
        cosines = unit_vectors[chunk] @ centroids.T
        home = cosines.argmax(axis=1)
        spacing = np.sqrt(np.maximum(2 - 2 * centroids[home] @ centroids.T, 0))
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= radii[chunk, None] * spacing + 1e-7
        )
        near = to_list_array(np.nonzero(is_near)[1], is_near.sum(axis=1))
        assignments.append(
            pa.StructArray.from_arrays([home, near], fields=list(_CELL_ASSIGNMENT_TYPE))
        )
    return pa.chunked_array(assignments, _CELL_ASSIGNMENT_TYPE).combine_chunks()


def _link_tile(
    residents: pa.Table, probes: pa.Table, threshold: float, width: int
) -> list:
    """Count one tile's links and reduce them to components, computing similarities in chunks."""
    rows = pa.concat_tables([residents, probes])
    unit_vectors = normalize_rows(to_matrix(rows["vector"], width))
    ids = rows["id"].to_numpy()
    copies = rows["copies"].to_numpy()
    digests = rows["digest"].combine_chunks()
    ranks = pc.rank(digests.field("high"), tiebreaker="dense").to_numpy()
    home = rows["home"].to_numpy()
    near = residents["near"].combine_chunks()
    probed_cells = near.flatten().to_numpy()
    probe_mask = np.zeros(
        (len(residents), max(probed_cells.max(), home.max()) + 1), bool
    )
    probe_mask[pc.list_parent_indices(near).to_numpy(), probed_cells] = True

    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for chunk in _chunk_slices(len(residents)):
        left, right = np.nonzero(
            unit_vectors[chunk] @ unit_vectors[len(residents) :].T >= threshold
        )
        left = left + chunk.start
        right = right + len(residents)
        # A pair is compared twice if each vector probes the other's home cell; count it only once.
        is_canonical = np.where(
            probe_mask[left, home[right]], ranks[left] < ranks[right], True
        )
        left = left[is_canonical]
        right = right[is_canonical]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_pairs(roots, left, right)
    linked = np.flatnonzero(n_links)
    return [digests.take(linked), n_links[linked], ids[linked], ids[roots[linked]]]


def _chunk_slices(n_rows: int) -> list[slice]:
    return [
        slice(i, min(i + _CHUNK_ROWS, n_rows)) for i in range(0, n_rows, _CHUNK_ROWS)
    ]
