"""Tests for projection forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from hearthcast.llm import neighbours
from hearthcast.llm.neighbours import ForestSettings, find_nearest_neighbours
from hearthcast.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_df(spark, points):
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(points)), "embedding": [*points]})
    )


def find_exact_neighbours(points, query_id, k=10):
    distances = np.linalg.norm(points - points[query_id], axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(distances, kind="stable")
        if vec_id != query_id
    ][:k]


def compute_recall(rows, points, query_ids):
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in find_exact_neighbours(points, query_id)
    }
    assert len(rows) == len(ground_truth)
    for row in rows:
        distance = math.dist(points[row.query_id], points[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    table = (
        spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").toArrow()
    )
    points = np.array(table["embedding"].to_pylist())
    result_df = embedding_neighbours(spark, folder)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(result_df.collect(), points, range(0, len(points), 100)) >= 0.9
    )


def test_recall_holds_out_of_sample_with_few_leaf_visits_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 24)).repeat(100, axis=0) + rng.normal(
        0, 0.2, (8000, 24)
    )
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(sample_size=2048, tuning_queries=60, tile=(1000, 50))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), settings=settings
    )
    assert result.recall >= settings.target_recall
    assert result.visits < 40
    assert (
        compute_recall(result.neighbours.collect(), points, range(0, 8000, 20)) >= 0.9
    )


def test_tree_depth_scales_with_row_count_despite_small_sample(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(820, 24)).repeat(20, axis=0) + rng.normal(
        0, 0.1, (16_400, 24)
    )
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(sample_size=64, tuning_queries=60)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), settings=settings
    )
    assert result.leaves == settings.trees * 512
    assert result.visits < 40
    assert (
        compute_recall(result.neighbours.collect(), points, range(0, 16_400, 50)) >= 0.9
    )


def test_uses_larger_leaves_instead_of_more_visits_on_unclustered_data(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_LONG_WALK", 100)
    points = np.random.default_rng(3).normal(size=(8200, 32))
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(sample_size=32, tuning_queries=60)
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), settings=settings
    )
    assert settings.trees * 4 < result.leaves < settings.trees * 256
    assert result.visits <= 100
    assert (
        compute_recall(result.neighbours.collect(), points, range(0, 8200, 50)) >= 0.9
    )


def test_falls_back_to_brute_force_when_leaves_have_too_few_candidates(spark):
    points = np.random.default_rng(4).normal(size=(600, 16))
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(trees=1, leaf_rows=2, target_recall=0.001, tile=(100, 2))
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id < 5"), 100, settings
    ).neighbours
    assert sorted(row[:3] for row in result_df.collect()) == [
        (query_id, rank, vec_id)
        for query_id in range(5)
        for rank, vec_id in enumerate(find_exact_neighbours(points, query_id, 100), 1)
    ]


def test_breaks_ties_by_id_and_distinguishes_near_identical_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(900, 4))
    points[:300] = points[0]
    points[300:600] = 1e4 + rng.normal(0, 1e-6, (300, 4))
    vectors = make_vectors_df(spark, points)
    settings = ForestSettings(target_recall=1, tile=(64, 2))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 5"), settings=settings
    )
    assert sorted(row[:3] for row in result.neighbours.collect()) == [
        (query_id, rank, vec_id)
        for query_id in range(5, 900, 100)
        for rank, vec_id in enumerate(find_exact_neighbours(points, query_id), 1)
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [3.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    vectors = vectors.selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS score", "4 AS rank"
    )
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    ).neighbours
    assert sorted(result_df.collect()) == [(0, 1, 2, 2.0), (0, 2, 1, 5.0)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
    for vectors, queries in (
        (single_row_df, single_row_df),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
    ):
        result_df = find_nearest_neighbours(vectors, queries).neighbours
        assert (result_df.columns, result_df.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )
