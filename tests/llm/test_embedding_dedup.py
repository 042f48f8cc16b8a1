"""Tests for embedding near-duplicate detection against a brute-force reference."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthcast.llm import embedding_dedup
from hearthcast.llm.embedding_dedup import (
    CellSettings,
    find_embedding_duplicates,
    spherical_kmeans,
)
from hearthcast.llm.queries import EMBEDDING_DUPLICATES_SQL, embedding_duplicates
from tests.comparison import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def embeddings():
    """Low-dimensional vectors, so many links cross cells; a third are near-duplicates of one vector."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1200, 4))
    labels = rng.integers(3, size=1200)
    points[:400], labels[:400] = points[0] * rng.normal(1, 0.12, (400, 4)), 0
    points[400:450] = points[400]
    vectors = [
        *points.tolist(),
        None,
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        points[0],
    ]
    return pa.table(
        {
            "vec_id": rng.permutation(len(vectors)),
            "embedding": pa.array(map(lambda v: v if v is None else list(v), vectors)),
            "label": [*labels.tolist(), 0, 0, 0, 0, None],
        }
    )


def brute_force_duplicates(embeddings):
    with duckdb.connect() as connection:
        connection.register("embeddings", embeddings)
        return connection.sql(EMBEDDING_DUPLICATES_SQL).to_arrow_table()


def test_query_matches_reference_sql(spark, embeddings, tmp_path):
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    assert_same_rows(
        embedding_duplicates(spark, str(tmp_path)), brute_force_duplicates(embeddings)
    )


def test_small_cells_and_tiles_count_each_link_once(spark, embeddings, either_join):
    settings = CellSettings(cell_rows=30, sample_size=300, tile_rows=60)
    result_df = find_embedding_duplicates(
        spark.createDataFrame(embeddings), settings=settings
    )
    assert_same_rows(result_df, brute_force_duplicates(embeddings))


def test_split_cells_count_each_link_once(spark, embeddings, either_join):
    settings = CellSettings(cell_rows=5, sample_size=64, tile_rows=100, split_rows=30)
    result_df = find_embedding_duplicates(
        spark.createDataFrame(embeddings), settings=settings
    )
    assert_same_rows(result_df, brute_force_duplicates(embeddings))


@pytest.fixture
def workloads(monkeypatch):
    """Record, for each run, the number of `rows` assigned to cells and dot `products` computed."""
    original_compare = embedding_dedup.compare_within_cells
    metrics = []

    def compare_with_metrics(df, *args):
        cell_counts_df = df.groupBy("cell").agg(
            F.expr("count(*) n"), F.expr("count_if(is_stored) own")
        )
        metrics.append(
            cell_counts_df.selectExpr(
                "sum(n) AS rows", "sum(n * own) AS products"
            ).first()
        )
        return original_compare(df, *args)

    monkeypatch.setattr(embedding_dedup, "compare_within_cells", compare_with_metrics)
    return metrics


def make_single_label_df(spark, points):
    vectors = pa.array(list(points.astype(np.float32)))
    table = pa.table({"vec_id": np.arange(len(points)), "embedding": vectors})
    return spark.createDataFrame(table).withColumn("label", F.lit("photo"))


def test_splitting_reduces_dot_products_when_sample_limits_cell_count(spark, workloads):
    df = make_single_label_df(spark, np.random.default_rng(5).normal(size=(20_000, 5)))
    unsplit, split = (
        find_embedding_duplicates(
            df, 0.998, CellSettings(32, 128, split_rows=limit)
        ).toArrow()
        for limit in (20_000, 100)
    )
    assert unsplit.sort_by("vec_id") == split.sort_by("vec_id")
    assert 100 < np.count_nonzero(split["n_links"].to_numpy())
    assert workloads[1].products < workloads[0].products / 5


def test_large_near_duplicate_cluster_is_not_split(spark, workloads):
    df = make_single_label_df(
        spark, np.random.default_rng(6).normal(1, 0.01, (2000, 8))
    )
    result_df = find_embedding_duplicates(
        df, settings=CellSettings(cell_rows=20, split_rows=100)
    )
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (1999, 0)
    ]
    assert workloads[0].rows == 2000


def test_handles_edge_case_rows(spark):
    rows = [(1, [1.0, 0.0], 7), (1, [1.0, 0.0], 7), (2, [1e300], 7), (3, [1.0, 0.0], 8)]
    rows += [(None, [1.0, 0.0], 7), (4, [], 7), (5, [math.inf, 0.0], 7)]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS kept"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, None, 4, 5)]
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), *singletons]
    assert Counter(map(tuple, find_embedding_duplicates(df).collect())) == Counter(
        expected
    )
    assert find_embedding_duplicates(df, label_col=None).filter(
        "vec_id = 3"
    ).first() == (3, 3, 1, False)
    assert find_embedding_duplicates(df.limit(0)).collect() == []


def test_kmeans_finds_two_directions():
    angles = np.r_[np.linspace(-0.1, 0.1, 50), np.linspace(-0.1, 0.1, 50) + math.pi / 2]
    centroids = spherical_kmeans(
        np.c_[np.cos(angles), np.sin(angles)], 2, iterations=5, seed=0
    )
    np.testing.assert_allclose(centroids, [[0, 1], [1, 0]], atol=1e-12)
