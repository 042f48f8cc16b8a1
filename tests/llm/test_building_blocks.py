"""Tests for tiled comparisons, connected components and shared corpus operator helpers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthcast.llm import frames
from hearthcast.llm.batches import batch_by_size
from hearthcast.llm.components import connected_components, union_pairs
from hearthcast.llm.tiles import compare_in_tiles, compare_within_cells
from tests.llm.plain import find_connected_components


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_batches_cover_all_items_within_size_limit(sizes, max_size):
    batches = [
        sizes[batch_slice]
        for batch_slice in batch_by_size(np.array(sizes, int), max_size)
    ]
    assert sum(batches, []) == sizes
    assert all(len(batch) == 1 or 0 <= sum(batch) <= max_size for batch in batches)


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_union_pairs_uses_smallest_node_as_component_root(edges):
    roots = np.arange(20)
    union_pairs(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_connected_components(range(20), edges)


def test_connected_components_handles_long_chain_and_star(spark, either_join):
    chain = random.Random(1).sample(range(-500, 500), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (3000, 3000),
    ]
    actual = connected_components(
        spark.createDataFrame(edges * 2, "node long, root long")
    )
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual.collect()) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("one_table", [False, True])
def test_skewed_cell_pairs_are_compared_once_in_bounded_tiles(spark, one_table):
    df = spark.range(300).withColumn(
        "cell", F.when(F.col("id") < 280, -1).otherwise(F.col("id"))
    )
    schema = pa.schema(
        {"left": pa.int64(), "right": pa.int64(), "tile_rows": pa.int64()}
    )

    def cross_join(stored, probes):
        left, right = np.meshgrid(stored["id"], probes["id"])
        return [
            left.ravel(),
            right.ravel(),
            np.full(left.size, len(stored) + len(probes)),
        ]

    if one_table:
        flagged_df = df.selectExpr("*", "true AS is_stored", "id % 2 = 0 AS is_probe")
        actual = compare_within_cells(
            flagged_df, cross_join, schema, (40, 20)
        ).collect()
    else:
        actual = compare_in_tiles(
            df, df.filter("id % 2 = 0"), cross_join, schema, (40, 20)
        ).collect()
    expected = [
        (a, b)
        for a in range(300)
        for b in range(0, 300, 2)
        if max(a, b) < 280 or a == b
    ]
    assert Counter((row.left, row.right) for row in actual) == Counter(expected)
    assert max(row.tile_rows for row in actual) < 100


def test_pack_and_unpack_handle_special_column_names_and_maps(spark):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS `c``d`, 3 AS `row`, 4 AS Score, map('k', 5) AS m"
    )
    packed_df = frames.pack_columns(
        df, key=frames.quoted_col("a.b"), tie=frames.row_hash(df)
    )
    actual = (
        frames.unpack_columns(packed_df.orderBy("tie"), score=F.col("key") * 10)
        .first()
        .asDict()
    )
    assert actual == {"a.b": 1, "c`d": 2, "row": 3, "score": 10, "m": {"k": 5}}
