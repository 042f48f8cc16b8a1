"""Tests for sharding by rendezvous hashing."""

import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthcast.llm.queries import document_shards
from hearthcast.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.plain import executed_plan


def reference_shard(key, weights):
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)

    def score_shard(shard):
        hash_value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12
        return -math.log((hash_value + 0.5) / 2**52) / weights[shard]

    return min(weights, key=score_shard)


def count_shard_moves(spark, before, after):
    shard_cols = (rendezvous_shard(F.col("id"), shards) for shards in (before, after))
    return Counter(map(tuple, spark.range(20_000).select(*shard_cols).collect()))


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_document_shards_match_reference(spark, tmp_path):
    texts = {key: "é" * key for key in range(300)} | {
        300: None,
        301: "x" * 2_000_000,
        None: "a",
    }
    documents = spark.createDataFrame(texts.items(), "doc_id long, text string")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    result = document_shards(spark, str(tmp_path))
    assert result.dtypes[-3:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]
    rows = result.collect()
    assert len(rows) == len(texts)
    assert_contiguous_slots(rows)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        checksum = None if row.doc_id == 300 else zlib.crc32(content)
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 8,
            checksum,
            "key",
        )
        assert row.shard == reference_shard(row.doc_id, dict.fromkeys(range(24), 1))
        assert row.grown_shard == reference_shard(
            row.doc_id, dict.fromkeys(range(25), 1)
        )


def test_adding_shard_moves_proportional_share_only_to_new_shard(spark):
    moved = {
        pair: n
        for pair, n in count_shard_moves(spark, 9, 10).items()
        if pair[0] != pair[1]
    }
    assert {after for _, after in moved} == {9}
    assert sum(moved.values()) == pytest.approx(2000, rel=0.1)


def test_respects_weights_and_reassigns_only_keys_of_removed_shard(spark):
    move_counts = count_shard_moves(spark, {0: 1, 5: 2, 7: 5}, {0: 1, 7: 5})
    expected = {(0, 0): 1 / 8, (7, 7): 5 / 8, (5, 0): 2 / 8 / 6, (5, 7): 2 / 8 * 5 / 6}
    assert {pair: n / 20_000 for pair, n in move_counts.items()} == pytest.approx(
        expected, abs=0.01
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: math.nan}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), shards)


def test_handles_hot_keys_duplicate_rows_and_conflicting_columns(spark):
    df = spark.range(900).selectExpr(
        "IF(id < 600, NULL, id) AS key", "id DIV 2 AS run", "0 slot"
    )
    sharded = assign_shards(df, "key", 4, runs=32)
    assert "Python" not in executed_plan(sharded)
    actual = sharded.collect()
    assert_contiguous_slots(actual)
    assert Counter(row[:2] for row in actual) == Counter(
        row[:2] for row in df.collect()
    )
    assert len({row.shard for row in actual if row.key is None}) == 1
    assert set(assign_shards(df.repartition(5), "key", 4, runs=32).collect()) == set(
        actual
    )
    assert assign_shards(df.limit(0), "key", 4).collect() == []


def test_each_file_contains_contiguous_slots_of_one_shard(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), "id", 3), str(tmp_path / "out"), file_rows=40
    )
    file_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("out/*/*.parquet")
    ]
    assert sum(map(len, file_slots)) == 500
    assert all(
        slots == list(range(slots[0], slots[0] + len(slots))) for slots in file_slots
    )
    assert max(map(len, file_slots)) == 40
