"""Tests for table commits, scratch space, and reading with declared schemas."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthcast.errors import CommitConflict, InputError
from hearthcast.sources.scratch import (
    ScratchSpace,
    checkpoint,
    prepare_lookup_table,
    get_shared_folder,
)
from hearthcast.sources.store import TableStore, _TableLocation
from hearthcast.sources.tables import read_table
from tests import builders
from tests.comparison import assert_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


def test_upserts_replace_all_rows_per_key_and_survive_compaction(spark, store, pairs):
    with store.commit() as commit:
        commit.upsert(
            "t", pairs(("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)), ["key"]
        )
    with store.commit() as commit:
        updates = pairs(("a", 6), (None, 7))
        commit.upsert(
            "t", updates, ["key"], replacing=updates.union(pairs(("b", 0), ("a", 0)))
        )
        assert_rows(commit.read("t"), [("a", 6), (None, 7), ("c", 5)])
    with store.commit() as commit:
        commit.upsert(
            "t", pairs(("b", 8)), ["key"], replacing=pairs(("b", 0), (None, 0))
        )
    with store.commit() as commit:
        commit.upsert("t", pairs(), ["key"])
        assert_rows(commit.written("t"), [])

    expected = [("a", 6), ("b", 8), ("c", 5)]
    assert_rows(TableStore(spark, store.root).read("t"), expected)
    with pytest.raises(InputError, match="compact"):
        store.location("t")
    store.compact()
    assert_rows(spark.read.parquet(store.location("t")).drop("bucket"), expected)


def test_failed_write_rolls_back_and_leaves_no_orphan_files(spark, store, pairs):
    with store.commit() as commit:
        commit.append("t", pairs(("a", 1)))
    with pytest.raises(Exception, match="made-up failure"), store.commit() as commit:
        commit.append("t", pairs(("b", 2)))
        commit.append(
            "u", pairs(("c", 3)).filter("raise_error('made-up failure') is null")
        )

    reopened = TableStore(spark, store.root)
    assert reopened.names() == ["t"]
    assert_rows(reopened.read("t"), [("a", 1)])
    assert len(list(Path(store.root, "data").iterdir())) == 1


def test_readers_keep_their_snapshot_when_a_table_is_replaced(store, pairs):
    with store.commit() as commit:
        commit.replace("t", pairs(("a", 1)))
    snapshot = store.read("t")
    with store.commit() as commit:
        commit.replace("t", pairs())
    assert_rows(snapshot, [("a", 1)])
    assert_rows(store.read("t"), [])


def test_concurrent_writer_raises_commit_conflict(spark, store, pairs):
    concurrent_store = TableStore(spark, store.root)
    with store.commit() as commit:
        commit.replace("t", pairs(("a", 1)))
    with pytest.raises(CommitConflict), concurrent_store.commit() as commit:
        commit.replace("t", pairs(("b", 2)))
    assert_rows(TableStore(spark, store.root).read("t"), [("a", 1)])


def test_append_rejects_schema_mismatch(store, pairs):
    with store.commit() as commit:
        commit.append("t", pairs(("a", 1)))
    with pytest.raises(InputError, match="other columns"), store.commit() as commit:
        commit.append("t", pairs(("a", 1)).drop("value"))


def test_upsert_rejects_rows_outside_the_replaced_keys(store, pairs):
    with store.commit() as commit:
        commit.upsert("t", pairs(("a", 1)), ["key"])
    with pytest.raises(Exception, match="not being replaced"), store.commit() as commit:
        commit.upsert("t", pairs(("b", 2)), ["key"], replacing=pairs())


def test_route_allows_empty_outputs(store, pairs):
    for df in (pairs(("a", 1), ("b", None)), pairs(("c", 9)), pairs()):
        with store.commit() as commit:
            commit.route(df, F.col("value") > 5, into="high", otherwise="low")
    assert_rows(store.read("high"), [("c", 9)])
    assert_rows(store.read("low"), [("a", 1), ("b", None)])


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    root = str(tmp_path / "odd [name]")
    studies = spark.range(100).selectExpr("id", "0 as value")
    with TableStore(spark, root, buckets=8).commit() as commit:
        commit.upsert("t", studies.limit(0), ["id"])
    store, files = TableStore(spark, root), []
    for df in (studies, spark.sql("select 7 as id, 1 as value")):
        with store.commit() as commit:
            commit.upsert("t", df, ["id"])
        files.append(
            {file for (file,) in store.read("t").select(F.input_file_name()).collect()}
        )
    assert len(files[0]) == len(files[1]) == 8 and len(files[1] - files[0]) == 1
    assert_rows(store.read("t"), [(i, int(i == 7)) for i in range(100)])


def test_large_upsert_shuffles_few_unchanged_rows(spark, store, monkeypatch):
    n_rows = 1_100_000
    original_write = _TableLocation.write
    shuffled_counts = []

    def write_spy(table, rows, *args, **kwargs):
        shuffled_counts.append(rows.count())
        original_write(table, rows, *args, **kwargs)

    cells = spark.range(n_rows).selectExpr(
        "id % 50 as study", "nullif(id, 0) as cell", "0 as n"
    )
    with store.commit() as commit:
        commit.upsert("t", cells, ["study", "cell"])
    monkeypatch.setattr(_TableLocation, "write", write_spy)
    updates = cells.filter("cell is null or cell < 1000").withColumn("n", F.lit(1))
    with store.commit() as commit:
        commit.upsert("t", updates, ["study", "cell"])
    assert 1000 <= sum(shuffled_counts) < 2000
    assert_rows(store.read("t").groupBy("n").count(), [(0, n_rows - 1000), (1, 1000)])


@pytest.mark.parametrize(
    ("n_words", "key_type"), [(1, "long"), (64, "long"), (64, "int")]
)
def test_upsert_is_correct_with_saturated_bloom_filter_or_narrower_key_type(
    spark, tmp_path, monkeypatch, n_words, key_type
):
    monkeypatch.setattr("hearthcast.sources.store._ROWS_PER_FILE", 100)
    monkeypatch.setattr("hearthcast.operators.joins._FILTER_WORDS", n_words)
    store = TableStore(spark, str(tmp_path), buckets=2)
    initial = spark.range(300).selectExpr("id", "0 as value")
    updates = spark.range(0, 300, 10).selectExpr(
        f"cast(id as {key_type}) as id", "1 as value"
    )
    for df in (initial, updates):
        with store.commit() as commit:
            commit.upsert("t", df, ["id"])
    assert_rows(store.read("t"), [(i, int(i % 10 == 0)) for i in range(300)])


def test_read_uses_a_single_scan_with_partition_pruning(spark, store, capsys):
    studies = spark.range(100).selectExpr("id as study_id", "0 as value")
    target_study = studies.filter("study_id = 7")
    with store.commit() as commit:
        commit.replace("t", studies, bucketed_by="study_id")
    for updates in (target_study, studies.filter("study_id = 8")):
        with store.commit() as commit:
            commit.upsert("t", updates.withColumn("value", F.lit(1)), ["study_id"])
    for _ in ("in pieces", "compacted"):
        pruned = store.read("t", near=target_study)
        pruned.explain("formatted")
        plan = capsys.readouterr().out
        assert re.search(r"PartitionFilters:.*bucket#\d+ = \d+", plan)
        assert not re.search("Join|Union|Exchange", plan)
        assert_rows(pruned.filter("study_id = 7"), [(7, 1)])
        assert pruned.count() < 30 and store.read("t").count() == 100
        store.compact()
    assert_rows(store.read("t", near=target_study.limit(0)), [])


@pytest.mark.parametrize("size", [10, 11])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, configure, capsys, size
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("hearthcast.sources.scratch.BROADCAST_ROWS", 10)
    spark.range(100).join(prepare_lookup_table(spark.range(size)), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == (size == 10)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark, pairs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpointed = checkpoint(pairs(("a", 1)))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert_rows(scratch.keep(checkpointed), [("a", 1)])
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_a_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_read_table_rejects_missing_columns(spark, tmp_path):
    stock = builders.arrow_table("stock", builders.study()["stock"])
    pq.write_table(
        stock.drop_columns(["climate_zone", "y2027"]), tmp_path / "stock.parquet"
    )
    with pytest.raises(InputError, match="stock lacks the columns climate_zone, y2027"):
        read_table(spark, str(tmp_path), "stock")


def test_read_table_accepts_partitioned_data_and_extra_columns(spark, tmp_path):
    stock = builders.table(spark, "stock", builders.study()["stock"])
    extended = stock.withColumn("remark", F.lit("x"))
    extended.write.partitionBy("study_id").parquet(str(tmp_path / "stock.parquet"))
    assert_rows(read_table(spark, str(tmp_path), "stock"), builders.study()["stock"])
