"""Tests for temperature mixing: solving for the exponent and sampling the corpus with it."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthcast.errors import InputError
from hearthcast.llm.mixing import (
    MixTarget,
    mix_sources,
    solve_exponent,
    count_word_tokens,
)

SIZES = np.array([100.0, 10_000.0])
REPEATS = np.array([3.0, 1.0])


def weights_at(exponent):
    powers = np.array([100, 100, 100, 10_000]) ** exponent
    return powers / powers.sum()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    sources = ["web"] * 2400 + ["books"] * 400 + [None] * 200
    rows = [
        (doc_id, source, rng.randint(1, 50)) for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, "doc_id long, source string, size long")


def test_exponent_achieves_target_entropy():
    weights = weights_at(
        solve_exponent(SIZES, REPEATS, MixTarget(entropy=0.7, max_epochs=100))
    )
    assert -(weights @ np.log(weights)) / math.log(4) == pytest.approx(0.7)


def test_max_epochs_takes_precedence_over_entropy():
    weights = weights_at(
        solve_exponent(SIZES, REPEATS, MixTarget(entropy=1, max_epochs=3))
    )
    assert weights[0] * 10_300 / 100 == pytest.approx(3)


def test_exponent_bounds_and_infeasible_budget():
    assert solve_exponent(SIZES, REPEATS, MixTarget(entropy=0.05)) == 1
    assert solve_exponent(SIZES, REPEATS, MixTarget(entropy=1, budget=400)) < 1e-5
    with pytest.raises(InputError):
        solve_exponent(SIZES, REPEATS, MixTarget(max_epochs=2, budget=20_601))


def test_each_source_fills_its_quota_and_samples_documents_evenly(corpus, either_join):
    tokens_by_source = dict(corpus.groupBy("source").sum("size").collect())
    ids_by_source = dict(
        corpus.groupBy("source").agg(F.collect_list("doc_id")).collect()
    )
    target = MixTarget(entropy=0.95, budget=60_000)
    sampled = mix_sources(corpus, F.col("size"), target, block_rows=16).collect()
    (exponent,) = {row.exponent for row in sampled}
    assert 0 < exponent < 1
    for source, tokens in tokens_by_source.items():
        rows = sorted(
            (row for row in sampled if row.source == source),
            key=lambda r: r.token_offset,
        )
        weight = tokens**exponent / sum(
            count**exponent for count in tokens_by_source.values()
        )
        end_offsets = np.cumsum([row.n_tokens for row in rows])
        assert rows[0].weight == pytest.approx(weight)
        assert 0 <= weight * 60_000 - end_offsets[-1] <= 50
        assert [row.token_offset for row in rows] == [0, *end_offsets[:-1]]
        doc_counts = Counter(row.doc_id for row in rows)
        epochs = weight * 60_000 / tokens
        assert {doc_counts[doc_id] for doc_id in ids_by_source[source]} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
    null_source_rows = sorted(
        (row for row in sampled if row.source is None), key=lambda row: row.token_offset
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def spark_xxhash64(*values):
    """Compute Spark's `xxhash64` over strings and `(integer, byte_width)` pairs."""
    digest = 42
    for value in values:
        is_text = isinstance(value, str)
        encoded = (
            value.encode()
            if is_text
            else value[0].to_bytes(value[1], "little", signed=True)
        )
        digest = xxhash.xxh64_intdigest(encoded, digest)
    return digest - (digest >> 63 << 64)


def reference_sample(source, sizes, quota, block_rows):
    """Sample one source sequentially, yielding (doc_id, epoch, offset) for documents that fit the quota."""
    seed = (0, 4)
    n_blocks = math.ceil(len(sizes) / block_rows)
    used_tokens = 0

    def get_sort_key(doc_id, epoch):
        doc_hash = spark_xxhash64(str(doc_id)), 8
        block = spark_xxhash64(doc_hash, seed) % n_blocks, 8
        block_hash = spark_xxhash64(
            (spark_xxhash64(source), 8), block, (epoch, 4), seed
        )
        return block_hash, spark_xxhash64(doc_hash, (epoch, 4), seed)

    for epoch in range(4):
        if epoch * sum(sizes.values()) < quota or quota - used_tokens > 0.01 * quota:
            for _, doc_id in sorted(
                (get_sort_key(doc_id, epoch), doc_id) for doc_id in sizes
            ):
                if used_tokens + sizes[doc_id] <= quota:
                    yield doc_id, epoch, used_tokens
                    used_tokens += sizes[doc_id]


def test_sample_matches_reference_with_very_long_documents(spark, either_join):
    rng = random.Random(7)
    outliers = {
        "a": [],
        "b": [20_000],
        "c": [60_000],
        "d": [9000] * 5,
        "e": [4000, 19_000],
        "f": [],
    }
    lengths = {
        name: outliers[name] + [rng.randint(1, 90) for _ in range(300)]
        for name in outliers
    }
    rows = list(enumerate((name, size) for name in lengths for size in lengths[name]))
    corpus = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in rows], ["doc_id", "source", "n"]
    )
    sampled = mix_sources(
        corpus, F.col("n"), MixTarget(entropy=1), block_rows=16
    ).collect()
    quota = sum(map(sum, lengths.values())) // 6
    total_tokens = sum(row.n for row in sampled)
    for source in lengths:
        sizes = {doc_id: size for doc_id, (name, size) in rows if name == source}
        source_rows = [row for row in sampled if row.source == source]
        actual = sorted(
            (row.doc_id, row.epoch, row.token_offset) for row in source_rows
        )
        assert actual == sorted(reference_sample(source, sizes, quota, 16))
        tokens, unsampled_ids = sum(row.n for row in source_rows), sizes.keys() - {
            row.doc_id for row in source_rows
        }
        assert all(tokens + sizes[doc_id] > quota for doc_id in unsampled_ids)
        assert source_rows[0].share == pytest.approx(tokens / total_tokens)
        assert source_rows[0].share == pytest.approx(1 / 6, rel=0.01)


def test_share_reports_actual_fraction_when_weight_cannot_be_met(spark):
    rows = [
        (0, "long", 1000),
        (1, "long", 10),
        *((doc_id, "short", 10) for doc_id in range(2, 101)),
    ]
    corpus = spark.createDataFrame(rows, ["doc_id", "source", "n"])
    sampled_df = mix_sources(corpus, F.col("n"), MixTarget(entropy=1)).filter(
        "source = 'long'"
    )
    assert (
        sampled_df.select("doc_id", "weight", "share").collect()
        == [(1, 0.5, 40 / 1040)] * 4
    )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def collect_sample(df, seed):
        return set(mix_sources(df, F.col("size"), seed=seed).collect())

    assert (
        collect_sample(corpus.repartition(3), 1)
        == collect_sample(corpus, 1)
        != collect_sample(corpus, 2)
    )


def test_balanced_corpus_samples_each_edge_case_row_once(spark):
    rows = [(1, "a", "x  y\nz"), (1, "a", "x  y\nz"), (None, "a", None), (2, "a", "")]
    rows.append((3, "a", "word " * 300_000))
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    documents = documents.selectExpr("*", "'mine' AS block", "'mine' AS epoch")
    sampled = mix_sources(documents, count_word_tokens(F.col("text"))).collect()
    assert Counter(row[:3] for row in sampled) == Counter(rows)
    assert sorted(row.n_tokens for row in sampled) == [1, 1, 4, 4, 300_001]
    assert {(row.block, row.epoch, row.weight) for row in sampled} == {("mine", 0, 1.0)}
    assert mix_sources(documents.limit(0), F.lit(None)).collect() == []
