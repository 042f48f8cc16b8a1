"""Tests for SimHash fingerprinting and clustering against a brute-force reference."""

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from hearthcast.llm import simhash
from hearthcast.llm.queries import document_duplicates
from tests.llm.plain import find_connected_components

DOCUMENTS_SCHEMA = "doc_id long, text string"


def reference_fingerprint(text, shingle_size=4):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = Counter(
        " ".join(words[start : start + shingle_size]) for start in starts
    )
    hashes = {
        xxhash.xxh64_intdigest(shingle.encode(), 42): n
        for shingle, n in shingles.items()
    }
    bit_counts = [
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(starts))


def reference_clusters(fingerprints, max_distance=4):
    def is_near_duplicate(a, b):
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance

    edges = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if is_near_duplicate(*pair)
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark, size):
    long_text = " ".join(
        random.Random(1).choices(["Aa", "bb", "é", "dddd\n", "e"], k=200_000)
    )
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a B\vc",
        "a b c d e",
        "É x\x1fy \x85z",
        long_text,
    ]
    texts += ["a" + " " * 600_000 + "b", "x" * 600_000]
    result = spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA).select(
        simhash.fingerprint(F.col("text"), size)
    )
    expected = [reference_fingerprint(text, size) for text in texts]
    assert [row[0] % 2**64 for row in result.collect()] == expected


def test_sample_document_clusters_match_brute_force(spark, sample_folder):
    documents = spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in documents}
    component_ids = reference_clusters(fingerprints)
    assert (
        len(set(component_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (key, f"{fingerprints[key]:016x}", component_ids[key])
        for key in sorted(fingerprints)
    ]
    assert sorted(document_duplicates(spark, sample_folder).collect()) == expected


@pytest.mark.parametrize(
    ("max_distance", "corpus_size"), [(4, 10), (4, 10**11), (7, 10), (0, 10)]
)
def test_components_match_brute_force_for_each_segment_plan(
    spark, monkeypatch, max_distance, corpus_size
):
    plan = simhash.plan_segments(corpus_size, max_distance)
    monkeypatch.setattr(simhash, "plan_segments", lambda *_: plan)
    monkeypatch.setattr(simhash, "TILE", (100, 5000))
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(500):
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {value - (value >> 63 << 64) for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in signed], "print long")
    component_ids = reference_clusters({value: value for value in signed}, max_distance)
    actual = simhash.find_hamming_components(df, max_distance).collect()
    assert sorted(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_segment_width_grows_with_corpus_size():
    assert simhash.plan_segments(10**6, 4) == [(0, 21, 1), (21, 21, 1), (42, 22, 0)]
    assert simhash.plan_segments(10**11, 4) == [(0, 32, 2), (32, 32, 1)]


def test_deduplication_keeps_one_row_per_cluster(spark, either_join):
    rows = [
        (3, None),
        (2, ""),
        (7, "a b"),
        (7, "a b"),
        (None, "A  B"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [
        (7, "same id, other text"),
        *((key, "much copied text") for key in range(10, 500)),
    ]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS print", "2 AS `row`"
    )
    component_sizes = Counter(
        row.component_id for row in simhash.find_simhash_duplicates(documents).collect()
    )
    assert component_sizes == {2: 2, 7: 4, None: 2, 10: 490}
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(deduplicated.collect(), key=lambda row: row.text) == [
        (*row, 1, 2) for row in (rows[1], rows[2], rows[5], rows[8], rows[7])
    ]


def test_handles_empty_input(spark):
    assert (
        simhash.find_simhash_duplicates(
            spark.createDataFrame([], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
