"""Tests for the document-term matrix and the quality filter audit built on it."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hearthcast.llm.filter_audit import (
    QUALITY_FILTERS,
    audit_filters,
    compute_quality_flags,
    with_labels,
)
from hearthcast.llm.queries import FILTER_INTERACTIONS_SQL, filter_interactions
from hearthcast.llm.term_matrix import build_document_term_matrix
from tests.comparison import assert_rows, assert_same_rows
from tests.llm.plain import run_corpus_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    "batch_rows", ["10000", "7"], ids=["whole buckets", "split buckets"]
)
def test_all_shards_share_one_dictionary_and_count_every_word(
    spark, configure, batch_rows
):
    configure(ARROW_BATCH_SIZE_SETTING, batch_rows)
    rng = random.Random(1)
    words = ["the", "The", "é", "a b", "\x1c", "\0", *(f"w{n}" for n in range(300))]
    texts = [None, "", " \t\n", "solo " * 2000]
    texts += [
        rng.choice(" \t\n\v\f\r").join(["", *rng.choices(words, k=n)])
        for n in range(150)
    ]
    documents = spark.createDataFrame(enumerate(texts), "number long, text string")
    matrix = build_document_term_matrix(documents, F.col("number"), shard_bytes=2000)

    expected = {
        doc_id: Counter(word.decode() for word in (text or "").encode().split())
        for doc_id, text in enumerate(texts)
    }
    entries = matrix.dictionary().collect()
    shards = matrix.shards().collect()
    actual = {}
    dictionary = dict(entries)
    assert len(entries) == len(dictionary) and len(shards) > 20
    assert sorted(dictionary.values()) == sorted(set().union(*expected.values()))
    for shard in shards:
        for doc_id, (start, stop) in zip(
            shard["keys"], pairwise(shard.indptr), strict=True
        ):
            term_ids = shard.term_ids[start:stop]
            assert term_ids == sorted(set(term_ids))
            actual[doc_id] = dict(
                zip(map(dictionary.get, term_ids), shard.counts[start:stop])
            )
    assert actual == expected
    assert_rows(
        matrix.row_totals(),
        [(doc_id, counts.total(), len(counts)) for doc_id, counts in expected.items()],
    )


def test_term_ids_are_stable_across_shards_and_partitioning(spark, configure):
    documents = spark.range(400).selectExpr(
        "id", "concat('the w', id % 90, ' v', id) AS text"
    )
    matrix = build_document_term_matrix(documents, F.col("id"), shard_bytes=40)
    entries = matrix.dictionary().toArrow()
    assert entries.num_rows == 1 + 90 + 400

    configure(ARROW_BATCH_SIZE_SETTING, "3")
    configure("spark.sql.shuffle.partitions", "5")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(matrix.dictionary(), entries)
    common_term_id = entries["term_id"][
        entries["word"].to_pylist().index("the")
    ].as_py()
    shards = matrix.shards().collect()
    assert len(shards) > 100
    assert all(
        shard.term_ids.count(common_term_id) == len(shard["keys"]) for shard in shards
    )


def test_filters_at_thresholds_and_on_edge_case_rows(spark, either_join):
    def make_text(n_words, n_distinct):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    cases = [
        (1, make_text(200, 100), ""),
        (2, make_text(199, 199), "A"),
        (3, make_text(201, 100), "B"),
        (4, "ABC" + "É" * 97, "A"),
        (5, "ABC" + "🙂" * 96, "AC"),
        (6, make_text(200, 200) + "|", "D"),
        (7, make_text(200, 100), "E"),
        (1, make_text(200, 100), ""),
        (None, make_text(200, 100), ""),
        (8, None, "A"),
        (9, "", "AE"),
        (10, make_text(400_000, 200_000) + " #", "D"),
    ]
    documents = spark.createDataFrame(
        [(doc_id, text, None) for doc_id, text, _ in cases], DOCUMENTS_SCHEMA
    )
    flags_df = compute_quality_flags(
        documents.selectExpr("*", "1 key", "2 part", "3 digest", "4 n_words")
    )
    actual = [
        (
            row.doc_id,
            "".join(letter for letter, name in QUALITY_FILTERS.items() if row[name]),
        )
        for row in flags_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, failed_filters) for doc_id, _, failed_filters in cases
    )


def test_two_filter_audit_matches_hand_computed_result(spark):
    rows = [(1, None, True, True), (2, "", True, False), *[(3, None, None, True)] * 2]
    rows += [(4, "", False, False), (5, "en", False, None)]
    flags_df = spark.createDataFrame(
        rows, "doc_id long, part string, x boolean, y boolean"
    )
    labels = [(1, 1, None), (1, 1, 0), (3, 0, 1), (4, 1, 1), (None, 1, 1)]
    labelled_df = with_labels(
        flags_df, spark.createDataFrame(labels, ["doc_id", "quality", "toxic"])
    )
    unfiltered_rows = [
        ("en", order, i + 1, 1, *[0] * 6, order[i])
        for order in ("XY", "YX")
        for i in (0, 1)
    ]
    assert_rows(
        audit_filters(labelled_df, {"X": "x", "Y": "y"}),
        [
            ("", "XY", 1, 3, 2, 0, 1, 1, 0, 3, "X"),
            ("", "XY", 2, 1, 2, 1, 2, 0, 2, 5, "Y"),
            ("", "YX", 1, 2, 3, 0, 2, 1, 2, 5, "Y"),
            ("", "YX", 2, 1, 1, 1, 1, 0, 0, 3, "X"),
            *unfiltered_rows,
        ],
    )
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(labelled_df, {"XY": "x"})


def test_sample_documents_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(
        FILTER_INTERACTIONS_SQL, sample_folder, "documents", "labels"
    )
    assert expected.num_rows == 4 * 120 * 5
    assert_same_rows(filter_interactions(spark, sample_folder), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    flags_df = with_labels(
        compute_quality_flags(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)), labels_df
    )
    audit_rows = audit_filters(flags_df).collect()
    assert len(audit_rows) == 600 * len(rows)
    assert all(
        row.part == "" and row.removed == (row["filter"] == "A") for row in audit_rows
    )
