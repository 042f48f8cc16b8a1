"""Tests for the corpus pipeline stages, from documents to token IDs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hearthcast.llm.pieces import decode, load_vocabulary
from hearthcast.llm.queries import source_mix
from hearthcast.sources.scratch import checkpoint

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "row",
    "score",
    "n_dropped",
    "document",
    "epoch",
    "weight",
    "n_tokens",
    "tie",
]


def test_pipeline_applies_all_stages(spark, sample_folder, tmp_path):
    sample = spark.read.parquet(f"{sample_folder}/documents.parquet")
    first_line = F.substring_index("text", "\n", 1).alias("text")
    candidates = sample.select(first_line, "lang").filter(
        "length(text) BETWEEN 300 AND 1500"
    )
    lines = candidates.orderBy("text").collect()
    lines = list(
        {row.text.lower()[:12]: row for row in lines if "|" not in row.text}.values()
    )
    # Synthetic data: one dominant source, boilerplate footers, duplicates and texts without letters.
    rows = [
        (
            doc_id,
            f"{text}\nServed in {doc_id} ms by our cache",
            lang,
            "large" if doc_id % 4 else "small",
        )
        for doc_id, (text, lang) in enumerate(lines)
    ]
    rows += [(1000 + i, lines[0].text, lines[0].lang, "large") for i in range(8)]
    rows += [(2000, lines[4].text.replace(" ", "\n", 1), lines[4].lang, "small")]
    rows += [(3000, None, "en", "small"), (3001, "1 2 3", "en", "small")]
    documents = spark.createDataFrame(
        [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))

    actual = decode(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), load_vocabulary()
    ).collect()
    expected = [rows[0][1], *(line.text for line in lines[1:])]
    assert all(row.round_trip and row.text == expected[row.doc_id] for row in actual)
    doc_counts = Counter(row.doc_id for row in actual)
    assert all(doc_counts[doc_id] for doc_id in range(0, len(lines), 4))
    assert {doc_counts[doc_id] for doc_id in range(len(lines)) if doc_id % 4} == {0, 1}
    word_counts = Counter(row.source for row in actual for _ in row.text.split())
    assert word_counts["small"] / word_counts.total() == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [3, 3, 4]),
        ("line_dedup", [None, 2, 3, 3, 4]),
        ("simhash_dedup", [2, 3, 4]),
        ("source_mixing", [None, 2, 3, 3, 4]),
        ("sentencepiece", [None, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, ids):
    rows = [(None,) * 5, (2, "", "en", None, 0), *[(3, "twice", "en", None, None)] * 2]
    rows.append((4, "long text " * 200_000, None, None, 2_000_000))
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    actual = result.collect()
    assert Counter(row.doc_id for row in actual) == Counter(ids)
    if name != "sentencepiece":
        assert result.dtypes == docs.dtypes
        assert set(actual) <= set(docs.collect())


def test_deduplication_keeps_one_near_duplicate_intact(spark, sample_folder):
    sample = spark.read.parquet(f"{sample_folder}/documents.parquet")
    lines = sample.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    lines = [
        row.line.split()
        for row in lines.filter("length(line) > 300").sort("line").take(6)
    ]
    # Synthetic near-duplicates: insert a word in one paragraph and replace a word in the next.
    texts = []
    for i in range(8):
        altered = [list(words) for words in lines]
        altered[i % 6].insert(5, "x" * (i + 1))
        altered[(i + 1) % 6][9] = "y" * (i + 1)
        texts.append("\n".join(map(" ".join, altered)))
    rows = [(doc_id, text, "en", "a", len(text)) for doc_id, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = checkpoint(stage(spark, docs, ""))
    assert docs.collect() == rows[:1]


def test_remove_boilerplate_updates_n_chars(spark):
    rows = [
        (doc_id, f"{'x' * doc_id}\nfooter", "en", "a", doc_id + 7)
        for doc_id in range(1, 6)
    ]
    result = corpus_pipeline.remove_boilerplate(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), ""
    )
    assert dict(result.select("doc_id", "n_chars").collect()) == {
        1: 8,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_mixing_rebalances_slightly_skewed_sources(spark, tmp_path):
    rows = [
        (doc_id, "word", "en", "a" if doc_id < 52 else "b", 4) for doc_id in range(100)
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for sampled in (
        source_mix(spark, str(tmp_path)),
        corpus_pipeline.mix(spark, docs, ""),
    ):
        assert Counter(row.source for row in sampled.collect()) == {"a": 50, "b": 50}


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
