"""Tests for the fill-in-the-middle (FIM) transformation."""

import random
import re
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthcast.llm.infilling import (
    Sentinels,
    UnitIndex,
    apply_fill_in_middle,
    restore_text,
)
from hearthcast.llm.queries import INFILLING_DIGESTS_SQL, infilling_digests
from tests.comparison import assert_same_rows
from tests.llm.plain import run_corpus_sql

DOCUMENTS_SCHEMA = "doc_id long, text string"


def find_unit_boundaries(text):
    return [0, *accumulate(map(len, re.findall(r"\s*\S+|\s+", text, re.ASCII)))]


@given(st.text("ab \n\v\x1c é🙂", max_size=80), st.integers(1, 12))
def test_unit_index_finds_all_boundaries_for_any_block_size(text, block_bytes):
    index = UnitIndex(text.encode(), block_bytes)
    assert [
        index.chars_of(n) for n in range(index.n_units + 1)
    ] == find_unit_boundaries(text)


def test_sample_documents_match_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(INFILLING_DIGESTS_SQL, sample_folder, "documents")
    assert set(expected["form"].to_pylist()) == {"plain", "psm", "spm"}
    assert_same_rows(infilling_digests(spark, sample_folder), expected)


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*"ab<>PSM  \n\t\ré🙂 ", "<P", "S>", "<M", "<M>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(1500)]
    rows = enumerate([*texts, *[None, " ", "wörd " * 100_000, "x" * 100_000] * 4], -20)
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = run_corpus_sql(INFILLING_DIGESTS_SQL, str(tmp_path), "documents")
    assert_same_rows(infilling_digests(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(("percent", "form"), [(0, "psm"), (100, "spm")])
def test_custom_sentinels_with_edge_case_rows_and_column_collisions(
    spark, percent, form
):
    text = " one <P> twö\n\nthree 🙂 four "
    sentinels = Sentinels("[pre]", "[suf]", "[mid]")
    documents = spark.createDataFrame(
        [(doc_id, text) for doc_id in (None, None, 1, 1, 2)], DOCUMENTS_SCHEMA
    )
    documents = documents.selectExpr("*", "7 cuts", "8 form")
    result_df = apply_fill_in_middle(
        documents, sentinels, rate_percent=100, suffix_first_percent=percent
    )
    rows = result_df.withColumn(
        "back", restore_text(F.col("text"), F.col("form"), sentinels)
    ).collect()
    assert len(rows) == 5 and len(set(rows)) == 3
    for row in rows:
        start = row.prefix_chars
        end = row.prefix_chars + row.middle_chars
        first, second = [f"[pre]{text[:start]}", f"[suf]{text[end:]}"][
            :: -1 if percent else 1
        ]
        assert row.text == f"{first}{second}[mid]{text[start:end]}"
        assert {start, end} <= set(find_unit_boundaries(text))
        assert (row.back, row.form, row.n_units, row.cuts) == (text, form, 7, 7)
    assert apply_fill_in_middle(documents.limit(0)).collect() == []


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("", "a", "b"), ("|a|", "<b>", "<c>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)
