"""Tests for license notice detection. The misspelled notices are synthetic."""

import random
import re

import pytest

from hearthcast.llm.licenses import Notice, scan_licenses
from hearthcast.llm.queries import document_licenses

DOCUMENTS_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def collect_license_matches(spark, texts, *notices):
    result_df = scan_licenses(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA), *notices
    )
    return sorted(result_df.collect())


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for left_char in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[i] + (left_char != right_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_matches(text, notice):
    """Find matches by comparing the notice with every contiguous span of words."""
    words = list(WORD_PATTERN.finditer(text))
    matches = []
    matched_positions = set()
    spans = [(first, last) for last in range(len(words)) for first in range(last + 1)]
    passages = {
        span: " ".join(word[0] for word in words[span[0] : span[1] + 1])
        for span in spans
    }
    for edits, first, last in sorted(
        (edit_distance(passages[span], notice.phrase), *span) for span in spans
    ):
        if edits == 0 or (
            edits <= notice.max_edits
            and matched_positions.isdisjoint(range(first, last + 1))
        ):
            matches.append(
                (notice.phrase, first, words[first].start(), words[last].end(), edits)
            )
            matched_positions.update(range(first, last + 1))
    return matches


def test_match_offsets_refer_to_original_text(spark):
    text = "🙂 é:  UNDER the\n * MIT-License; see also: Apahce License,  Version 2.0"
    (row,) = collect_license_matches(spark, [text])
    assert [
        (m.label, m.first_word, text[m.start : m.end], m.edits) for m in row.matches
    ] == [
        ("mit", 2, "UNDER the\n * MIT-License", 0),
        ("apache-2", 8, "Apahce License,  Version 2", 2),
    ]
    assert (row.n_words, row.labels, row.score) == (13, ["apache-2", "mit"], 1)
    assert row.matches[1].score == pytest.approx(1 - 2 / 24)


def test_tolerates_typos_and_distinguishes_related_licenses(spark):
    cases = {
        "undr the MIT licence": ["mit"],
        "underthe MIT lic ense": ["mit"],
        "undr teh MIT licence": [],
        "under the MPL license": [],
        "Apache License, Version 1.1": [],
        "CC BY-ND": ["cc-by-nd"],
        "acc by nc, cc by ncé": [],
        "GNU Lesser General Public License": ["lgpl"],
        "GNU Genral Public Licence": ["gpl"],
    }
    assert [row.labels for row in collect_license_matches(spark, cases)] == list(
        cases.values()
    )


def test_seed_based_search_matches_brute_force(spark):
    rng = random.Random(5)
    max_edits_by_phrase = {
        "a a": 0,
        "ab": 1,
        "ab é ba": 1,
        "abab baé": 2,
        "b aab a éb": 3,
    }
    notices = [
        Notice("x", phrase, max_edits=edits)
        for phrase, edits in max_edits_by_phrase.items()
    ]
    texts = [
        "".join(rng.choices("aaabbbé  -", k=rng.randint(0, 36))) for _ in range(400)
    ]
    seen_distances = set()
    for text, row in zip(texts, collect_license_matches(spark, texts, notices)):
        expected = [
            match for notice in notices for match in brute_force_matches(text, notice)
        ]
        assert sorted(match[1:6] for match in row.matches) == sorted(expected)
        seen_distances.update(match.edits for match in row.matches)
    assert seen_distances == {0, 1, 2, 3}


def test_base_notice_positions_match_exact_search_on_sample_documents(
    spark, sample_folder
):
    documents = spark.read.parquet(f"{sample_folder}/documents.parquet")
    rows = document_licenses(spark, sample_folder).join(documents, "doc_id").collect()
    assert len(rows) == documents.count() and any(row.n_base for row in rows)
    for row in rows:
        words = WORD_PATTERN.findall(row.text.encode().lower().decode())
        ngrams = (
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (3, 4)
        )
        label_by_position = {
            i: BASE_NOTICES[phrase] for i, phrase in ngrams if phrase in BASE_NOTICES
        }
        bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            *bounds,
            ",".join(sorted({*label_by_position.values()})),
        )
        assert set(label_by_position.values()) <= set(row.labels.split(","))
        assert ("gpl" in row.labels) == ("GNU General Public License" in row.text)


def test_handles_edge_case_rows_and_column_collisions(spark):
    long_text = "word " * 500_000 + "cc by nc " * 5000
    rows = [(1, None), (2, ""), *[(None, "CC BY-NC")] * 2, (3, long_text)]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 scan", "8 score"
    )
    result_df = scan_licenses(documents).selectExpr(
        "scan", "n_words", "size(matches)", "score"
    )
    expected = [*[(7, 0, 0, 0)] * 2, *[(7, 3, 1, 1)] * 2, (7, 515_000, 5000, 1)]
    assert sorted(result_df.collect()) == expected
    assert scan_licenses(documents.limit(0)).collect() == []


@pytest.mark.parametrize("fields", [("--",), ("ab", "", 2), ("a b", "c")])
def test_rejects_notices_that_always_or_never_match(fields):
    with pytest.raises(ValueError):
        Notice("x", *fields)
