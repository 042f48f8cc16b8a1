"""Tests for naive Bayes language identification."""

import math
import random
import re
import zlib
from collections import Counter

import pytest

from hearthcast.llm import language
from hearthcast.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from hearthcast.llm.queries import document_languages

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "The cat sat on the mat with the other cat.", "en"),
    (2, "That is what they thought", "en"),
    (3, "Die Katze schläft auf der Küchenbank.", "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(4, None, "fr"), (5, "123", "fr"), (6, "sans étiquette", None)]
    return fit_language_model(
        spark.createDataFrame(TRAINING_ROWS + invalid_rows, DOCUMENTS_SCHEMA),
        hash_bits=22,
    )


def predict_languages(spark, model, texts):
    documents = spark.createDataFrame(
        [(None, text, None) for text in texts], DOCUMENTS_SCHEMA
    )
    return identify_language(documents, model).select("lang_pred", "score").collect()


def ngrams(text):
    words = [f"   {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    end_offsets = [(word, end) for word in words for end in range(4, len(word) + 1)]
    return [
        word[end - order : end] for word, end in end_offsets for order in (1, 2, 3, 4)
    ]


def test_held_out_accuracy(spark, sample_folder):
    documents = spark.read.parquet(f"{sample_folder}/documents.parquet")
    rows = document_languages(spark, sample_folder).join(documents, "doc_id").collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == documents.count() and 0.15 < len(held_out) / len(rows) < 0.25
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_scores_match_naive_bayes_without_hashing(spark, model):
    counts = {"de": Counter(), "en": Counter()}
    for _, text, lang in TRAINING_ROWS:
        counts[lang].update(ngrams(text))
    vocab = set(counts["de"] + counts["en"])

    def compute_weight(text, lang, prior):
        total = counts[lang].total() + 0.5 * len(vocab)
        log_probs = [
            math.log((counts[lang][g] + 0.5) / total)
            for g in ngrams(text)
            if g in vocab
        ]
        return prior * math.exp(sum(log_probs) / 4)

    texts = ["THE hat, 42 times", "die Küche", "a", "Katze on"]
    for text, prediction in zip(texts, predict_languages(spark, model, texts)):
        weights = {
            "de": compute_weight(text, "de", 1 / 3),
            "en": compute_weight(text, "en", 2 / 3),
        }
        assert prediction.lang_pred == max(weights, key=weights.get)
        assert prediction.score == pytest.approx(
            max(weights.values()) / sum(weights.values()), abs=1e-5
        )


def test_text_block_size_does_not_affect_predictions(spark, model, monkeypatch):
    texts = ["the Katze sat auf der mat", "a", "die  cat"]
    baseline = predict_languages(spark, model, texts)
    monkeypatch.setattr(language, "_BLOCK_CHARS", 3)
    for actual, expected in zip(predict_languages(spark, model, texts), baseline):
        assert actual == (expected.lang_pred, pytest.approx(expected.score))


def test_sliced_weights_match_unsliced_even_with_empty_slices(spark, monkeypatch):
    training_df = spark.createDataFrame(TRAINING_ROWS, DOCUMENTS_SCHEMA)
    texts = ["a", "the Katze", "die Küche"]
    unsliced_model = fit_language_model(training_df, hash_bits=8)
    monkeypatch.setattr(language, "_SLICE_BUCKETS", 2)
    sliced_model = fit_language_model(training_df, hash_bits=8)
    assert (unsliced_model.table.count(), sliced_model.table.count()) == (2, 2 * 129)
    assert predict_languages(spark, sliced_model, texts) == predict_languages(
        spark, unsliced_model, texts
    )


def test_scores_full_text_and_returns_undetermined_without_letters(spark, model):
    long_text = "the cat " * 50_000 + "die Katze schläft " * 100_000
    predictions = predict_languages(
        spark, model, [long_text, None, "", "12 + 3 = ½ 🙂"]
    )
    assert predictions == [("de", 1.0), ("und", 0.0), ("und", 0.0), ("und", 0.0)]


def test_breaks_ties_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [(1, "same", "zz"), (2, "same", "aa")], DOCUMENTS_SCHEMA
    )
    assert predict_languages(spark, fit_language_model(tied_df), ["same"]) == [
        ("aa", 0.5)
    ]


def test_filter_leaves_retained_rows_unchanged(spark, model):
    rows = [(1, "that is the cat", "xx")] * 2
    rows += [(2, "кошка", "en"), (3, None, "en"), (4, "7", "en")]
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "5 AS score", "6 AS guess"
    )
    assert (
        filter_by_language_score(documents, model).collect() == [(*rows[0], 5, 6)] * 2
    )
    assert identify_language(documents, model).columns == [
        *documents.columns,
        "lang_pred",
    ]


def test_empty_model_returns_undetermined_and_only_drops_texts_without_letters(spark):
    documents = spark.createDataFrame(
        [(1, "words", None), (2, "1", None)], DOCUMENTS_SCHEMA
    )
    empty_model = fit_language_model(documents.limit(0))
    assert predict_languages(spark, empty_model, ["words"]) == [("und", 0.0)]
    assert [
        row.doc_id for row in filter_by_language_score(documents, empty_model).collect()
    ] == [1]


def test_empty_input_returns_no_rows(spark, model):
    assert predict_languages(spark, model, []) == []


def test_fits_and_predicts_300_languages(spark):
    rng = random.Random(9)
    vocabs = [
        ["".join(rng.choices("abcdefghijkl", k=7)) for _ in range(8)]
        for _ in range(300)
    ]
    training_rows = [
        (n, " ".join(vocab * 20), f"l{n}") for n, vocab in enumerate(vocabs)
    ]
    model = fit_language_model(spark.createDataFrame(training_rows, DOCUMENTS_SCHEMA))
    test_rows = [
        (n, " ".join(rng.choices(vocabs[n], k=6)), lang) for n, _, lang in training_rows
    ]
    result_df = identify_language(
        spark.createDataFrame(test_rows, DOCUMENTS_SCHEMA), model
    )
    assert (
        len(model.blocks()) == 5 and result_df.filter("lang_pred = lang").count() == 300
    )


def test_language_block_size_does_not_affect_predictions(spark, monkeypatch):
    tied_rows = [(4, "le chat", "zz"), (5, "le chat", "aa")]
    model = fit_language_model(
        spark.createDataFrame(TRAINING_ROWS + tied_rows, DOCUMENTS_SCHEMA)
    )
    texts = [None, "", "a", "a", "le chat le chat", "the Katze", "die Küche"]
    documents = spark.createDataFrame(
        [(*row, None) for row in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    baseline = sorted(identify_language(documents, model).collect())
    monkeypatch.setattr(language, "BROADCAST_BYTES", 1)
    blockwise = sorted(identify_language(documents, model).collect())
    assert blockwise == [(*row[:-1], pytest.approx(row.score)) for row in baseline]
    assert {row.lang_pred for row in baseline} == {"und", "aa", "de", "en"}


def test_held_out_split_uses_crc32_and_is_excluded_from_training(spark, tmp_path):
    held_out_by_id = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(-20, 60)
    }
    rows = [
        (doc_id, "le chat", "fr") if held_out else (doc_id, "cat", "en")
        for doc_id, held_out in held_out_by_id.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = document_languages(spark, str(tmp_path)).collect()
    assert sorted(predictions) == [
        (doc_id, held_out, "en", 1.0) for doc_id, held_out in held_out_by_id.items()
    ]
