"""Tests for Viterbi segmentation and for encoding parity with the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hearthcast.errors import InputError
from hearthcast.llm import pieces
from hearthcast.llm.pieces import decode, encode, load_vocabulary
from hearthcast.llm.queries import document_tokens
from hearthcast.llm.viterbi import Segmenter

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "a",
        "  two  spaces  ",
        " " * 37 + "x",
        "tab\tand\r\nline);\r\n",
        "<s> <0x41> \0",
    ),
    *("梦想 日本語 🙂 ﬁ   ᚠ", "a" * 1001, "repeated", "repeated", "ab" * 100_000),
]

WORDS = st.lists(st.text("abc", max_size=7), max_size=12).map(sorted)
SCORES = st.dictionaries(
    st.text("ab", min_size=2, max_size=4), st.integers(-6, -1)
).map(lambda scores: scores | {"a": -3, "b": -3})


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)


def enumerate_segmentations(word, scores):
    if not word:
        return [[]]
    prefixes = [
        word[:n] for n in range(1, len(word) + 1) if word[:n] in scores or n == 1
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(word[len(prefix) :], scores)
    ]


@settings(deadline=None)
@given(WORDS, SCORES)
def test_segmentation_maximizes_score(words, scores):
    def total_score(tokens):
        return sum(scores.get(piece, -100) for piece in tokens)

    for word, tokens in zip(
        words, Segmenter(scores, by_merges=False).segment(words), strict=True
    ):
        assert tokens in enumerate_segmentations(word, scores)
        assert total_score(tokens) == max(
            map(total_score, enumerate_segmentations(word, scores))
        )


@settings(deadline=None, max_examples=500)
@given(WORDS, SCORES)
def test_constrained_viterbi_matches_greedy_bpe(words, scores):
    for word, tokens in zip(
        words, Segmenter(scores, by_merges=True).segment(words), strict=True
    ):
        parts = list(word)
        while merge_positions := [
            i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
        ]:
            i = max(merge_positions, key=lambda i: scores[parts[i] + parts[i + 1]])
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        assert tokens == parts


def test_sample_token_ids_match_sentencepiece(spark, sample_folder, model_file):
    processor = SentencePieceProcessor(model_file=str(model_file))
    documents = spark.read.parquet(f"{sample_folder}/documents.parquet")
    rows = document_tokens(spark, sample_folder).join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.token_ids == processor.encode(row.text)
        assert row.round_trip and row.n_tokens == len(row.token_ids)


@pytest.mark.parametrize("kind", [TrainerSpec.BPE, TrainerSpec.UNIGRAM])
def test_edge_cases_match_sentencepiece_and_round_trip(
    spark, model_file, tmp_path, monkeypatch, kind
):
    model = ModelProto.FromString(model_file.read_bytes())
    if kind == TrainerSpec.UNIGRAM:
        # Assign synthetic log-probabilities to build a unigram model from the same pieces.
        model.trainer_spec.model_type, rng = kind, random.Random(1)
        for piece in model.pieces[259:]:
            piece.score = -rng.randint(5, 12)
    (tmp_path / "model").write_bytes(model.SerializeToString())
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    vocabulary = load_vocabulary(str(tmp_path / "model"))
    monkeypatch.setattr(pieces, "_TRIE_BYTES", 30)

    documents = spark.createDataFrame(
        enumerate(EDGE_CASE_TEXTS), DOCUMENTS_SCHEMA
    ).coalesce(1)
    rows = decode(
        encode(documents, vocabulary), vocabulary, text_col="decoded"
    ).collect()
    assert [row.token_ids for row in rows] == processor.encode(EDGE_CASE_TEXTS)
    assert [row.decoded for row in rows] == EDGE_CASE_TEXTS
    assert all(row.round_trip for row in rows)


def test_encode_handles_nulls_word_markers_conflicting_columns_and_empty_input(spark):
    vocabulary = load_vocabulary()
    documents = spark.createDataFrame([(None, None), (1, "a▁a")], DOCUMENTS_SCHEMA)
    documents = documents.selectExpr("*", "5 AS encoded", "6 AS token_ids")
    assert encode(documents, vocabulary).collect() == [
        (None, None, 5, None, None, None),
        (1, "a▁a", 5, [264, 264], 2, False),
    ]
    assert encode(documents.limit(0), vocabulary).collect() == []


def test_decode_handles_invalid_token_ids(spark):
    # Deliberately invalid: control tokens, a null, out-of-range IDs and truncated UTF-8.
    sequences = [[1, 264, None, 2], [264, -1, 32_000], [3 + 0xC3], [], None]
    df = spark.createDataFrame(
        [(token_ids,) for token_ids in sequences], "token_ids array<int>"
    )
    texts = [row.text for row in decode(df.coalesce(1), load_vocabulary()).collect()]
    assert texts == ["a", "a��", "�", "", None]


def test_rejects_lossy_model(model_file, tmp_path):
    model = ModelProto.FromString(model_file.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(InputError, match="lossless"):
        load_vocabulary(str(tmp_path / "model"))


def test_missing_model_error_mentions_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        load_vocabulary()
