"""SentencePiece encoding and decoding of whole documents.

Each task splits a batch of texts into words, keeping leading spaces as word boundary markers. Only
distinct words are segmented, in sorted order to reuse common prefixes, and Arrow copies their token
ids to every occurrence. No shuffle is required.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from hearthcast.errors import InputError
from hearthcast.llm.batches import (
    to_list_array,
    iter_texts,
    batch_by_size,
    batch_by_bytes,
)
from hearthcast.llm.frames import (
    quoted_col,
    pack_columns,
    unpack_columns,
    to_valid_utf8,
)
from hearthcast.llm.viterbi import BoundedCache, Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

_TRIE_BYTES = 12 << 20
_ID_BATCH_SIZE = 1 << 19


class Vocabulary(NamedTuple):
    """A model's pieces, with boundary markers replaced by spaces, and each token id's bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    by_merges: bool
    prefix: str


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    The model must be a lossless unigram or BPE model: byte fallback enabled, no normalisation, and
    no pieces that cross word boundaries. Raises `InputError` if it is unsupported or unspecified.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"Give a model's path, or a folder with {DEFAULT_MODEL} as TOKENIZER_DIR"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = ModelProto.FromString(file.read_bytes())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for token_id, entry in enumerate(model.pieces):
        text = entry.piece.replace(WORD_BOUNDARY_MARKER, " ")
        if entry.type == entry.NORMAL:
            ids[text], scores[text] = token_id, entry.score
            surfaces.append(text.encode())
        elif entry.type == entry.BYTE:
            surfaces.append(bytes.fromhex(text[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif entry.type in (entry.UNKNOWN, entry.CONTROL):
            surfaces.append(
                trainer_spec.unk_surface.encode()
                if entry.type == entry.UNKNOWN
                else b""
            )
        else:
            raise InputError(f"{file} has user-defined or unused pieces")
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or len(byte_ids) < 256
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or any(" " in piece.lstrip(" ") for piece in ids)
    ):
        raise InputError(
            f"{file} is not a lossless unigram or BPE model of single words"
        )
    is_bpe = trainer_spec.model_type == TrainerSpec.BPE
    prefix = " " if normalizer_spec.add_dummy_prefix else ""
    return Vocabulary(
        ids, scores, [*map(byte_ids.get, range(256))], surfaces, is_bpe, prefix
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text in full, adding `token_ids`, `n_tokens` and a `round_trip` flag.

    The ids match SentencePiece's output, without BOS or EOS tokens. The round-trip check decodes
    them in the same task and compares the result with the input. It fails only for text containing
    the word boundary marker U+2581, which SentencePiece treats as a space.

    Empty text produces no ids, and null text produces nulls in all three columns. All rows are
    preserved, including duplicates, as are all other columns. Ties between unigram paths go to the
    path with the longest final piece.
    """
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(Vocabulary(*vocab_broadcast.value))
        for batch in batches:
            for chunk in batch_by_bytes(batch, _TRIE_BYTES):
                for texts, ids in codec.encode(batch[chunk]):
                    fields = [ids, pc.equal(codec.decode(ids), texts)]
                    names = ["ids", "round_trip"]
                    yield pa.StructArray.from_arrays(
                        fields, names, mask=texts.is_null()
                    )

    return unpack_columns(
        pack_columns(documents, encoded=encode_pieces(to_valid_utf8(text_col))),
        token_ids=F.col("encoded.ids"),
        n_tokens=F.array_size("encoded.ids").cast("long"),
        round_trip=F.col("encoded.round_trip"),
    )


def decode(
    rows: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each list of token ids into `text_col`, replacing the column if it exists.

    Control tokens and null ids are skipped. Out-of-vocabulary ids and invalid UTF-8 bytes decode
    to U+FFFD. A null list decodes to null.
    """
    vocab_broadcast = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("string")
    def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(Vocabulary(*vocab_broadcast.value))
        for ids in batches:
            for chunk in batch_by_size(
                ids.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                yield codec.decode(ids[chunk])

    return rows.withColumn(text_col, decode_pieces(quoted_col(ids_col)))


class _Codec:
    """Per-task encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._segmenter = Segmenter(vocabulary.scores, vocabulary.by_merges)
        self._packed_ids = BoundedCache(self._pack_ids)
        self._surfaces = pa.array([*vocabulary.surfaces, "�".encode()])

    def encode(self, texts: pa.Array) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Segment each distinct word once and yield batches of texts with their token ids."""
        words, word_offsets = self._marked_words(texts)
        distinct_words = words.dictionary
        order = pc.sort_indices(distinct_words)
        ids_by_rank = self._ids_of(distinct_words.take(order))
        ranks = np.argsort(order.to_numpy())
        word_indices = words.indices.to_numpy()
        for chunk in batch_by_bytes(texts):
            chunk_offsets = word_offsets[chunk.start : chunk.stop + 1]
            ids = ids_by_rank.take(
                ranks[word_indices[chunk_offsets[0] : chunk_offsets[-1]]]
            )
            token_offsets = ids.offsets.take(chunk_offsets - chunk_offsets[0])
            yield texts[chunk], pa.ListArray.from_arrays(token_offsets, ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        unknown_id = len(self._surfaces) - 1
        in_vocab = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, unknown_id))
        surfaces = self._surfaces.take(
            pc.if_else(in_vocab, flat_ids, unknown_id)
        ).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(surfaces, ids.value_lengths().fill_null(0)), b""
        )
        prefix = self._vocabulary.prefix
        texts = [
            raw.decode(errors="replace").removeprefix(prefix)
            for raw in joined.to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words with their leading spaces, and the index of each text's first word."""
        prefix = self._vocabulary.prefix
        buffer, text_offsets = bytearray(), [0]
        for text in iter_texts(texts):
            buffer += (
                (prefix + text.replace(WORD_BOUNDARY_MARKER, " ")).encode()
                if text
                else b""
            )
            text_offsets.append(len(buffer))
        is_space = np.frombuffer(buffer, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(buffer) + 1, bool)
        np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(buffer)
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _ids_of(self, sorted_words: pa.Array) -> pa.ListArray:
        get_packed_ids = self._packed_ids.__getitem__
        buffer, offsets = bytearray(), [0]
        for pieces in self._segmenter.segment(iter_texts(sorted_words)):
            buffer += b"".join(map(get_packed_ids, pieces))
            offsets.append(len(buffer) >> 2)
        return pa.ListArray.from_arrays(
            np.int32(offsets), np.frombuffer(buffer, np.int32)
        )

    def _pack_ids(self, piece: str) -> bytes:
        """Pack a piece's id, or an unknown character's byte fallback ids, as 32-bit integers."""
        if piece in self._vocabulary.ids:
            return np.int32(self._vocabulary.ids[piece]).tobytes()
        return np.int32(
            [self._vocabulary.byte_ids[byte] for byte in piece.encode()]
        ).tobytes()
