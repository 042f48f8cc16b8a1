"""Build a sparse document-term matrix as CSR shards that share one global term dictionary.

The dictionary grows with the corpus, so it is neither broadcast nor collected:

1. Each shard of documents is dictionary-encoded. Its local dictionary is split into pages, one per
   hash bucket, and its texts are stored as references into that dictionary.
2. Pages are partitioned by bucket and streamed through a task that assigns global term IDs.
3. The term IDs are cogrouped with their shards, which resolve the references and count the terms.

Each word is shuffled once per shard, regardless of frequency. A task holds only the distinct words
of one bucket, and the bucket count scales with the corpus, so task memory does not grow with word
frequency or corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from hearthcast.llm.batches import to_list_array, batch_by_bytes
from hearthcast.llm.frames import to_valid_utf8
from hearthcast.sources.scratch import checkpoint

SHARD_BYTES = 16 << 20


class CsrShard(NamedTuple):
    """A CSR shard. Row `i` spans `indptr[i]:indptr[i + 1]` of `term_ids` (sorted) and `counts`."""

    keys: pa.Array
    indptr: np.ndarray
    term_ids: np.ndarray
    counts: np.ndarray


class _TermIdBatch(NamedTuple):
    """Term IDs for a batch of pages (`answers`) and the new dictionary rows (`entries`)."""

    answers: pa.RecordBatch
    entries: pa.RecordBatch


@dataclass(frozen=True)
class TermMatrix:
    """The result of `build_document_term_matrix`. Term IDs are unique and nearly contiguous."""

    encoded: DataFrame
    n_buckets: int

    def dictionary(self) -> DataFrame:
        """Return every distinct `word` in the corpus with its `term_id`."""
        n_buckets = self.n_buckets

        def iter_entries(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.entries for batch in _assign_term_ids(pages, n_buckets))

        return self._pages().mapInArrow(iter_entries, "term_id long, word string")

    def shards(self) -> DataFrame:
        """Return one row per shard, with the `CsrShard` fields as array columns."""

        def to_row(shard: CsrShard) -> pa.Table:
            return pa.table(
                [to_list_array(field, [len(field)]) for field in shard], shard._fields
            )

        arrays_ddl = "indptr array<long>, term_ids array<long>, counts array<long>"
        schema = StructType(
            [self.encoded.schema["keys"], *StructType.fromDDL(arrays_ddl)]
        )
        return self.map_shards(to_row, schema)

    def row_totals(self) -> DataFrame:
        """Return each document's `key`, row sum (`n_words`) and nonzero count (`n_distinct`)."""

        def sum_rows(shard: CsrShard) -> pa.Table:
            row_sums = np.diff(np.r_[0, np.cumsum(shard.counts)][shard.indptr])
            return pa.table([shard.keys, row_sums, np.diff(shard.indptr)], schema.names)

        schema = StructType().add(
            "key", self.encoded.schema["keys"].dataType.elementType
        )
        return self.map_shards(
            sum_rows, schema.add("n_words", "long").add("n_distinct", "long")
        )

    def map_shards(
        self, func: Callable[[CsrShard], pa.Table], schema: StructType
    ) -> DataFrame:
        """Build each CSR shard and apply `func` to it in the same task."""
        n_buckets = self.n_buckets

        def iter_ids(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (batch.answers for batch in _assign_term_ids(pages, n_buckets))

        def process_shard(encoded: pa.Table, ids_table: pa.Table) -> pa.Table:
            term_ids = pc.list_flatten(
                ids_table.sort_by("bucket")["term_ids"]
            ).to_numpy()
            references = _delta_decode(encoded["references"][0].as_py())
            return func(_count_terms(encoded["keys"][0].values, references, term_ids))

        ids_df = self._pages().mapInArrow(
            iter_ids, "shard long, bucket long, term_ids array<long>"
        )
        grouped_shards = self.encoded.select("shard", "keys", "references").groupBy(
            "shard"
        )
        return grouped_shards.cogroup(ids_df.groupBy("shard")).applyInArrow(
            process_shard, schema
        )

    def _pages(self) -> DataFrame:
        """Partition pages by bucket and sort them so that task retries assign the same term IDs."""
        pages_df = self.encoded.select("shard", F.inline("pages"))
        return pages_df.repartition("bucket").sortWithinPartitions("bucket", "shard")


def build_document_term_matrix(
    documents_df: DataFrame,
    key: Column,
    *,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> TermMatrix:
    """Count the words in each document's full text. `key` labels each row and may be a struct.

    Tokenization is case-sensitive and splits on ASCII whitespace. Every document gets a row,
    including duplicates; null or blank text produces an empty row. A shard holds up to
    `shard_bytes` of text, or a single oversized document. Empty input produces no shards.
    """
    texts_df = documents_df.select(
        key.alias("key"), F.coalesce(to_valid_utf8(text_col), F.lit("")).alias("text")
    )
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(n_bytes / shard_bytes))
    schema = StructType.fromDDL(
        "pages array<struct<bucket long, words string>>, references binary"
    )
    schema.add("keys", ArrayType(texts_df.schema["key"].dataType))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_by_bytes(batch["text"], shard_bytes):
                keys = to_list_array(
                    batch["key"][row_slice], [row_slice.stop - row_slice.start]
                )
                encoded = _encode_shard(batch["text"][row_slice], n_buckets)
                yield pa.record_batch([*encoded, keys], schema.names)

    # Shards depend on the input partitioning, so checkpoint them before any downstream use.
    encoded_df = texts_df.mapInArrow(encode, schema).withColumn(
        "shard", F.monotonically_increasing_id()
    )
    return TermMatrix(checkpoint(encoded_df), n_buckets)


def _encode_shard(texts: pa.Array, n_buckets: int) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode a shard and return its pages and compressed references.

    Each word occurrence is encoded as `row * distinct word count + word index across the pages`.
    """
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    words = tokens.flatten().filter(is_word).dictionary_encode()

    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, distinct_words), np.int64) % n_buckets
    )
    order = np.argsort(buckets)
    bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
    page_words = pc.binary_join(
        to_list_array(words.dictionary.take(order), bucket_sizes), " "
    )
    pages = pa.StructArray.from_arrays([bucket_ids, page_words], ["bucket", "words"])

    references = np.sort(
        row_indices * len(order) + np.argsort(order)[words.indices.to_numpy()]
    )
    return to_list_array(pages, [len(pages)]), pa.array([_delta_encode(references)])


def _assign_term_ids(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[_TermIdBatch]:
    """Assign term IDs in order of first occurrence within each bucket's sorted pages."""
    bucket = seen = None
    for pages in _split_batches_by_bucket(batches):
        tokens = pc.split_pattern(pages["words"], " ")
        if pages["bucket"][0].as_py() != bucket:
            bucket = pages["bucket"][0].as_py()
            seen = pa.array([], tokens.type.value_type)
        words = pa.concat_arrays([seen, tokens.flatten()]).dictionary_encode()
        ids = np.arange(len(words.dictionary)) * n_buckets + bucket
        new_slice = slice(len(seen), None)
        page_sizes = pc.list_value_length(tokens).to_numpy()
        term_ids = to_list_array(ids[words.indices[new_slice].to_numpy()], page_sizes)
        yield _TermIdBatch(
            pages.select(["shard", "bucket"]).append_column("term_ids", term_ids),
            pa.record_batch(
                {"term_id": ids[new_slice], "word": words.dictionary[new_slice]}
            ),
        )
        seen = words.dictionary


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in batches:
        starts = np.flatnonzero(np.diff(pages["bucket"].to_numpy(), prepend=-1))
        yield from (
            pages[start:stop] for start, stop in pairwise([*starts, len(pages)])
        )


def _count_terms(
    keys: pa.Array, references: np.ndarray, term_ids: np.ndarray
) -> CsrShard:
    n_cols = max(len(term_ids), 1)
    rows, local_ids = np.divmod(references, n_cols)
    sorted_term_ids, columns = np.unique(term_ids, return_inverse=True)
    flat_indices, counts = np.unique(
        rows * n_cols + columns[local_ids], return_counts=True
    )
    indptr = np.searchsorted(flat_indices, np.arange(len(keys) + 1) * n_cols)
    return CsrShard(keys, indptr, sorted_term_ids[flat_indices % n_cols], counts)


def _delta_encode(values: np.ndarray) -> bytes:
    """Delta-encode and compress integers. Small deltas compress well when split by byte plane."""
    deltas = np.diff(values, prepend=0).astype("<i8")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _delta_decode(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.cumsum(byte_planes.T.ravel().view("<i8"))
