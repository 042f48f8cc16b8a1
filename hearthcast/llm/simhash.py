"""Near-duplicate detection using SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints within a small Hamming distance are closer still in at least one segment. For each
fingerprint, the values in a small Hamming ball around each segment are looked up in an index of all
segments. Candidates are then verified by their full Hamming distance. The search is exact.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.batches import iter_texts, batch_by_size
from hearthcast.llm.components import connected_components, union_pairs
from hearthcast.llm.frames import (
    quoted_col,
    document_key,
    pack_columns,
    row_hash,
    unpack_columns,
)
from hearthcast.llm.tiles import compare_in_tiles
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table

HASH_SEED = 42
TILE = (16_384, 262_144)

_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
_WHITESPACE_PATTERN = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18
_PAIR_BATCH_SIZE = 1 << 20
# Shuffling one probe costs about as much as verifying this many matches.
_PROBE_COST = 50


class Segment(NamedTuple):
    """A fingerprint segment of `width` bits at offset `shift`, searched within Hamming `radius`."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return all bitmasks with at most `radius` bits set."""
        bits = [1 << bit for bit in range(self.width)]
        sizes = range(self.radius + 1)
        return [
            sum(subset)
            for size in sizes
            for subset in itertools.combinations(bits, size)
        ]


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words,
    or all words if there are fewer, is joined by spaces and hashed with XXH64. An output bit is set
    if it is set in more than half of these hashes. Text that is null or has no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text or b"", shingle_words)
            for text in iter_texts(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, hex `fingerprint` and `component_id`, the minimum id in its cluster.

    Clusters are connected components, with edges between fingerprints within Hamming distance
    `max_distance`. Null and empty texts have fingerprint 0, which is matched like any other.
    Duplicate rows are preserved, and `component_id` is null only if all ids in the cluster are null.
    Other columns are ignored. Empty input returns no rows.
    """
    clustered_df = _with_canonical_keys(
        documents, shingle_words, max_distance, id_col, text_col
    )
    return clustered_df.select(
        F.col("document.id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_simhash_duplicates` cluster, preserving all columns.

    The row with the minimum id is kept, with ties broken by row hash.
    """
    clustered_df = _with_canonical_keys(
        documents, shingle_words, max_distance, id_col, text_col
    )
    canonical_df = clustered_df.filter("document = leader").select("document")
    keyed_df = pack_columns(
        documents, document=document_key(id_col, text_col), tie=row_hash(documents)
    )
    row_number = F.expr("row_number() OVER (PARTITION BY document ORDER BY tie)")
    ranked_df = keyed_df.join(canonical_df, "document", "left_semi").withColumn(
        "place", row_number
    )
    return unpack_columns(ranked_df.filter("place = 1"))


def find_hamming_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint in `print` to its `root`, the minimum of its connected component.

    Input fingerprints must be distinct. Those that are their own root are omitted from the output.
    """
    n_fingerprints = fingerprints_df.count()
    segments = plan_segments(n_fingerprints, max_distance)
    n_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # A typical cell fills at most half a tile, so only cells with hot keys need to be split.
    cells_per_fingerprint = max(2 / TILE[0], len(segments[0].ball()) / TILE[1])
    n_cells = max(n_partitions, math.ceil(n_fingerprints * cells_per_fingerprint))
    index_df = _generate_probe_keys(
        fingerprints_df, [segment._replace(radius=0) for segment in segments], n_cells
    )
    probes_df = _generate_probe_keys(fingerprints_df, segments, n_cells)
    verify = partial(_verify_matches, max_distance=max_distance)
    edges_df = compare_in_tiles(index_df, probes_df, verify, _EDGE_SCHEMA, TILE)
    return connected_components(edges_df).withColumnRenamed("node", "print")


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the lowest-cost split of a 64-bit fingerprint into segments.

    Short segments need fewer probes, while long ones produce fewer false positives. The sum of
    `radius + 1` over all segments is `max_distance + 1`, so fingerprints outside every Hamming ball
    differ in more than `max_distance` bits.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must lie between 0 and 31 bits")

    def build_segments(n_segments: int) -> list[Segment]:
        bounds = itertools.pairwise(64 * i // n_segments for i in range(n_segments + 1))
        return [
            Segment(low, high - low, (max_distance - i) // n_segments)
            for i, (low, high) in enumerate(bounds)
        ]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            math.comb(width, distance) * (_PROBE_COST + n_fingerprints / 2**width)
            for _, width, radius in segments
            for distance in range(radius + 1)
        )

    return min(
        map(build_segments, range(1 + (max_distance > 0), (max_distance + 1) // 2 + 2)),
        key=estimate_cost,
    )


def _generate_probe_keys(
    fingerprints_df: DataFrame, segments: list[Segment], cells: int
) -> DataFrame:
    """Generate the keys in the Hamming ball around each segment of each fingerprint.

    Keys are hashed into `cells` buckets per segment. Matching is symmetric, so only the larger of
    two keys needs to probe for the other, which halves the probes.
    """
    segment_values = (
        F.shiftrightunsigned(F.shiftleft("print", 64 - shift - width), 64 - width)
        for shift, width, _ in segments
    )
    masks = F.lit([segment.ball() for segment in segments])[F.col("segment")]
    key = F.col("own").bitwiseXOR(F.col("mask"))
    cell = F.pmod(F.xxhash64(key), F.lit(cells)) * len(segments) + F.col("segment")
    return (
        fingerprints_df.select(
            "print", F.posexplode(F.array(*segment_values)).alias("segment", "own")
        )
        .withColumn("mask", F.explode(masks))
        .filter(key <= F.col("own"))
        .select(F.col("print").alias("id"), key.alias("key"), cell.alias("cell"))
    )


def _with_canonical_keys(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's key (`document`), SimHash (`print`) and cluster minimum key (`leader`)."""
    fingerprints_df = checkpoint(
        documents.select(
            document_key(id_col, text_col).alias("document"),
            fingerprint(quoted_col(text_col), shingle_words).alias("print"),
        )
    )
    distinct_df = checkpoint(
        fingerprints_df.groupBy("print").agg(
            F.min("document").alias("first"), F.count("*").alias("copies")
        )
    )
    roots_df = find_hamming_components(distinct_df.select("print"), max_distance)
    members_df = checkpoint(
        distinct_df.join(roots_df, "print", "left").withColumn(
            "root", F.coalesce("root", "print")
        )
    )
    canonical_df = (
        members_df.groupBy("root")
        .agg(F.min("first").alias("leader"), F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    lookup_df = members_df.join(prepare_lookup_table(canonical_df), "root").select(
        "print", "leader"
    )
    return fingerprints_df.join(
        prepare_lookup_table(lookup_df), "print", "left"
    ).withColumn("leader", F.coalesce("leader", "document"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for words in _iter_word_chunks(text, shingle_words):
        shifted = (words[start:] for start in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        digests = b"".join(
            map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _iter_word_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield words in bounded chunks that overlap so each shingle appears in exactly one chunk."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        space = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        stop = space.end() if space else len(text)
        words += text[start:stop].lower().split()
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            has_shingle = True
        start = stop
    if not has_shingle:
        yield words


def _verify_matches(
    table: pa.Table, probes: pa.Table, max_distance: int
) -> list[np.ndarray]:
    """Look up probe keys and reduce matches within `max_distance` to one edge per fingerprint."""
    table = table.sort_by("key")
    table_keys = table["key"].to_numpy()
    probe_keys = probes["key"].to_numpy()
    match_starts = np.searchsorted(table_keys, probe_keys)
    match_counts = np.searchsorted(table_keys, probe_keys, side="right") - match_starts
    hits = np.flatnonzero(match_counts)
    match_starts = match_starts[hits]
    match_counts = match_counts[hits]
    candidates = np.concatenate([table["id"].to_numpy(), probes["id"].to_numpy()[hits]])
    fingerprints, nodes = np.unique(candidates, return_inverse=True)
    table_nodes, probe_nodes = np.split(nodes, [len(table)])

    roots = np.arange(len(fingerprints))
    for chunk in batch_by_size(match_counts, _PAIR_BATCH_SIZE):
        counts = match_counts[chunk]
        left = np.repeat(probe_nodes[chunk], counts)
        offsets = np.repeat(match_starts[chunk] - np.cumsum(counts) + counts, counts)
        right = table_nodes[np.arange(len(left)) + offsets]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        union_pairs(roots, left[is_match], right[is_match])
    is_non_root = fingerprints != fingerprints[roots]
    return [fingerprints[is_non_root], fingerprints[roots][is_non_root]]
