"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host share templates, especially when their paths are similar. Sorting a host's
pages by path places each page next to its nearest neighbour. The lines of the two pages are aligned
by longest common subsequence (LCS), and the matching lines are treated as the template.

A host may also serve several templates under the same paths. The nearest page with the same first
line is therefore preferred, falling back to the nearest page overall if there is none.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from hearthcast.llm.batches import batch_by_bytes
from hearthcast.llm.frames import quoted_col, to_valid_utf8
from hearthcast.llm.html_lines import ARTICLE, FURNITURE, Line, extract_visible_lines
from hearthcast.operators.running import with_running_aggregates
from hearthcast.sources.scratch import checkpoint, prepare_lookup_table

# Captures the host (without user info or port) and the path (with its query string).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?([^#]*)"

# A line signature packs the checksum, length and kind, from high bits to low bits.
_KIND_BITS, _LENGTH_BITS = 2, 29
_PAIR_BATCH_SIZE = 512
# Closeness bonus for pages with the same first line. It outweighs any path similarity.
_SAME_PREFIX_WEIGHT = 1 << 40

# Minimum page counts to classify a line as template: in the article body, and at the article's end.
_PROOF_PAGES, _CLOSING_PROOF_PAGES = 3, 2

_PARSED_PAGE_TYPE = pa.struct(
    {"signatures": pa.list_(pa.int64()), "packed": pa.binary()}
)
_MAIN_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_shared": pa.int32(), "n_marked": pa.int32()}
)
_MATCH_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "content": pa.int64(),
        "closeness": pa.int64(),
        "shared": pa.list_(pa.int32()),
        "quoted": pa.list_(
            pa.struct({"at": pa.int32(), "line": pa.int64(), "needs": pa.int32()})
        ),
    }
)


def extract_main_text(
    pages: DataFrame,
    *,
    duplicate_threshold: float = 0.9,
    template_threshold: float = 0.8,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main `text` (one block per line) and `n_chars`.

    Lines shared with the nearest page are removed and counted in `n_shared`. Three cases that a
    plain diff would get wrong are handled separately:

    - Duplicate articles share every line. Pages are deduplicated by content, and a neighbour is
      skipped if it shares more than `duplicate_threshold` of a page's non-boilerplate text.
    - Different articles may share a sentence. Within an article element, a shared line is removed
      only if its container type holds no lines unique to the page, or if it appears in the
      alignments of more than `template_threshold` of the host's pages.
    - Comments and adverts vary between pages, and some pages have no neighbour. Remaining lines
      that the markup identifies as boilerplate are also removed, and counted in `n_marked`. Where
      the markup is ambiguous, the element with the most page-specific text is kept.

    Null or empty HTML produces empty text, and a page whose URL has no host has no neighbour. Ties
    between neighbours go to the earlier one. Pages are aligned without truncation, in linear memory
    and in time at worst quadratic in the number of common lines. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored, and empty input returns
    no rows.
    """
    host, path = (
        F.regexp_extract(to_valid_utf8(url_col), _URL_PATTERN, group)
        for group in (1, 2)
    )
    host = F.when(host != "", F.xxhash64(F.lower(host))).alias("host")
    content_hash = F.xxhash64("page.signatures").alias("content")

    # Pairing only needs signatures. Reparsing later is cheaper than storing every page's text.
    signatures_df = (
        pages.select(host, path.alias("path"), to_valid_utf8(html_col).alias("html"))
        .where("host IS NOT NULL")
        .withColumn("page", _parse_html(F.col("html"), with_text=False))
        .select("host", "path", content_hash, "page.signatures")
    )
    parsed_df = pages.select(
        quoted_col(id_col).alias("id"),
        quoted_col(url_col).alias("url"),
        host,
        _parse_html(to_valid_utf8(html_col), with_text=True).alias("page"),
    ).select("id", "url", "host", content_hash, "page.packed")
    aligned_df = _with_sitewide_lines(
        _find_shared_lines(signatures_df, duplicate_threshold), template_threshold
    )
    return (
        parsed_df.join(aligned_df, ["host", "content"], "left")
        .withColumn(
            "main",
            _remove_template_lines(F.col("packed"), F.struct("shared", "standing")),
        )
        .select(
            F.col("id").alias(id_col),
            F.col("url").alias(url_col),
            "main.text",
            F.length("main.text").cast("long").alias("n_chars"),
            "main.n_shared",
            "main.n_marked",
        )
    )


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the index pairs of a longest common subsequence, using Hirschberg's algorithm."""
    common = set(left) & set(right)
    stack = [
        [[i for i, item in enumerate(side) if item in common] for side in (left, right)]
    ]
    pairs = []
    while stack:
        left_idx, right_idx = stack.pop()
        while left_idx and right_idx and left[left_idx[-1]] == right[right_idx[-1]]:
            pairs.append((left_idx.pop(), right_idx.pop()))
        prefix_len = sum(
            1
            for _ in takewhile(
                lambda ij: left[ij[0]] == right[ij[1]], zip(left_idx, right_idx)
            )
        )
        pairs += zip(left_idx[:prefix_len], right_idx)
        left_idx, right_idx = left_idx[prefix_len:], right_idx[prefix_len:]
        if len(left_idx) == 1:
            pairs += [
                (left_idx[0], j) for j in right_idx if right[j] == left[left_idx[0]]
            ][:1]
        elif left_idx and right_idx:
            left_items = [left[i] for i in left_idx]
            right_items = np.array([right[j] for j in right_idx])
            mid = len(left_idx) // 2
            forward = _lcs_prefix_lengths(left_items[:mid], right_items)
            backward = _lcs_prefix_lengths(left_items[mid:][::-1], right_items[::-1])
            split = int((forward + backward[::-1]).argmax())
            stack += [left_idx[:mid], right_idx[:split]], [
                left_idx[mid:],
                right_idx[split:],
            ]
    return sorted(pairs)


def _lcs_prefix_lengths(left: list[int], right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        extended = np.maximum(lengths[1:], lengths[:-1] + (right == item))
        np.maximum.accumulate(extended, out=lengths[1:])
    return lengths


def _parse_html(html: Column, *, with_text: bool) -> Column:
    """Parse HTML into line `signatures` and optional `packed` lines, compressed for the shuffle."""

    @F.arrow_udf(from_arrow_type(_PARSED_PAGE_TYPE))
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress = zstandard.ZstdCompressor(level=1).compress

        def parse_page(page: str | None) -> tuple:
            lines = extract_visible_lines(page or "")
            packed = compress(_serialize_lines(lines)) if with_text else None
            return [
                _line_signature(line.text.encode(), line.kind) for line in lines
            ], packed

        for batch in batches:
            for chunk in batch_by_bytes(batch):
                yield pa.array(
                    map(parse_page, batch[chunk].to_pylist()), _PARSED_PAGE_TYPE
                )

    # Mark the UDF nondeterministic so that a filter on its result does not reparse every page.
    return parse_pages.asNondeterministic()(html)


def _serialize_lines(lines: list[Line]) -> bytes:
    """Serialize lines as JSON. Boilerplate is always dropped, so it becomes a null placeholder."""
    payload = [None if line.kind == FURNITURE else line for line in lines]
    return json.dumps(payload, ensure_ascii=False, separators=(",", ":")).encode()


def _line_signature(line: bytes, kind: int) -> int:
    length = min(len(line), (1 << _LENGTH_BITS) - 1)
    return (zlib.crc32(line) << _LENGTH_BITS | length) << _KIND_BITS | kind


def _content_length(signature: int) -> int:
    """Return the line length stored in a signature, or 0 for boilerplate."""
    high_bits, kind = divmod(signature, 1 << _KIND_BITS)
    return 0 if kind == FURNITURE else high_bits % (1 << _LENGTH_BITS)


def _find_shared_lines(
    signatures_df: DataFrame, duplicate_threshold: float
) -> DataFrame:
    """Find the indices of lines `shared` with the nearest neighbour, per host and content hash.

    `quoted` lists the shared article lines, with the page count each `needs` to count as template.
    Each page is sorted twice: among all pages of its host, and among those with its `opening` line.
    Sorting uses blocks of similar size, so it tolerates skew where one host has most of the pages.
    """
    distinct_df = (
        signatures_df.where(F.size("signatures") > 0)
        .groupBy("host", "content", "signatures")
        .agg(F.min("path").alias("path"))
        .withColumn("opening", F.explode(F.array(F.lit(None), F.col("signatures")[0])))
    )
    page = F.struct("path", "content", "signatures")
    pairs_df = with_running_aggregates(
        distinct_df, ["host", "opening"], ["path", "content"], before=(F.max, page)
    )

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                pairs = batch.slice(start, _PAIR_BATCH_SIZE).to_pylist()
                matches = [
                    match
                    for pair in pairs
                    for match in _align_page_pair(duplicate_threshold, **pair)
                ]
                yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    return checkpoint(
        pairs_df.where("before IS NOT NULL")
        .where("opening IS NOT NULL OR signatures[0] != before.signatures[0]")
        .select("host", "before", page.alias("after"))
        .mapInArrow(align_pairs, from_arrow_schema(_MATCH_SCHEMA))
        .groupBy("host", "content")
        .agg(F.max_by(F.struct("shared", "quoted"), "closeness").alias("nearest"))
        .select("host", "content", "nearest.*")
    )


def _with_sitewide_lines(aligned_df: DataFrame, template_threshold: float) -> DataFrame:
    """Replace `quoted` with `standing`, the indices of the quoted lines that recur sitewide."""
    article_lines_df = aligned_df.select("host", "content", F.inline("quoted"))
    page_counts_df = aligned_df.groupBy("host").agg(F.count("*").alias("n_pages"))
    frequent_lines_df = (
        aligned_df.select(
            "host", F.explode(F.array_distinct("quoted.line")).alias("line")
        )
        .groupBy("host", "line")
        .count()
        .join(page_counts_df, "host")
        .where(F.col("count") > template_threshold * F.col("n_pages"))
    )
    sitewide_df = (
        article_lines_df.join(prepare_lookup_table(frequent_lines_df), ["host", "line"])
        .where("count >= needs")
        .groupBy("host", "content")
        .agg(F.collect_list("at").alias("standing"))
    )
    return aligned_df.drop("quoted").join(sitewide_df, ["host", "content"], "left")


def _align_page_pair(
    duplicate_threshold: float, host: int, before: dict, after: dict
) -> Iterator[dict]:
    """Yield a `_MATCH_SCHEMA` row for each page in a pair, unless the other page duplicates it."""
    line_keys = (
        [sig >> _KIND_BITS for sig in page["signatures"]] for page in (before, after)
    )
    pairs = longest_common_subsequence(*line_keys)
    closeness = 2 * len(commonprefix([before["path"], after["path"]]))
    closeness += _SAME_PREFIX_WEIGHT * (
        before["signatures"][0] == after["signatures"][0]
    )
    for side, page in enumerate((before, after)):
        shared = [pair[side] for pair in pairs]
        lengths = list(map(_content_length, page["signatures"]))
        if sum(lengths[i] for i in shared) <= duplicate_threshold * sum(lengths):
            article_lines = _find_shared_article_lines(page["signatures"], shared)
            yield dict(
                zip(
                    _MATCH_SCHEMA.names,
                    (host, page["content"], closeness + side, shared, article_lines),
                )
            )


def _find_shared_article_lines(
    signatures: list[int], shared: list[int]
) -> list[tuple[int, int, int]]:
    article_indices = {
        i for i, sig in enumerate(signatures) if sig % (1 << _KIND_BITS) == ARTICLE
    }
    last_unshared = max(article_indices.difference(shared), default=len(signatures))
    return [
        (i, signatures[i], _CLOSING_PROOF_PAGES if i > last_unshared else _PROOF_PAGES)
        for i in article_indices.intersection(shared)
    ]


def _remove_template_lines(packed: Column, alignment: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_MAIN_TEXT_TYPE))
    def delete_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        decompress = zstandard.ZstdDecompressor().decompress

        def clean_page(page: bytes, page_alignment: dict) -> tuple:
            lines = [line and Line(*line) for line in json.loads(decompress(page))]
            return _build_main_text(
                lines, *(set(indices or ()) for indices in page_alignment.values())
            )

        for pages, alignments in batches:
            for chunk in batch_by_bytes(pages):
                results = map(
                    clean_page, pages[chunk].to_pylist(), alignments[chunk].to_pylist()
                )
                yield pa.array(results, _MAIN_TEXT_TYPE)

    return delete_lines(packed, alignment)


def _build_main_text(
    lines: list[Line | None], shared: set[int], sitewide: set[int]
) -> tuple:
    """Build a `_MAIN_TEXT_TYPE` row. None entries in `lines` represent boilerplate."""
    containers = {
        i: line.box for i, line in enumerate(lines) if line and line.kind == ARTICLE
    }
    body_containers = {
        0,
        *(container for i, container in containers.items() if i not in shared),
    }
    deleted = sitewide | {i for i in shared if containers.get(i) not in body_containers}
    candidates = [line for i, line in enumerate(lines) if line and i not in deleted]

    char_counts = Counter({(): 0})
    for line in candidates:
        char_counts[tuple(line.doubts)] += len(line.text)
    content_elements = set(max(char_counts, key=char_counts.get))
    main_lines = [
        line.text for line in candidates if content_elements.issuperset(line.doubts)
    ]
    return (
        "\n".join(main_lines),
        len(deleted),
        len(lines) - len(deleted) - len(main_lines),
    )
