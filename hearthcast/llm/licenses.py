"""Detect license notices in text using fuzzy matching.

A notice that allows `k` edits is split into `k + 1` seeds. By the pigeonhole principle, every match
contains one of them unchanged, so a single exact search for all seeds has no false negatives. Only
the resulting candidates are verified, using the `regex` library's bounded-error matching.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hearthcast.llm.batches import iter_texts
from hearthcast.llm.frames import pack_columns, unpack_columns, to_valid_utf8

CHARS_PER_EDIT = 10

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_IS_WORD_BYTE = np.frombuffer(_NORMALIZATION_TABLE, np.uint8) != ord(" ")

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class Notice:
    """A `phrase` that identifies the license `label`.

    A match may differ by up to `max_edits` character insertions, deletions or substitutions, by
    default one per `CHARS_PER_EDIT` characters. It must still contain every word in `exact`: the
    short names and version numbers that distinguish similar licenses.
    """

    label: str
    phrase: str
    exact: str = ""
    max_edits: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.allowed_edits < len(self.wording):
            raise ValueError(
                f"'{self.phrase}' must have more characters than it allows edits"
            )
        if not set(_tokenize(self.exact)) <= set(_tokenize(self.phrase)):
            raise ValueError(f"'{self.phrase}' lacks a word of '{self.exact}'")

    @property
    def wording(self) -> str:
        """The normalized search phrase: lowercase words joined by single spaces."""
        return b" ".join(_tokenize(self.phrase)).decode()

    @property
    def allowed_edits(self) -> int:
        """The maximum edit distance: `max_edits` if set, otherwise derived from phrase length."""
        return (
            len(self.wording) // CHARS_PER_EDIT
            if self.max_edits is None
            else self.max_edits
        )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


# Standard short forms of three common licenses. `NOTICES` adds more phrases and licenses.
BASE_NOTICES = (
    Notice("mit", "under the MIT License", exact="MIT"),
    Notice("apache-2", "Apache License, Version 2", exact="2"),
    Notice("cc-by-nc", "CC BY-NC"),
)
NOTICES = (
    *BASE_NOTICES,
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    Notice("mit", "SPDX-License-Identifier: MIT", exact="MIT"),
    Notice("apache-2", "SPDX-License-Identifier: Apache-2.0", exact="Apache 2"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc0", "CC0 1.0 Universal", exact="CC0"),
    Notice("gpl", "GNU General Public License"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("agpl", "GNU Affero General Public License"),
    Notice("mpl", "Mozilla Public License"),
    Notice("bsd", "Redistribution and use in source and binary forms"),
    Notice("public-domain", "released into the public domain"),
    Notice("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES, *, text_col: str = "text"
) -> DataFrame:
    """Scan for notices and add `n_words`, `matches`, their `labels` and the best match's `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching is on whole words and
    ignores ASCII case and separator differences. Each match has its notice's `label` and `phrase`,
    a 0-based `first_word` index, `start` and `end` code point offsets in the original text, its
    number of `edits`, and a `score` of 1 minus the edits per character.

    All exact matches are reported. A fuzzy match is dropped if it overlaps a match of the same
    notice with fewer edits; ties go to the earlier, then the shorter match. Matches are ordered by
    position, and texts are never truncated. A null or empty text has no words, no labels and a
    score of 0. All rows, including duplicates, and all other columns are preserved. Empty input
    returns no rows.
    """
    if not notices:
        raise ValueError("There must be a notice to search for")

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(notices)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text or "") for text in iter_texts(texts)],
                _SCAN_RESULT_TYPE,
            )

    matches = F.col("scan.matches")
    return unpack_columns(
        pack_columns(documents, scan=find_notices(to_valid_utf8(text_col))),
        n_words=F.col("scan.n_words"),
        matches=matches,
        labels=get_distinct_labels(matches),
        score=F.coalesce(F.array_max(matches["score"]), F.lit(0.0)),
    )


def get_distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def filter_exact_matches(matches: Column, notices: Sequence[Notice]) -> Column:
    """Filter an array of matches to exact matches of the given notices."""
    phrases = [notice.phrase for notice in notices]
    return F.filter(
        matches, lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )


class _Hit(NamedTuple):
    """A match in the normalized text, between the spaces at offsets `before` and `after`."""

    edits: int
    before: int
    after: int
    notice: int


class _Scanner:
    """Finds notices in normalized text, where every word has a single space on each side."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = notices
        self._lengths = [len(notice.wording) for notice in notices]
        # Compile one pattern per edit count, so the first to match gives the edit distance.
        self._patterns = []
        seed_index = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            padded, n_seeds = f" {notice.wording} ", notice.allowed_edits + 1
            self._patterns.append(
                [
                    regex.compile(f"(?:{regex.escape(padded)}){{e<={n}}}")
                    for n in range(n_seeds)
                ]
            )
            for start, stop in pairwise(
                len(padded) * n // n_seeds for n in range(n_seeds + 1)
            ):
                seed_index[padded[start:stop]].append((notice_idx, stop - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and matches as a `_SCAN_RESULT_TYPE` row."""
        words = _tokenize(text)
        normalized = f" {b' '.join(words).decode()} "
        candidates = {
            (notice_idx, before)
            for seed_end, postings in self._seeds.iter(normalized)
            for notice_idx, offset in postings
            for before in self._spaces_near(normalized, seed_end - offset, notice_idx)
        }
        hits = [
            hit
            for candidate in candidates
            for hit in self._verify(normalized, *candidate)
        ]
        return len(words), (
            list(self._report(text, normalized, _resolve_overlapping_hits(hits)))
            if hits
            else []
        )

    def _spaces_near(
        self, normalized: str, expected: int, notice_idx: int
    ) -> list[int]:
        max_edits = len(self._patterns[notice_idx]) - 1
        offsets = range(
            max(expected - max_edits, 0), min(expected + max_edits + 1, len(normalized))
        )
        return [offset for offset in offsets if normalized[offset] == " "]

    def _verify(self, normalized: str, notice_idx: int, before: int) -> Iterator[_Hit]:
        required_words = set(_tokenize(self._notices[notice_idx].exact))
        for after in self._spaces_near(
            normalized, before + self._lengths[notice_idx] + 1, notice_idx
        ):
            candidate = normalized[before : after + 1]
            if candidate.strip(" ") and required_words.issubset(_tokenize(candidate)):
                for edits, pattern in enumerate(self._patterns[notice_idx]):
                    if pattern.fullmatch(candidate):
                        yield _Hit(edits, before, after, notice_idx)
                        break

    def _report(self, text: str, normalized: str, hits: list[_Hit]) -> Iterator[tuple]:
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
        spans = np.flatnonzero(
            np.diff(_IS_WORD_BYTE.take(code_points, mode="clip"))
        ).reshape(-1, 2)
        first_word, cursor = 0, 0
        for edits, before, after, notice_idx in hits:
            first_word = first_word + normalized.count(" ", cursor, before)
            cursor = before
            last_word = first_word + normalized.count(" ", before + 1, after)
            notice = self._notices[notice_idx]
            score = 1 - edits / self._lengths[notice_idx]
            yield notice.label, notice.phrase, first_word, spans[first_word, 0], spans[
                last_word, 1
            ], edits, score


def _resolve_overlapping_hits(hits: list[_Hit]) -> list[_Hit]:
    """Drop fuzzy hits that overlap a better hit of the same notice, and sort the rest by position."""
    selected, covered_offsets = [], defaultdict(set)
    for hit in sorted(hits):
        offsets = range(hit.before + 1, hit.after)
        if hit.edits == 0 or covered_offsets[hit.notice].isdisjoint(offsets):
            selected.append(hit)
            covered_offsets[hit.notice].update(offsets)
    return sorted(selected, key=lambda hit: hit[1:])
