"""Segment sorted words into subword pieces, with one forward pass per shared prefix."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

# Subtracted from the lowest piece score to score out-of-vocabulary characters.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 400_000


class BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: object) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Viterbi search for the sequence of pieces with the highest total score.

    In a unigram model, any piece may follow any other. In a BPE model (`by_merges`), scores are
    merge priorities, so maximizing their sum does not reproduce the model's output. Instead, two
    pieces may be adjacent only if applying BPE to their concatenation yields the same two pieces.
    Exactly one path satisfies this constraint, and it matches the model's own segmentation.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._by_merges = by_merges
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._steps = BoundedCache(self._step)
        self._may_follow = BoundedCache(self._stay_apart)
        self._merges = BoundedCache(self._merge)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece.

        Iterating over sorted words is equivalent to a depth-first traversal of their trie. `path`
        holds one node per character of the current word: its forward score, last piece,
        backpointer, and the suffix that may still grow into a piece. Each word reuses the nodes of
        the prefix it shares with the previous word and computes only the rest.
        """
        steps = self._steps
        may_follow = self._may_follow
        by_merges = self._by_merges
        path = [(0.0, "", None, "")]
        prev_word = ""
        for word in words:
            prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            prev_word, suffix = word, path[-1][3]
            for character in word[prefix_len:]:
                suffix, candidates = steps[suffix + character]
                best = None
                for piece, offset, score in candidates:
                    prev_node = path[offset]
                    if by_merges:
                        if may_follow[prev_node[1], piece]:
                            best = prev_node[0] + score, piece, prev_node, suffix
                            break
                    elif best is None or prev_node[0] + score > best[0]:
                        best = prev_node[0] + score, piece, prev_node, suffix
                path.append(best)

            pieces = []
            _, piece, prev_node, _ = path[-1]
            while prev_node:
                pieces.append(piece)
                _, piece, prev_node, _ = prev_node
            pieces.reverse()
            yield pieces

    def _step(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the longest suffix that is a piece prefix, and all pieces `text` ends with."""
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        candidates = [
            (piece, -len(piece), self._scores.get(piece, self._unknown))
            for piece in pieces
        ]
        return (
            next((suffix for suffix in suffixes if suffix in self._prefixes), ""),
            candidates,
        )

    def _merge(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge priority, first symbol, last symbol) for each BPE stage of a piece."""
        symbols, stages = list(piece), []
        while True:
            pair_scores = [
                self._scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            priority = max(pair_scores, default=-math.inf)
            stages.append((priority, symbols[0], symbols[-1]))
            if priority == -math.inf:
                return stages
            index = pair_scores.index(priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether both pieces are fully merged before any merge crosses their boundary."""
        left, right = pair
        if self._merges[right][-1][1] != right:
            return False
        if not left:
            return True
        left_stages = iter(self._merges[left])
        right_stages = iter(self._merges[right])
        (left_priority, _, last), (right_priority, first, _) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_priority = self._scores.get(last + first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_priority, _, last = next(left_stages)
            else:
                right_priority, first, _ = next(right_stages)
