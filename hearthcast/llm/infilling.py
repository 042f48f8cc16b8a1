"""The fill-in-the-middle transformation (Bavarian et al., 2022), and its inverse.

Each text is split at two random unit boundaries, and the middle segment is moved to the end. Split
points are sampled as unit offsets but applied as code point offsets. A Fenwick tree over fixed-size
blocks stores both counts: one descent finds a split point's block, and only that block is scanned.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.batches import iter_texts
from hearthcast.llm.frames import (
    quoted_col,
    pack_columns,
    unpack_columns,
    to_valid_utf8,
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
BLOCK_BYTES = 256

_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three segments. They must not overlap, or the output is ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        if any(token in other for token, other in permutations(tokens, 2)) or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError("No sentinel may hold another, or end as one begins")


def apply_fill_in_middle(
    documents: DataFrame,
    sentinels: Sentinels = Sentinels(),
    *,
    rate_percent: int = 50,
    suffix_first_percent: int = 80,
    seed: int = 42,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply fill-in-the-middle and add `form`, `n_units`, `prefix_chars` and `middle_chars`.

    A unit is a word with its leading ASCII whitespace, or the text's trailing whitespace.
    About `rate_percent` of the texts are transformed, and `suffix_first_percent` of those use the
    form `spm` (suffix, prefix, middle) instead of `psm`. The rest are `plain`: they are unchanged,
    and both length columns are null. Texts that are empty or contain a sentinel are always `plain`.

    Sampling is based on a hash of the seed and the id, so rows with the same id get the same random
    values, as do rows with a null id. Null texts become empty, and there is no length limit. All
    rows, including duplicates, and all other columns are preserved. Empty input returns no rows.
    """
    if not (
        0 <= rate_percent <= 100
        and 0 <= suffix_first_percent <= 100
        and block_bytes > 0
    ):
        raise ValueError(
            "Percentages lie between 0 and 100, and a block has at least one byte"
        )

    @F.arrow_udf("array<long>")
    def find_split_offsets(texts: pa.Array, draws: pa.Array) -> pa.Array:
        results = []
        for text, pair in zip(iter_texts(texts), draws.to_pylist()):
            index = UnitIndex(text, block_bytes)
            unit_offsets = sorted(draw % (index.n_units + 1) for draw in pair)
            results.append([index.n_units, *map(index.chars_of, unit_offsets)])
        return pa.array(results, pa.list_(pa.int64()))

    hash_key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(quoted_col(id_col).cast("string"), F.lit(""))
    )
    hex_chunks = (F.substring(F.sha2(hash_key, 256), 1 + 8 * i, 8) for i in range(4))
    packed_df = pack_columns(
        documents,
        text=F.coalesce(to_valid_utf8(text_col), F.lit("")),
        draws=F.array(*(F.conv(chunk, 16, 10).cast("long") for chunk in hex_chunks)),
    )
    text, draws = F.col("text"), F.col("draws")
    is_plain = (draws[2] % 100 >= rate_percent) | (text == "")
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    form = F.when(is_plain, PLAIN).when(
        draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST
    )
    packed_df = packed_df.withColumns(
        {
            "form": form.otherwise(PREFIX_FIRST),
            "cuts": find_split_offsets(text.cast("binary"), F.slice(draws, 1, 2)),
        }
    )

    form, (n_units, middle_start, middle_end) = F.col("form"), (
        F.col("cuts")[i] for i in range(3)
    )
    prefix = F.lit(sentinels.prefix), F.substr(text, F.lit(1), middle_start)
    middle = F.lit(sentinels.middle), F.substr(
        text, middle_start + 1, middle_end - middle_start
    )
    suffix = F.lit(sentinels.suffix), F.substr(text, middle_end + 1)
    output = (
        F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    return unpack_columns(
        packed_df,
        **{text_col: output},
        form=form,
        n_units=n_units,
        prefix_chars=F.when(form != PLAIN, middle_start),
        middle_chars=F.when(form != PLAIN, middle_end - middle_start),
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the input text of `apply_fill_in_middle` from only its output and form."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(output, middle, -1)
    from_psm = F.concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    from_spm = F.concat(
        extract_between(prefix, middle), middle_text, extract_between(suffix, prefix)
    )
    restored = F.when(form == PREFIX_FIRST, from_psm).when(
        form == SUFFIX_FIRST, from_spm
    )
    return restored.otherwise(output)


class UnitIndex:
    """A Fenwick tree that counts unit ends and code point starts per block of UTF-8 text.

    Node `i` (1-based) stores the sum over the `i & -i` blocks ending at block `i`.
    """

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES) -> None:
        self._text, self._block_bytes = text, block_bytes
        starts = np.arange(0, len(text), block_bytes)
        prefix_sums = np.zeros((2, len(starts) + 1), np.int64)
        for prefix_sum, mask in zip(prefix_sums, self._marks(0, len(text))):
            np.cumsum(np.add.reduceat(mask, starts, dtype=np.int32), out=prefix_sum[1:])
        nodes = np.arange(len(starts) + 1)
        self._units, self._chars = (
            prefix_sums - prefix_sums[:, nodes & (nodes - 1)]
        ).tolist()
        self.n_units = int(prefix_sums[0, -1])

    def chars_of(self, n_units: int) -> int:
        """Return the number of code points in the first `n_units` units."""
        if n_units == 0:
            return 0
        block = chars = 0
        for level in reversed(range(len(self._units).bit_length())):
            node = block + (1 << level)
            if node < len(self._units) and self._units[node] < n_units:
                block = node
                n_units = n_units - self._units[node]
                chars = chars + self._chars[node]
        is_unit_end, is_char_start = self._marks(
            block * self._block_bytes, (block + 1) * self._block_bytes
        )
        return chars + int(
            np.count_nonzero(is_char_start[: is_unit_end.nonzero()[0][n_units - 1] + 1])
        )

    def _marks(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the unit ends and code point starts in a byte range."""
        window = self._text[start : stop + 1]
        is_space = np.frombuffer(window.translate(_IS_SPACE), bool)
        is_unit_end = np.ones(len(window), bool)
        is_unit_end[:-1] = is_space[1:] > is_space[:-1]
        is_char_start = np.frombuffer(window, np.uint8) & 0xC0 != 0x80
        return is_unit_end[: stop - start], is_char_start[: stop - start]
